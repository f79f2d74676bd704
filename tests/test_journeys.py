"""Sessions, funnels, attribution, price periods, candles and punctuality against their DuckDB SQL."""

import datetime as dt

import pytest

from rivulet.operators.ranking import with_neighbour
from rivulet.plans import  weblogs


def test_a_session_may_last_for_days_and_a_late_request_joins_two(spark):
    start = dt.datetime(2026, 3, 1, 23, 50)
    times = [start + dt.timedelta(minutes=4 * i) for i in range(900) if i != 450]
    make = lambda ts: spark.createDataFrame([("u", t, 500) for t in ts], "user_id string, request_timestamp timestamp_ntz, status_code int")
    apart = weblogs.web_sessions(make(times)).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.requests, r.errors) for r in apart] == [
        (times[0], times[449], 450, 450), (times[450], times[-1], 449, 449)]
    [whole] = weblogs.web_sessions(make([*times, start + dt.timedelta(minutes=1800)])).collect()
    assert (whole.session_start, whole.session_end, whole.requests) == (times[0], times[-1], 900)


@pytest.mark.parametrize("ahead", [False, True])
def test_neighbours_across_blocks(spark, ahead):
    rows = [(k, n, None if n % 3 == 0 else n) for k in (None, 1, 2) for n in range(0, 90, (k or 0) + 1)]
    found = with_neighbour(spark.createDataFrame(rows, "k int, n int, v int"), ["k"], "n", "v", "near", ahead, block=7)
    step = -1 if ahead else 1
    expected = {(k, n): ({a: c for j, a, c in rows if j == k}.get(n - step * ((k or 0) + 1))) for k, n, _ in rows}
    assert {(r.k, r.n): r.near for r in found.collect()} == expected and found.count() == len(rows)
