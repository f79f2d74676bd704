"""Operators against brute-force versions on small generated inputs.

Inputs are made up for the test: a few keys (one of them hot), times drawn
from a short span so that ties, exact frame edges and bucket edges occur, and
NULL keys, times and values.
"""

import datetime as dt
import random

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType, TimestampType)
from rivulet.operators.ranking import global_rank, latest_per_key, top_k
from rivulet.operators.time import rolling, rolling_extrema, rolling_stddev, rolling_sums

T0 = dt.datetime(2026, 3, 2, 14, 30, tzinfo=dt.timezone.utc)
SCHEMA = StructType([StructField("k", StringType()), StructField("t", TimestampType()),
                     StructField("v", LongType())])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "a", "a", "b", "c", None]),
              st.one_of(st.none(), st.integers(0, 40)),
              st.one_of(st.none(), st.integers(-5, 20))),
    min_size=0, max_size=40)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rows):
    data = [(k, None if s is None else T0 + dt.timedelta(seconds=s), v) for k, s, v in rows]
    return spark.createDataFrame(data, SCHEMA)


def _secs(t):
    return None if t is None else (t.astimezone(dt.timezone.utc) - T0).total_seconds()


@SETTINGS
@given(rows=rows_strategy, lookback=st.sampled_from([0, 3, 7]), bucket=st.sampled_from([7, 10, 60]))
def test_rolling_matches_brute_force(spark, rows, lookback, bucket):
    df = _df(spark, rows)
    out = rolling(df, ["k"], "t", lookback, {"s": F.sum("v"), "n": F.count("v"), "hi": F.max("v")},
                  bucket=bucket)
    sums = rolling_sums(df, ["k"], "t", lookback, {"s": F.col("v"), "n": F.col("v").isNotNull().cast("long")},
                        bucket=bucket)
    expected = []
    for k, s, v in rows:
        if s is None:
            continue
        frame = [fv for fk, fs, fv in rows if fk == k and fs is not None and s - lookback <= fs <= s]
        vals = [x for x in frame if x is not None]
        expected.append((k, s, v, sum(vals) if vals else None, len(vals), max(vals) if vals else None))
    got = sorted(((r.k, _secs(r.t), r.v, r.s, r.n, r.hi) for r in out.collect()), key=repr)
    assert got == sorted(expected, key=repr)
    got_sums = sorted(((r.k, _secs(r.t), r.v, r.s if r.n else None, r.n) for r in sums.collect()), key=repr)
    assert got_sums == sorted(((k, s, v, sm, n) for k, s, v, sm, n, _ in expected), key=repr)
    sd = rolling(df, ["k"], "t", lookback, {"sd": F.stddev_samp("v")}, bucket=bucket)
    mine = rolling_stddev(df, ["k"], "t", lookback, "v", "sd", bucket=bucket)
    a = sorted(((r.k, _secs(r.t), r.v, r.sd) for r in sd.collect()), key=lambda x: repr(x[:3]))
    b = sorted(((r.k, _secs(r.t), r.v, r.sd) for r in mine.collect()), key=lambda x: repr(x[:3]))
    assert [x[:3] for x in a] == [x[:3] for x in b]
    for x, y in zip(a, b):
        assert (x[3] is None) == (y[3] is None) and (x[3] is None or abs(x[3] - y[3]) < 1e-9)
    ext = rolling_extrema(df, ["k"], "t", lookback, {"hi": ("v", "max"), "lo": ("v", "min")})
    got_ext = sorted(((r.k, _secs(r.t), r.v, r.hi) for r in ext.collect()), key=repr)
    assert got_ext == sorted(((k, s, v, hi) for k, s, v, _, _, hi in expected), key=repr)


def test_latest_per_key_global_rank_and_top_k(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot"] * 8 + ["x", "y"]), rng.randint(0, 50), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, score long, id long")
    latest = {r.k: (r.score, r.id) for r in latest_per_key(df, ["k"], ["score", "id"]).collect()}
    for k in {r[0] for r in rows}:
        assert latest[k] == max((s, i) for kk, s, i in rows if kk == k)
    ranked = global_rank(df, [F.desc("score"), F.asc("id")], "pos", partitions=5)
    got = sorted((r.pos, r.id) for r in ranked.collect())
    expected = [(p + 1, i) for p, (_, i) in enumerate(sorted(((-s, i) for _, s, i in rows)))]
    assert got == expected
    top = [r.id for r in top_k(df, [F.desc("score"), F.asc("id")], 3, by=["k"]).collect()]
    assert len(top) == 3 * len({r[0] for r in rows})


def test_global_rank_of_many_rows_has_no_gaps(spark):
    df = spark.range(500_000).select("id", (F.hash("id") % 1000).alias("score"), F.repeat(F.lit("x"), 20).alias("rest"))
    ranks = global_rank(df, [F.desc("score"), F.asc("id")], "pos").agg(
        F.min("pos"), F.max("pos"), F.countDistinct("pos")).first()
    assert tuple(ranks) == (1, 500_000, 500_000)
