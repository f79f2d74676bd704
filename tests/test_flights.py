import pytest

from rivulet.plans import flights
from support import assert_same_rows, sf_dir, odd_dir

CASES = [
    (name, getattr(flights, f"{name}_job"), getattr(flights, f"{name.upper()}_SQL"))
    for name in ["flatten_flights", "airline_flight_counts", "airport_summary", "timezone_summary"]
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("base", ["sf", "odd"])
def test_matches_duckdb_sql(spark, name, job, sql, base):
    folder = sf_dir("0.01") if base == "sf" else odd_dir()
    n = assert_same_rows(job(spark, folder), sql, folder)
    assert n > 0


def test_flatten_has_39_columns(spark):
    df = flights.flatten_flights_job(spark, sf_dir("0.01"))
    assert len(df.columns) == 39
    assert dict(df.dtypes)["departure_delay"] == "interval day to second"
