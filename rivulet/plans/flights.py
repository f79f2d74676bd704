"""Flight tracking: flatten polled flight records and count flights per
airline, airport and time zone by hour.

Input ``feed``: ``flight_date, flight_status`` and the nested structs
``departure``, ``arrival``, ``airline`` and ``flight`` (with an optional
``flight.codeshared``), times as ISO-8601 text with an offset, as the tracking
service sends them. One record per flight per poll.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.time import tumble
from rivulet.sources.tables import read_table

HOUR = dt.timedelta(hours=1)

_TIME_FIELDS = ["scheduled", "estimated", "actual", "estimated_runway", "actual_runway"]
_PLACE_FIELDS = ["airport", "timezone", "iata", "icao", "terminal", "gate"]
_CODESHARE_FIELDS = ["airline_name", "airline_iata", "airline_icao", "flight_number", "flight_iata"]


def _endpoint(side: str, extra: list[str]) -> list:
    cols = [F.col(f"{side}.{f}").alias(f"{side}_{f}") for f in _PLACE_FIELDS + extra]
    cols.append(F.make_dt_interval(mins=F.col(f"{side}.delay")).alias(f"{side}_delay"))
    cols += [F.col(f"{side}.{f}").try_cast("timestamp").alias(f"{side}_{f}") for f in _TIME_FIELDS]
    return cols


def flatten_flights(feed: DataFrame) -> DataFrame:
    """One flat row per record: 38 typed columns and a one-line summary.

    Delays become minute intervals; time texts become instants (unparseable
    text gives NULL); a missing code-share gives five NULLs.
    """
    flat = feed.select(
        "flight_date", "flight_status",
        *_endpoint("departure", []),
        *_endpoint("arrival", ["baggage"]),
        *[F.col(f"airline.{f}").alias(f"airline_{f}") for f in ["name", "iata", "icao"]],
        F.col("flight.number").alias("flight_number"),
        F.col("flight.iata").alias("flight_iata"),
        F.col("flight.icao").alias("flight_icao"),
        *[F.col(f"flight.codeshared.{f}").alias(f"codeshared_{f}") for f in _CODESHARE_FIELDS])
    info = F.concat(F.col("airline_name"), F.lit(" flight "), F.col("flight_iata"),
                    F.lit(" is currently in the air, flying from "), F.col("departure_airport"),
                    F.lit(" ("), F.col("departure_iata"), F.lit(") to "), F.col("arrival_airport"),
                    F.lit(" ("), F.col("arrival_iata"), F.lit(")"))
    return flat.withColumn("flight_info", info)


def with_reason(feed: DataFrame) -> DataFrame:
    """Records with the ``reason`` ``bad_time`` if a time text is present but cannot be read as an instant, else NULL."""
    bad = F.lit(False)
    for side in ("departure", "arrival"):
        for f in _TIME_FIELDS:
            c = F.col(f"{side}.{f}")
            bad = bad | (c.isNotNull() & c.try_cast("timestamp").isNull())
    return feed.withColumn("reason", F.when(bad, "bad_time"))


def airline_flight_counts(flat: DataFrame) -> DataFrame:
    """Flight records per airline per hour of scheduled arrival."""
    return (tumble(flat, "arrival_scheduled", HOUR)
            .groupBy("airline_name", "window_start", "window_end")
            .agg(F.count("airline_name").alias("total_flights"))
            .select("airline_name", "total_flights", "window_start", "window_end"))


def _arrivals_and_departures(flat: DataFrame, arr_col: str, dep_col: str, time_col: str) -> DataFrame:
    w = tumble(flat, time_col, HOUR)
    arr = (w.groupBy(arr_col, "window_start", "window_end")
            .agg(F.count(arr_col).alias("total_flights_arrival")))
    dep = (w.groupBy(F.col(dep_col).alias("__dep"), F.col("window_start").alias("__dws"))
            .agg(F.count(dep_col).alias("total_flights_departure")))
    j = arr.join(dep, (F.col(arr_col) == F.col("__dep")) & (F.col("window_start") == F.col("__dws")))
    return j.select(arr_col, "total_flights_arrival", F.col("__dep").alias(dep_col), "total_flights_departure",
                    "window_start", "window_end")


def airport_summary(flat: DataFrame, time_col: str = "arrival_scheduled") -> DataFrame:
    """Hourly arrival and departure counts for airports with both in the window.

    Both sides are windowed on ``time_col`` (scheduled arrival by default)."""
    return _arrivals_and_departures(flat, "arrival_airport", "departure_airport", time_col)


def timezone_summary(flat: DataFrame, time_col: str = "arrival_scheduled") -> DataFrame:
    """Hourly arrival and departure counts per time zone with both in the window."""
    return _arrivals_and_departures(flat, "arrival_timezone", "departure_timezone", time_col)


def airline_punctuality(flat: DataFrame, late_after: int = 15) -> DataFrame:
    """Per airline: flights, how many arrived, arrived ``late_after`` minutes late or more, or were cancelled, and their
    mean delay. All polls of a flight count as one."""
    flights = flat.where(F.col("flight_iata").isNotNull()).groupBy("airline_iata", "flight_date", "flight_iata").agg(
        F.max("arrival_scheduled").alias("scheduled"), F.max("arrival_actual").alias("actual"),
        F.max(F.coalesce(F.col("flight_status") == "cancelled", F.lit(False))).alias("was_cancelled"))
    arrived = F.col("actual").isNotNull()
    delay = (F.unix_micros("actual") - F.unix_micros("scheduled")) / 60_000_000
    return flights.groupBy("airline_iata").agg(
        F.count("*").alias("flights"), F.count_if(arrived).alias("arrived"),
        F.count_if(~arrived & F.col("was_cancelled")).alias("cancelled"), F.count_if(delay >= late_after).alias("late"),
        F.avg(delay).alias("avg_delay_minutes"))


# ---- jobs over the raw tables ------------------------------------------------

def _flat(spark: SparkSession, base: str) -> DataFrame:
    return flatten_flights(read_table(spark, base, "flight_feed"))


def flatten_flights_job(spark: SparkSession, base: str) -> DataFrame:
    return _flat(spark, base)


def airline_flight_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return airline_flight_counts(_flat(spark, base))


def airport_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return airport_summary(_flat(spark, base))


def timezone_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return timezone_summary(_flat(spark, base))


def airline_punctuality_job(spark: SparkSession, base: str) -> DataFrame:
    return airline_punctuality(_flat(spark, base))


# ---- expected results as DuckDB SQL-------------------------------------------------

def _ts(side: str, f: str) -> str:
    return f"TRY_CAST({side}.{f} AS TIMESTAMPTZ) AS {side}_{f}"


def _side_sql(side: str, extra: list[str]) -> str:
    cols = [f"{side}.{f} AS {side}_{f}" for f in _PLACE_FIELDS + extra]
    cols.append(f"to_minutes({side}.delay::BIGINT) AS {side}_delay")
    cols += [_ts(side, f) for f in _TIME_FIELDS]
    return ", ".join(cols)


FLATTEN_FLIGHTS_SQL = f"""
SELECT *, airline_name || ' flight ' || flight_iata || ' is currently in the air, flying from '
          || departure_airport || ' (' || departure_iata || ') to ' || arrival_airport || ' (' || arrival_iata || ')'
          AS flight_info
FROM (
  SELECT flight_date, flight_status, {_side_sql('departure', [])}, {_side_sql('arrival', ['baggage'])},
    airline.name AS airline_name, airline.iata AS airline_iata, airline.icao AS airline_icao,
    flight.number AS flight_number, flight.iata AS flight_iata, flight.icao AS flight_icao,
    flight.codeshared.airline_name AS codeshared_airline_name,
    flight.codeshared.airline_iata AS codeshared_airline_iata,
    flight.codeshared.airline_icao AS codeshared_airline_icao,
    flight.codeshared.flight_number AS codeshared_flight_number,
    flight.codeshared.flight_iata AS codeshared_flight_iata
  FROM flight_feed)
"""

_HOURLY = f"""
  SELECT *, time_bucket(INTERVAL 1 HOUR, arrival_scheduled) AS window_start,
         time_bucket(INTERVAL 1 HOUR, arrival_scheduled) + INTERVAL 1 HOUR AS window_end
  FROM ({FLATTEN_FLIGHTS_SQL}) WHERE arrival_scheduled IS NOT NULL"""

AIRLINE_FLIGHT_COUNTS_SQL = f"""
SELECT airline_name, count(airline_name) AS total_flights, window_start, window_end
FROM ({_HOURLY}) GROUP BY airline_name, window_start, window_end
"""


def _summary_sql(arr: str, dep: str) -> str:
    return f"""
WITH h AS ({_HOURLY}),
a AS (SELECT {arr}, count({arr}) AS total_flights_arrival, window_start, window_end FROM h GROUP BY ALL),
d AS (SELECT {dep}, count({dep}) AS total_flights_departure, window_start FROM h GROUP BY ALL)
SELECT a.{arr}, a.total_flights_arrival, d.{dep}, d.total_flights_departure, a.window_start, a.window_end
FROM a JOIN d ON a.{arr} = d.{dep} AND a.window_start = d.window_start
"""


AIRPORT_SUMMARY_SQL = _summary_sql("arrival_airport", "departure_airport")
TIMEZONE_SUMMARY_SQL = _summary_sql("arrival_timezone", "departure_timezone")

AIRLINE_PUNCTUALITY_SQL = f"""
SELECT airline_iata, count(*) AS flights, count(actual) AS arrived,
  count(*) FILTER (WHERE actual IS NULL AND cancelled) AS cancelled,
  count(*) FILTER (WHERE actual - scheduled >= INTERVAL 15 MINUTE) AS late,
  avg(epoch(actual - scheduled) / 60) AS avg_delay_minutes
FROM (SELECT airline_iata, flight_date, flight_iata, max(arrival_scheduled) AS scheduled, max(arrival_actual) AS actual,
        coalesce(bool_or(flight_status = 'cancelled'), false) AS cancelled
      FROM ({FLATTEN_FLIGHTS_SQL}) WHERE flight_iata IS NOT NULL GROUP BY ALL)
GROUP BY airline_iata
"""
