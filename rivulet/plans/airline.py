"""Airline operations: check-in notifications and in-flight meal planning.

Inputs: ``passenger_flights`` (``passenger_ref_number, flight_id,
departure_time, opted_in, contact_info``), ``checkins`` (``passenger_ref_number,
flight_id, class``) and ``meals`` (``flight_id, class, meals_available``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.time import temporal_filter
from rivulet.sources.tables import read_table

SHORTAGE_SHARE = 0.95


def checkin_open_notification(passenger_flights: DataFrame, now: dt.datetime,
                              newer_than: dt.timedelta = dt.timedelta(hours=72),
                              older_than: dt.timedelta = dt.timedelta(hours=48)) -> DataFrame:
    """Opted-in passengers with ``now - 72 h < departure_time <= now - 48 h``.

    Negative offsets select upcoming departures instead. Rows enter and leave
    as ``now`` advances, so evaluate at read time or on a timed refresh.
    """
    opted = passenger_flights.where(F.col("opted_in"))
    return (temporal_filter(opted, "departure_time", now, newer_than=newer_than, older_than=older_than)
            .select("passenger_ref_number", "flight_id", "departure_time", "contact_info"))


def flight_meal_status(checkins: DataFrame, meals: DataFrame, share: float = SHORTAGE_SHARE) -> DataFrame:
    """Per flight, class and meal count: ``Meal Shortage`` when ``share`` of the
    checked-in passengers exceeds the meals available, else ``Sufficient Meals``.
    A flight and class with no meal count, or a NULL one, reads as sufficient."""
    pax = checkins.groupBy("flight_id", "class").agg(F.count(F.lit(1)).alias("passenger_count"))
    j = pax.join(meals, ["flight_id", "class"], "left")
    status = F.when(F.col("passenger_count") * share > F.col("meals_available"), "Meal Shortage").otherwise("Sufficient Meals")
    return j.select("flight_id", "class", "passenger_count", "meals_available",
                    status.alias("meal_status"))


def meal_shortage_notification(status: DataFrame) -> DataFrame:
    """Flights and classes in meal shortage only, for notification."""
    return status.where(F.col("meal_status") == "Meal Shortage")


# ---- jobs over the raw tables ------------------------------------------------

def flight_meal_status_job(spark: SparkSession, base: str) -> DataFrame:
    """Status of every flight and class at each meal count it has had. Repeated deliveries count once, and a class is
    the same in capitals."""
    def rows(table: str, *values) -> DataFrame:
        return read_table(spark, base, table).select("flight_id", F.lower("class").alias("class"), *values).distinct()

    return flight_meal_status(rows("passenger_checkins", "passenger_ref_number"),
                              rows("meal_availability", F.col("available_meals").alias("meals_available")))


def meal_shortage_notification_job(spark: SparkSession, base: str) -> DataFrame:
    return meal_shortage_notification(flight_meal_status_job(spark, base))


# ---- expected results as DuckDB SQL ------------------------------------------

FLIGHT_MEAL_STATUS_SQL = """
WITH passengers AS (
  SELECT flight_id, lower(class) AS class, count(DISTINCT coalesce(passenger_ref_number, -1)) AS passenger_count
  FROM passenger_checkins GROUP BY ALL)
SELECT flight_id, class, passenger_count, meals_available,
  CASE WHEN 100 * meals_available < 95 * passenger_count THEN 'Meal Shortage' ELSE 'Sufficient Meals' END AS meal_status
FROM passengers LEFT JOIN (
  SELECT DISTINCT flight_id, lower(class) AS class, available_meals AS meals_available FROM meal_availability)
USING (flight_id, class)
"""

MEAL_SHORTAGE_NOTIFICATION_SQL = f"SELECT * FROM ({FLIGHT_MEAL_STATUS_SQL}) WHERE meal_status = 'Meal Shortage'"
