"""Website visit analytics.

Inputs: ``visits`` (``visit_time, user_id, page_id, action``), one row per
visit message, and ``users`` (``id, name, age, city``), a keyed user table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ranking import top_k
from rivulet.operators.time import tumble

VISIT_COLUMNS = ["visit_time", "user_id", "page_id", "action"]


def verify_website_visits(visits: DataFrame) -> DataFrame:
    """Every visit row as decoded from the stream, unchanged."""
    return visits.select(*VISIT_COLUMNS)


def visits_stream_mv(visits: DataFrame) -> DataFrame:
    """Per page: visits, distinct visitors and the latest visit time."""
    return visits.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.count_distinct("user_id").alias("unique_visitors"),
        F.max("visit_time").alias("last_visit_time"))


def website_visits_from_users(visits: DataFrame, users: DataFrame) -> DataFrame:
    """Visits with the visiting user's name and age; unknown users are dropped."""
    u = users.select(F.col("id").alias("__uid"), "name", "age")
    return (visits.join(u, visits["user_id"] == u["__uid"])
                  .select(*VISIT_COLUMNS, "name", "age"))


def most_visited_pages(visits_with_users: DataFrame, max_age: int = 35, k: int = 3) -> DataFrame:
    """The ``k`` pages with the most distinct visitors younger than ``max_age``."""
    g = (visits_with_users.where(F.col("age") < max_age)
         .groupBy("page_id").agg(F.count_distinct("user_id").alias("unique_visitors")))
    return top_k(g, [F.desc("unique_visitors"), F.asc_nulls_last("page_id")], k)


def atleast21(users: DataFrame, min_age: float = 21) -> DataFrame:
    """Cities whose users' mean age is at least ``min_age``."""
    return (users.groupBy("city").agg(F.avg("age").cast("double").alias("avg_age"))
                 .where(F.col("avg_age") >= min_age))


def website_visits_1min(visits: DataFrame, users: DataFrame,
                        width: dt.timedelta = dt.timedelta(minutes=3)) -> DataFrame:
    """Non-null actions per user and page per tumbling window, with the user's
    name and age (NULL for unknown users)."""
    g = (tumble(visits, "visit_time", width)
         .groupBy("user_id", "page_id", "window_start", "window_end")
         .agg(F.count("action").alias("visit_count")))
    u = users.select(F.col("id").alias("__uid"), "name", "age")
    return (g.join(u, g["user_id"] == u["__uid"], "left")
             .select("user_id", "page_id", "window_start", "window_end", "visit_count", "name", "age"))
