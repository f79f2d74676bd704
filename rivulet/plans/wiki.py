"""Wikipedia edit monitoring: typed edits and per-minute contributor breakdowns.

Input ``raw_edits``: ``contributor, title, edit_timestamp, registration,
gender, edit_count`` where ``edit_count`` arrives as text (possibly empty).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.scalar import wall_clock_literal
from rivulet.operators.ranking import latest_per_key
from rivulet.operators.time import tumble

MINUTE = dt.timedelta(minutes=1)
# Registration instant that splits "before" from "after" editors (wall clock).
REGISTRATION_SPLIT = dt.datetime(2020, 1, 1, 1, 0, 0)
EDIT_COUNT_SPLIT = 1000

EDIT_COLUMNS = ["contributor", "title", "edit_timestamp", "registration", "gender", "edit_count"]


def _count_int():
    return F.trim(F.col("edit_count")).try_cast("int")


def wiki_mv(raw_edits: DataFrame) -> DataFrame:
    """Edits with an integer edit count, dropping those missing a time, a
    registration or a valid count (surrounding spaces are allowed)."""
    return (raw_edits.where(F.col("edit_timestamp").isNotNull() & F.col("registration").isNotNull()
                            & _count_int().isNotNull())
                     .withColumn("edit_count", _count_int())
                     .select(*EDIT_COLUMNS))


def with_reason(raw_edits: DataFrame) -> DataFrame:
    """Edits with a ``reason`` for which ``wiki_mv`` drops them, or NULL."""
    return raw_edits.withColumn("reason", F.when(F.col("edit_timestamp").isNull(), "no_time")
                                .when(F.col("registration").isNull(), "no_registration")
                                .when(_count_int().isNull(), "bad_count"))


def _per_minute(edits: DataFrame, *aggs) -> DataFrame:
    return (tumble(edits, "edit_timestamp", MINUTE).groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("total_contributions"), *aggs))


def gender_mv(edits: DataFrame) -> DataFrame:
    """Per minute: edits in total, by gender ``unknown``, and by any other gender."""
    g = F.col("gender")
    out = _per_minute(edits, F.count_if(g == "unknown").alias("contributions_by_unknown"),
                      F.count_if(g.isNotNull() & (g != "unknown")).alias("contributions_by_male_or_female"))
    return out.select("total_contributions", "contributions_by_unknown", "contributions_by_male_or_female",
                      "window_start", "window_end")


def registration_mv(edits: DataFrame) -> DataFrame:
    """Per minute: edits by editors registered before and after the split instant."""
    split = wall_clock_literal(REGISTRATION_SPLIT)
    out = _per_minute(edits,
                      F.count_if(F.col("registration") < split).alias("contributions_by_someone_registered_before_2020"),
                      F.count_if(F.col("registration") > split).alias("contributions_by_someone_registered_after_2020"))
    return out.select("total_contributions", "contributions_by_someone_registered_before_2020",
                      "contributions_by_someone_registered_after_2020", "window_start", "window_end")


def count_mv(edits: DataFrame) -> DataFrame:
    """Per minute: edits by editors under and at or above 1000 edits."""
    c = F.col("edit_count")
    out = _per_minute(edits, F.count_if(c < EDIT_COUNT_SPLIT).alias("contributions_less_than_1000"),
                      F.count_if(c >= EDIT_COUNT_SPLIT).alias("contributions_1000_or_more"))
    return out.select("total_contributions", "contributions_less_than_1000", "contributions_1000_or_more",
                      "window_start", "window_end")


def enrich_wiki_edits(changes: DataFrame, contributions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach to every change its editor's latest contribution and profile.

    ``contributions`` (``contributor, title, edit_timestamp``) are reduced to the
    newest per editor; ``profiles`` (``contributor, registration, gender,
    edit_count``) hold one row per editor. Both are left joins, so a change
    of an unknown editor keeps NULLs. Replaces one HTTP lookup per change with
    two keyed joins.
    """
    latest = latest_per_key(contributions, ["contributor"], ["edit_timestamp", "title"])
    latest = latest.select("contributor", F.col("title").alias("latest_title"),
                           F.col("edit_timestamp").alias("latest_edit_timestamp"))
    prof = profiles.select("contributor", F.col("registration").alias("profile_registration"),
                           F.col("gender").alias("profile_gender"),
                           F.col("edit_count").alias("profile_edit_count"))
    return changes.join(latest, "contributor", "left").join(prof, "contributor", "left")
