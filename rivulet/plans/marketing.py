"""Marketing funnel analytics: campaign performance, channel attribution,
A/B tests and dashboard rollups.

Inputs: ``events`` (``event_id, user_id, campaign_id, channel_type, event_type,
amount decimal(18,4), utm_source, utm_medium, utm_campaign, variant_id,
timestamp``), where rows equal in ``event_id`` are redeliveries of one event,
and ``campaigns`` (``campaign_id, campaign_name, campaign_type, ...``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import asof_join
from rivulet.operators.time import tumble
from rivulet.sources.tables import read_table

FIVE_MINUTES = dt.timedelta(minutes=5)
FUNNEL = ("impression", "click", "conversion")


def funnel_counts(events: DataFrame, group: Sequence[str], with_users: bool = False) -> DataFrame:
    """Distinct impression, click and conversion events and conversion revenue per group.

    Distinct counts are taken in two aggregation steps: first per
    ``(group, event_type, event_id)``, which also sums the amounts of
    redelivered copies (revenue counts every copy), then per group. This
    avoids the one-copy-per-distinct-aggregate expansion Spark would otherwise
    plan, and the first step has no hot key. ``with_users`` adds the number of
    distinct users (copies carry the same user, so it rides along the first step).
    """
    first = [*group, "event_type", "event_id"] + (["user_id"] if with_users else [])
    per_event = (events.where(F.col("event_id").isNotNull())
                 .groupBy(*first)
                 .agg(F.sum(F.when(F.col("event_type") == "conversion", F.col("amount"))).alias("__amt")))
    t = F.col("event_type")
    aggs = [F.count_if(t == "impression").alias("impressions"),
            F.count_if(t == "click").alias("clicks"),
            F.count_if(t == "conversion").alias("conversions"),
            F.coalesce(F.sum("__amt"), F.lit(0)).cast("decimal(28,4)").alias("revenue")]
    if with_users:
        aggs.append(F.count_distinct("user_id").alias("unique_users"))
    return per_event.groupBy(*group).agg(*aggs)


def _rate(num: str, den: str):
    return F.when(F.col(den) != 0, F.col(num) / F.col(den)).cast("double")


def campaign_performance(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign and 5-minute window: funnel counts, revenue, CTR and conversion rate."""
    j = tumble(events, "timestamp", FIVE_MINUTES).join(
        campaigns.select("campaign_id", "campaign_name", "campaign_type"), "campaign_id")
    g = funnel_counts(j, ["window_start", "window_end", "campaign_id", "campaign_name", "campaign_type"])
    return g.select("window_start", "window_end", "campaign_id", "campaign_name", "campaign_type",
                    "impressions", "clicks", "conversions", "revenue",
                    _rate("clicks", "impressions").alias("ctr"),
                    _rate("conversions", "clicks").alias("conversion_rate"))


def channel_attribution(events: DataFrame) -> DataFrame:
    """Per channel, UTM source and medium and 5-minute window: distinct users,
    conversions, revenue and revenue per conversion."""
    keys = ["window_start", "window_end", "channel_type", "utm_source", "utm_medium"]
    g = funnel_counts(tumble(events, "timestamp", FIVE_MINUTES), keys, with_users=True)
    return g.select("window_start", "window_end", "channel_type", "utm_source", "utm_medium", "unique_users",
                    "conversions", "revenue",
                    F.when(F.col("conversions") != 0, F.col("revenue") / F.col("conversions"))
                    .cast("double").alias("avg_order_value"))


def ab_test_results(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per A/B-test campaign, variant and 5-minute window: funnel, revenue and
    conversion rate. The variant id stands for the variant's name and type."""
    tests = campaigns.where(F.col("campaign_type") == "ab_test").select("campaign_id", "campaign_name")
    j = tumble(events.where(F.col("variant_id").isNotNull()), "timestamp", FIVE_MINUTES).join(tests, "campaign_id")
    g = funnel_counts(j, ["window_start", "window_end", "campaign_id", "campaign_name", "variant_id"])
    return g.select("window_start", "window_end", "campaign_id", "campaign_name", "variant_id",
                    "impressions", "clicks", "conversions", "revenue",
                    _rate("conversions", "clicks").alias("conversion_rate"))


def events_by_type_per_minute(events: DataFrame) -> DataFrame:
    """Events per type and minute, for a line chart."""
    return (events.where(F.col("timestamp").isNotNull())
            .groupBy("event_type", F.date_trunc("minute", "timestamp").alias("minute"))
            .agg(F.count("event_id").alias("total_events")))


def campaign_revenue_per_minute(performance: DataFrame) -> DataFrame:
    return (performance.groupBy("campaign_id", F.date_trunc("minute", "window_start").alias("minute"))
            .agg(F.sum("revenue").alias("revenue")))


def channel_revenue_per_hour(attribution: DataFrame) -> DataFrame:
    return (attribution.groupBy("channel_type", F.date_trunc("hour", "window_start").alias("hour"))
            .agg(F.sum("revenue").alias("revenue")))


def variant_conversion_per_hour(ab_results: DataFrame) -> DataFrame:
    return (ab_results.groupBy("variant_id", F.date_trunc("hour", "window_start").alias("hour"))
            .agg(F.avg("conversion_rate").alias("avg_conversion_rate")))


def last_touch_attribution(events: DataFrame) -> DataFrame:
    """Each conversion with the latest click of the same user at or before it, whatever campaign or channel it came from.

    Of clicks at the same time the one with the greatest id counts.
    """
    once = events.dropDuplicates(["event_id"])
    conversions = once.where("event_type = 'conversion'").select(
        "event_id", "user_id", F.col("timestamp").alias("conversion_time"), "amount")
    clicks = once.where("event_type = 'click'").select(
        "user_id", F.col("event_id").alias("click_event_id"), F.col("timestamp").alias("click_time"),
        F.col("campaign_id").alias("click_campaign_id"), F.col("channel_type").alias("click_channel_type"))
    return asof_join(conversions, clicks, ["user_id"], "conversion_time", "click_time", clicks.columns[1:], ["click_event_id"])


def campaign_funnel(events: DataFrame) -> DataFrame:
    """Per campaign: users who saw it, clicked after that and converted after that, and how long they took.

    Each step is the user's first one after the step before, so every step is a
    minimum, combined within tasks, and no user's events are collected.
    """
    timed = events.where(F.col("timestamp").isNotNull()).select("campaign_id", "user_id", "event_type", "timestamp")
    user = ["campaign_id", "user_id"]
    reached = timed.where("event_type = 'impression'").groupBy(*user).agg(F.min("timestamp").alias("impression"))
    for before, step in (("impression", "click"), ("click", "conversion")):
        later = timed.where(F.col("event_type") == step).join(reached.select(*user, before), user).where(
            F.col("timestamp") >= F.col(before)).groupBy(*user).agg(F.min("timestamp").alias(step))
        reached = reached.join(later, user, "left")
    seconds = (F.unix_micros("conversion") - F.unix_micros("impression")) / 1_000_000
    steps = reached.groupBy("campaign_id").agg(
        F.count("impression").alias("impressed_users"), F.count("click").alias("clicked_users"),
        F.count("conversion").alias("converted_users"), F.avg(seconds).alias("avg_seconds_to_convert"))
    return timed.select("campaign_id").distinct().join(steps, "campaign_id", "left").na.fill(
        0, ["impressed_users", "clicked_users", "converted_users"])


def ab_test_lift(events: DataFrame, variants: DataFrame) -> DataFrame:
    """Each variant's share of converting users against its campaign's control: lift, and a two-proportion z score."""
    users = events.groupBy("campaign_id", "variant_id", "user_id").agg(
        F.max((F.col("event_type") == "conversion").cast("long")).alias("converted"))
    counts = users.groupBy("campaign_id", "variant_id").agg(
        F.count("user_id").alias("users"), F.sum("converted").alias("converted_users"))
    known = variants.join(counts, ["campaign_id", "variant_id"], "left").na.fill(0, ["users", "converted_users"]).withColumn(
        "conversion_rate", F.try_divide("converted_users", "users"))
    controls = known.where("variant_name = 'Control'").groupBy("campaign_id").agg(
        F.count("*").alias("controls"), F.first("users").alias("n0"), F.first("converted_users").alias("c0"),
        F.first("conversion_rate").alias("p0")).where("controls = 1")
    compared = (F.col("variant_name") != "Control") & F.col("controls").isNotNull()
    n, n0, p, p0 = (F.col(c).cast("double") for c in ("users", "n0", "conversion_rate", "p0"))
    q = F.try_divide(F.col("converted_users") + F.col("c0"), n + n0)
    spread = F.sqrt(q * (1 - q) * (F.try_divide(F.lit(1), n) + F.try_divide(F.lit(1), n0)))
    return known.join(controls, "campaign_id", "left").select(
        "variant_id", "campaign_id", "variant_name", "variant_type", "users", "converted_users", "conversion_rate",
        F.when(compared, F.try_divide(p, p0) - 1).alias("lift"), F.when(compared, F.try_divide(p - p0, spread)).alias("z_score"))


# ---- jobs over the raw tables ------------------------------------------------

def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "campaign_events")


def _campaigns(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "campaigns")


def campaign_performance_job(spark: SparkSession, base: str) -> DataFrame:
    return campaign_performance(_events(spark, base), _campaigns(spark, base))


def channel_attribution_job(spark: SparkSession, base: str) -> DataFrame:
    return channel_attribution(_events(spark, base))


def ab_test_results_job(spark: SparkSession, base: str) -> DataFrame:
    return ab_test_results(_events(spark, base), _campaigns(spark, base))


def events_by_type_per_minute_job(spark: SparkSession, base: str) -> DataFrame:
    return events_by_type_per_minute(_events(spark, base))


def campaign_revenue_per_minute_job(spark: SparkSession, base: str) -> DataFrame:
    return campaign_revenue_per_minute(campaign_performance_job(spark, base))


def channel_revenue_per_hour_job(spark: SparkSession, base: str) -> DataFrame:
    return channel_revenue_per_hour(channel_attribution_job(spark, base))


def variant_conversion_per_hour_job(spark: SparkSession, base: str) -> DataFrame:
    return variant_conversion_per_hour(ab_test_results_job(spark, base))


def last_touch_attribution_job(spark: SparkSession, base: str) -> DataFrame:
    return last_touch_attribution(_events(spark, base))


def campaign_funnel_job(spark: SparkSession, base: str) -> DataFrame:
    return campaign_funnel(_events(spark, base))


def ab_test_lift_job(spark: SparkSession, base: str) -> DataFrame:
    return ab_test_lift(_events(spark, base), read_table(spark, base, "ab_test_variants"))


# ---- expected results as DuckDB SQL-------------------------------------------------

_W5 = """time_bucket(INTERVAL 5 MINUTE, e."timestamp") AS window_start,
         time_bucket(INTERVAL 5 MINUTE, e."timestamp") + INTERVAL 5 MINUTE AS window_end"""

_FUNNEL = """
  count(DISTINCT e.event_id) FILTER (WHERE e.event_type = 'impression') AS impressions,
  count(DISTINCT e.event_id) FILTER (WHERE e.event_type = 'click') AS clicks,
  count(DISTINCT e.event_id) FILTER (WHERE e.event_type = 'conversion') AS conversions,
  coalesce(sum(e.amount) FILTER (WHERE e.event_type = 'conversion'), 0)::DECIMAL(28,4) AS revenue"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT {_W5}, e.campaign_id, c.campaign_name, c.campaign_type, {_FUNNEL}
  FROM campaign_events e JOIN campaigns c ON e.campaign_id = c.campaign_id
  WHERE e."timestamp" IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN impressions <> 0 THEN clicks / impressions END::DOUBLE AS ctr,
       CASE WHEN clicks <> 0 THEN conversions / clicks END::DOUBLE AS conversion_rate
FROM g
"""

CHANNEL_ATTRIBUTION_SQL = f"""
WITH g AS (
  SELECT {_W5}, e.channel_type, e.utm_source, e.utm_medium, count(DISTINCT e.user_id) AS unique_users,
    count(DISTINCT e.event_id) FILTER (WHERE e.event_type = 'conversion') AS conversions,
    coalesce(sum(e.amount) FILTER (WHERE e.event_type = 'conversion'), 0)::DECIMAL(28,4) AS revenue
  FROM campaign_events e WHERE e."timestamp" IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN conversions <> 0 THEN revenue::DOUBLE / conversions END AS avg_order_value FROM g
"""

AB_TEST_RESULTS_SQL = f"""
WITH g AS (
  SELECT {_W5}, e.campaign_id, c.campaign_name, e.variant_id, {_FUNNEL}
  FROM campaign_events e JOIN campaigns c ON e.campaign_id = c.campaign_id
  WHERE e."timestamp" IS NOT NULL AND c.campaign_type = 'ab_test' AND e.variant_id IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN clicks <> 0 THEN conversions / clicks END::DOUBLE AS conversion_rate FROM g
"""

EVENTS_BY_TYPE_PER_MINUTE_SQL = """
SELECT event_type, date_trunc('minute', "timestamp") AS minute, count(event_id) AS total_events
FROM campaign_events WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

CAMPAIGN_REVENUE_PER_MINUTE_SQL = f"""
SELECT campaign_id, date_trunc('minute', window_start) AS minute, sum(revenue)::DECIMAL(38,4) AS revenue
FROM ({CAMPAIGN_PERFORMANCE_SQL}) GROUP BY ALL
"""

CHANNEL_REVENUE_PER_HOUR_SQL = f"""
SELECT channel_type, date_trunc('hour', window_start) AS hour, sum(revenue)::DECIMAL(38,4) AS revenue
FROM ({CHANNEL_ATTRIBUTION_SQL}) GROUP BY ALL
"""

VARIANT_CONVERSION_PER_HOUR_SQL = f"""
SELECT variant_id, date_trunc('hour', window_start) AS hour, avg(conversion_rate) AS avg_conversion_rate
FROM ({AB_TEST_RESULTS_SQL}) GROUP BY ALL
"""

LAST_TOUCH_ATTRIBUTION_SQL = """
WITH once AS (SELECT DISTINCT ON (event_id) * FROM campaign_events)
SELECT v.event_id, v.user_id, v."timestamp" AS conversion_time, v.amount, c.event_id AS click_event_id,
  c."timestamp" AS click_time, c.campaign_id AS click_campaign_id, c.channel_type AS click_channel_type
FROM once v LEFT JOIN once c ON c.user_id = v.user_id AND c.event_type = 'click' AND c."timestamp" <= v."timestamp"
WHERE v.event_type = 'conversion'
QUALIFY row_number() OVER (PARTITION BY v.event_id ORDER BY c."timestamp" DESC NULLS LAST, c.event_id DESC) = 1
"""

CAMPAIGN_FUNNEL_SQL = """
WITH e AS (SELECT campaign_id, user_id, event_type, "timestamp" AS t FROM campaign_events WHERE "timestamp" IS NOT NULL),
seen AS (SELECT *, min(t) FILTER (WHERE event_type = 'impression') OVER (PARTITION BY campaign_id, user_id) AS t1 FROM e),
clicked AS (SELECT *, min(t) FILTER (WHERE event_type = 'click' AND t >= t1) OVER (PARTITION BY campaign_id, user_id) AS t2 FROM seen),
steps AS (SELECT campaign_id, user_id, any_value(t1) AS t1, any_value(t2) AS t2,
            min(t) FILTER (WHERE event_type = 'conversion' AND t >= t2) AS t3 FROM clicked GROUP BY ALL)
SELECT campaign_id, count(t1) AS impressed_users, count(t2) AS clicked_users, count(t3) AS converted_users,
  avg((epoch_us(t3) - epoch_us(t1)) / 1e6) AS avg_seconds_to_convert
FROM steps GROUP BY campaign_id
"""

AB_TEST_LIFT_SQL = """
WITH counted AS (
  SELECT v.variant_id, v.campaign_id, v.variant_name, v.variant_type, count(DISTINCT e.user_id) AS users,
    count(DISTINCT e.user_id) FILTER (WHERE e.event_type = 'conversion') AS converted_users
  FROM ab_test_variants v LEFT JOIN campaign_events e USING (campaign_id, variant_id) GROUP BY ALL),
rated AS (SELECT *, converted_users / nullif(users, 0) AS conversion_rate,
            variant_name = 'Control' AS is_control FROM counted),
control AS (SELECT campaign_id, any_value(users) AS n0, any_value(converted_users) AS c0, any_value(conversion_rate) AS p0
            FROM rated WHERE is_control GROUP BY campaign_id HAVING count(*) = 1),
pooled AS (SELECT *, (converted_users + c0) / nullif(users + n0, 0) AS q
           FROM rated LEFT JOIN control ON control.campaign_id = rated.campaign_id AND NOT is_control)
SELECT variant_id, campaign_id, variant_name, variant_type, users, converted_users, conversion_rate,
  conversion_rate / nullif(p0, 0) - 1 AS lift,
  (conversion_rate - p0) / nullif(sqrt(q * (1 - q) * (1 / nullif(users, 0) + 1 / nullif(n0, 0))), 0) AS z_score
FROM pooled
"""
