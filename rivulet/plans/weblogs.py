"""Web server log analytics per user, action, referrer, status and security level.

Input ``logs``: ``request_timestamp timestamp_ntz`` (wall clock), ``ip_address,
user_agent, url, http_method, status_code int, response_time int, referrer,
user_id, username, user_action, security_level``. All summaries use 1-minute
tumbling windows; rows without a time are dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.ranking import top_k
from rivulet.operators.time import tumble
from rivulet.sources.tables import read_table

MINUTE = dt.timedelta(minutes=1)

# User actions counted in each referrer activity group.
PAGE_ACTIONS = ["view_page", "navigate_page"]
FORM_ACTIONS = ["submit_form", "login", "logout"]
CONTENT_ACTIONS = ["scroll_page", "download_file", "upload_file"]
WINDOW_ACTIONS = ["close_window", "open_new_tab"]


def _minutes(logs: DataFrame) -> DataFrame:
    return tumble(logs, "request_timestamp", MINUTE)


def website_user_metrics(logs: DataFrame) -> DataFrame:
    """Per username and minute: requests, response-time min/max/mean/exact
    median, errors (status >= 400), logins, logouts and distinct IPs.

    IPs are counted in an aggregate of their own. In one with the median, each
    IP of a user would carry response times of its own through two shuffles.
    """
    keys = ["username", "window_start", "window_end"]
    minutes = _minutes(logs)
    ips = (minutes.select(*keys, "ip_address").distinct().groupBy(*keys)
           .agg(F.count("ip_address").alias("unique_ips")).alias("ips"))
    rest = (minutes.groupBy(*keys)
            .agg(F.count("username").alias("total_requests"),
                 F.min("response_time").alias("min_response_time"),
                 F.max("response_time").alias("max_response_time"),
                 F.avg("response_time").alias("avg_response_time"),
                 F.percentile("response_time", 0.5).alias("median_response_time"),
                 F.count_if(F.col("status_code") >= 400).alias("total_errors"),
                 F.count_if(F.col("user_action") == "login").alias("login_count"),
                 F.count_if(F.col("user_action") == "logout").alias("logout_count")).alias("rest"))
    same = F.col("rest.username").eqNullSafe(F.col("ips.username")) & (
        F.col("rest.window_start") == F.col("ips.window_start"))
    return rest.join(ips, same).select(
        "rest.username", "total_requests", "min_response_time", "max_response_time", "avg_response_time",
        "median_response_time", "total_errors", "login_count", "logout_count", "unique_ips",
        "rest.window_start", "rest.window_end")


def top_user_actions(logs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent actions per minute; ties by action name."""
    counts = (_minutes(logs).where(F.col("user_action").isNotNull())
              .groupBy("window_start", "window_end", "user_action")
              .agg(F.count(F.lit(1)).alias("count_user_activity")))
    best = top_k(counts, [F.desc("count_user_activity"), F.asc("user_action")], k, by=["window_start"])
    return best.select("user_action", "count_user_activity", "window_start", "window_end")


def referrer_activity_summary(logs: DataFrame) -> DataFrame:
    """Per referrer and minute: visits and four groups of user actions."""
    a = F.col("user_action")
    return (_minutes(logs).groupBy("referrer", "window_start", "window_end")
            .agg(F.count("referrer").alias("referrer_visit_count"),
                 F.count_if(a.isin(*PAGE_ACTIONS)).alias("page_visits"),
                 F.count_if(a.isin(*FORM_ACTIONS)).alias("interactions"),
                 F.count_if(a.isin(*CONTENT_ACTIONS)).alias("content_interactions"),
                 F.count_if(a.isin(*WINDOW_ACTIONS)).alias("window_interactions"))
            .select("referrer", "referrer_visit_count", "page_visits", "interactions",
                    "content_interactions", "window_interactions", "window_start", "window_end"))


def status_code_analysis_summary(logs: DataFrame) -> DataFrame:
    """Per status and minute: count, mean response time, and running count and
    percentage in status-code order within the minute."""
    per = (_minutes(logs).groupBy("status_code", "window_start", "window_end")
           .agg(F.count(F.lit(1)).alias("count_status_code"),
                F.avg("response_time").alias("avg_response_time")))
    running = Window.partitionBy("window_start").orderBy("status_code").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("window_start")
    return (per.withColumn("cumulative_count", F.sum("count_status_code").over(running))
               .withColumn("cumulative_percentage",
                           F.col("cumulative_count") * 100.0 / F.sum("count_status_code").over(total))
               .select("status_code", "count_status_code", "avg_response_time", "cumulative_count",
                       "cumulative_percentage", "window_start", "window_end"))


def security_level_summary(logs: DataFrame) -> DataFrame:
    """Per security level and minute: request count and mean response time."""
    return (_minutes(logs).groupBy("security_level", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("request_count"), F.avg("response_time").alias("avg_response_time"))
            .select("security_level", "request_count", "avg_response_time", "window_start", "window_end"))


def _joined_up(parts: DataFrame, by: Sequence[str], gap: dt.timedelta) -> DataFrame:
    """Join each part of a session with the one before it if less than ``gap`` lies between them."""
    order = Window.partitionBy(*by).orderBy("session_start", "session_end")
    pause = F.col("session_start") - F.lag("session_end").over(order)
    opens = F.coalesce(pause >= F.make_dt_interval(secs=F.lit(gap.total_seconds())), F.lit(True))
    numbered = parts.withColumn("opens", opens.cast("long")).withColumn("session", F.sum("opens").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*by, "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors")).drop("session")


def web_sessions(logs: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Each user's visits: requests with less than ``gap`` between one and the next, with length, requests and errors.

    Visits are formed within each hour first and then joined across hours, so
    that a service account with a third of all requests is spread over tasks:
    an hour leaves few parts, however many requests it had.
    """
    time = F.col("request_timestamp")
    requests = logs.where(time.isNotNull()).groupBy("user_id", F.date_trunc("hour", time).alias("hour"), time.alias(
        "session_start")).agg(F.count("*").alias("requests"), F.count_if(F.col("status_code") >= 400).alias("errors"))
    hourly = _joined_up(requests.withColumn("session_end", F.col("session_start")), ["user_id", "hour"], gap)
    return _joined_up(hourly, ["user_id"], gap).select("user_id", "session_start", "session_end", "requests", "errors")


# ---- jobs over the raw tables ------------------------------------------------

def _logs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "web_logs")


def website_user_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    return website_user_metrics(_logs(spark, base))


def top_user_actions_job(spark: SparkSession, base: str) -> DataFrame:
    return top_user_actions(_logs(spark, base))


def referrer_activity_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return referrer_activity_summary(_logs(spark, base))


def status_code_analysis_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return status_code_analysis_summary(_logs(spark, base))


def security_level_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return security_level_summary(_logs(spark, base))


def web_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    return web_sessions(_logs(spark, base))


# ---- expected results as DuckDB SQL-------------------------------------------------

_MINUTES = """
  SELECT *, time_bucket(INTERVAL 1 MINUTE, request_timestamp) AS window_start,
         time_bucket(INTERVAL 1 MINUTE, request_timestamp) + INTERVAL 1 MINUTE AS window_end
  FROM web_logs WHERE request_timestamp IS NOT NULL"""

WEBSITE_USER_METRICS_SQL = f"""
SELECT username, count(username) AS total_requests, min(response_time) AS min_response_time,
  max(response_time) AS max_response_time, avg(response_time) AS avg_response_time,
  quantile_cont(response_time, 0.5) AS median_response_time,
  count(*) FILTER (WHERE status_code >= 400) AS total_errors,
  count(*) FILTER (WHERE user_action = 'login') AS login_count,
  count(*) FILTER (WHERE user_action = 'logout') AS logout_count,
  count(DISTINCT ip_address) AS unique_ips, window_start, window_end
FROM ({_MINUTES}) GROUP BY username, window_start, window_end
"""

TOP_USER_ACTIONS_SQL = f"""
SELECT user_action, count_user_activity, window_start, window_end FROM (
  SELECT user_action, count(*) AS count_user_activity, window_start, window_end
  FROM ({_MINUTES}) WHERE user_action IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY count_user_activity DESC, user_action) <= 5
"""

REFERRER_ACTIVITY_SUMMARY_SQL = f"""
SELECT referrer, count(referrer) AS referrer_visit_count,
  count(*) FILTER (WHERE user_action IN ('view_page', 'navigate_page')) AS page_visits,
  count(*) FILTER (WHERE user_action IN ('submit_form', 'login', 'logout')) AS interactions,
  count(*) FILTER (WHERE user_action IN ('scroll_page', 'download_file', 'upload_file')) AS content_interactions,
  count(*) FILTER (WHERE user_action IN ('close_window', 'open_new_tab')) AS window_interactions,
  window_start, window_end
FROM ({_MINUTES}) GROUP BY referrer, window_start, window_end
"""

STATUS_CODE_ANALYSIS_SUMMARY_SQL = f"""
WITH p AS (
  SELECT status_code, count(*) AS count_status_code, avg(response_time) AS avg_response_time,
         window_start, window_end
  FROM ({_MINUTES}) GROUP BY status_code, window_start, window_end)
SELECT status_code, count_status_code, avg_response_time,
  sum(count_status_code) OVER (PARTITION BY window_start ORDER BY status_code)::BIGINT AS cumulative_count,
  100.0 * sum(count_status_code) OVER (PARTITION BY window_start ORDER BY status_code)
        / sum(count_status_code) OVER (PARTITION BY window_start) AS cumulative_percentage,
  window_start, window_end
FROM p
"""

SECURITY_LEVEL_SUMMARY_SQL = f"""
SELECT security_level, count(*) AS request_count, avg(response_time) AS avg_response_time, window_start, window_end
FROM ({_MINUTES}) GROUP BY security_level, window_start, window_end
"""

WEB_SESSIONS_SQL = """
SELECT user_id, min(request_timestamp) AS session_start, max(request_timestamp) AS session_end, count(*) AS requests,
  count(*) FILTER (WHERE status_code >= 400) AS errors
FROM (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY request_timestamp) AS session
      FROM (SELECT *, coalesce(request_timestamp >= INTERVAL 5 MINUTE + lag(request_timestamp) OVER (
              PARTITION BY user_id ORDER BY request_timestamp), true) AS opens
            FROM web_logs WHERE request_timestamp IS NOT NULL))
GROUP BY user_id, session
"""
