"""Order-book surveillance: normalising exchange codes, spoofing alerts and the
prevailing quote at each trade.

Inputs: ``orders`` (``ts_event, symbol, exchange, side, price, size, action,
order_id``) with single-letter exchange codes, and ``quotes`` (``ts_event,
symbol, exchange, bid_px_00, ask_px_00``), the best bid and offer snapshots.
"""

from __future__ import annotations

import datetime as dt
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.changes import diff
from rivulet.operators.joins import asof_join, band_join
from rivulet.operators.time import tumble
from rivulet.sources.tables import read_table

# Exchange action codes and the event types they stand for.
ACTION_CODES = {"A": "add", "M": "modify", "C": "cancel", "R": "clear", "T": "trade", "F": "fill", "N": "none"}

ORDER_COLUMNS = ["ts_event", "symbol", "exchange", "side", "price", "size", "event_type", "order_id"]


def _event_type():
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(ACTION_CODES.items())])
    return lookup[F.col("action")]


def normalize_order_events(orders: DataFrame) -> DataFrame:
    """Named sides and event types; rows with an unknown action code are dropped.

    Side ``B`` is the bid; every other code (and NULL) is the ask.
    """
    side = F.when(F.col("side") == "B", "bid").otherwise("ask")
    return (orders.where(F.col("action").isin(*ACTION_CODES))
                  .select("ts_event", "symbol", "exchange", side.alias("side"), "price", "size",
                          _event_type().alias("event_type"), "order_id"))


def with_reason(orders: DataFrame) -> DataFrame:
    """Order events with the ``reason`` ``unknown_action`` if ``normalize_order_events`` drops them, else NULL."""
    known = F.coalesce(F.col("action").isin(*ACTION_CODES), F.lit(False))
    return orders.withColumn("reason", F.when(~known, "unknown_action"))


def spoofing_alerts(orders: DataFrame, quotes: DataFrame, lookback: dt.timedelta = dt.timedelta(seconds=1),
                    min_size: int = 1000, price_band: float = 0.01,
                    window: dt.timedelta = dt.timedelta(seconds=5), min_count: int = 1) -> DataFrame:
    """Count large cancels priced within ``price_band`` of a same-side quote
    from the last ``lookback``, per symbol, exchange and tumbling window.

    Each (cancel, quote) match counts once, so a cancel near three quotes
    counts three. Only cancels above ``min_size`` can qualify, so they are
    selected before the band join (an order with no match never counts).
    """
    norm = normalize_order_events(orders)
    cancels = norm.where((F.col("event_type") == "cancel") & (F.col("size") > min_size))
    q = quotes.select("ts_event", "symbol", "exchange", "bid_px_00", "ask_px_00")
    j = band_join(cancels, q, ["symbol", "exchange"], "ts_event", "ts_event", lookback, 0, right_prefix="q_")
    near = lambda px: F.abs(F.col("price") - F.col(px)) < F.lit(price_band) * F.col(px)
    qualifies = (((F.col("side") == "bid") & near("q_bid_px_00"))
                 | ((F.col("side") == "ask") & near("q_ask_px_00")))
    hits = tumble(j.where(qualifies), "ts_event", window)
    return (hits.groupBy("window_start", "symbol", "exchange")
                .agg(F.count(F.lit(1)).alias("num_cancellations"))
                .where(F.col("num_cancellations") > min_count))


def spoofing_alert_feed(orders: DataFrame, quotes: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Alerts to pass on once data after ``cutoff`` arrives: new or changed
    alert rows (``insert`` or ``update``), never retractions."""
    before = spoofing_alerts(orders.where(F.col("ts_event") < F.lit(cutoff)),
                             quotes.where(F.col("ts_event") < F.lit(cutoff)))
    after = spoofing_alerts(orders, quotes)
    changes = diff(before, after, ["window_start", "symbol", "exchange"])
    out = changes.where(F.col("op").isin("insert", "update_after"))
    return out.select(F.when(F.col("op") == "insert", "insert").otherwise("update").alias("op"),
                      "window_start", "symbol", "exchange", "num_cancellations")


def trade_prevailing_quote(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each trade or fill with the latest quote of its symbol and exchange at or
    before it; among quotes at that time the larger bid, then larger ask wins."""
    trades = normalize_order_events(orders).where(F.col("event_type").isin("trade", "fill"))
    q = quotes.select(F.col("ts_event").alias("quote_ts"), "symbol", "exchange", "bid_px_00", "ask_px_00")
    j = asof_join(trades, q, ["symbol", "exchange"], "ts_event", "quote_ts",
                  ["quote_ts", "bid_px_00", "ask_px_00"], tie_order=["bid_px_00", "ask_px_00"])
    return j.withColumn("mid_price", (F.col("bid_px_00") + F.col("ask_px_00")) / 2)


# ---- jobs over the raw tables ------------------------------------------------

DEFAULT_FEED_CUTOFF = dt.datetime(2026, 3, 2, 17, 30, tzinfo=dt.timezone.utc)


def normalize_order_events_job(spark: SparkSession, base: str) -> DataFrame:
    return normalize_order_events(read_table(spark, base, "order_events"))


def spoofing_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    return spoofing_alerts(read_table(spark, base, "order_events"), read_table(spark, base, "book_quotes"))


def spoofing_alert_feed_job(spark: SparkSession, base: str, cutoff: dt.datetime = DEFAULT_FEED_CUTOFF) -> DataFrame:
    return spoofing_alert_feed(read_table(spark, base, "order_events"), read_table(spark, base, "book_quotes"),
                               cutoff)


def trade_prevailing_quote_job(spark: SparkSession, base: str) -> DataFrame:
    return trade_prevailing_quote(read_table(spark, base, "order_events"), read_table(spark, base, "book_quotes"))


# ---- expected results as DuckDB SQL-------------------------------------------------

NORMALIZE_ORDER_EVENTS_SQL = """
SELECT ts_event, symbol, exchange, CASE WHEN side = 'B' THEN 'bid' ELSE 'ask' END AS side, price, size,
  CASE action WHEN 'A' THEN 'add' WHEN 'M' THEN 'modify' WHEN 'C' THEN 'cancel' WHEN 'R' THEN 'clear'
              WHEN 'T' THEN 'trade' WHEN 'F' THEN 'fill' WHEN 'N' THEN 'none' END AS event_type, order_id
FROM order_events WHERE action IN ('A', 'M', 'C', 'R', 'T', 'F', 'N')
"""


def _alerts_sql(cutoff: str | None = None) -> str:
    before = f"o.ts_event < {cutoff} AND q.ts_event < {cutoff}" if cutoff else "TRUE"
    return f"""
SELECT time_bucket(INTERVAL 5 SECOND, o.ts_event) AS window_start, o.symbol, o.exchange,
       count(*) AS num_cancellations
FROM ({NORMALIZE_ORDER_EVENTS_SQL}) o
JOIN book_quotes q ON o.symbol = q.symbol AND o.exchange = q.exchange
  AND q.ts_event BETWEEN o.ts_event - INTERVAL 1 SECOND AND o.ts_event
WHERE o.event_type = 'cancel' AND o.size > 1000
  AND ((o.side = 'bid' AND abs(o.price - q.bid_px_00) < 0.01 * q.bid_px_00)
    OR (o.side = 'ask' AND abs(o.price - q.ask_px_00) < 0.01 * q.ask_px_00))
  AND {before}
GROUP BY ALL HAVING count(*) > 1
"""


SPOOFING_ALERTS_SQL = _alerts_sql()

SPOOFING_ALERT_FEED_SQL = f"""
WITH b AS ({_alerts_sql("TIMESTAMPTZ '2026-03-02 17:30:00+00'")}), a AS ({SPOOFING_ALERTS_SQL})
SELECT CASE WHEN b.window_start IS NULL THEN 'insert' ELSE 'update' END AS op,
       a.window_start, a.symbol, a.exchange, a.num_cancellations
FROM a LEFT JOIN b USING (window_start, symbol, exchange)
WHERE b.window_start IS NULL OR b.num_cancellations <> a.num_cancellations
"""

TRADE_PREVAILING_QUOTE_SQL = f"""
WITH q AS (
  SELECT ts_event AS quote_ts, symbol, exchange, bid_px_00, ask_px_00 FROM book_quotes
  QUALIFY row_number() OVER (PARTITION BY symbol, exchange, ts_event
                             ORDER BY bid_px_00 DESC NULLS LAST, ask_px_00 DESC NULLS LAST) = 1),
o AS (SELECT * FROM ({NORMALIZE_ORDER_EVENTS_SQL}) WHERE event_type IN ('trade', 'fill'))
SELECT o.ts_event, o.symbol, o.exchange, o.side, o.price, o.size, o.event_type, o.order_id,
       q.quote_ts, q.bid_px_00, q.ask_px_00, (q.bid_px_00 + q.ask_px_00) / 2 AS mid_price
FROM o ASOF LEFT JOIN q ON o.symbol = q.symbol AND o.exchange = q.exchange AND o.ts_event >= q.quote_ts
"""
