import pytest

from rivulet.plans import orderbook
from support import assert_same_rows, sf_dir, odd_dir

CASES = [
    ("normalize_order_events", orderbook.normalize_order_events_job, orderbook.NORMALIZE_ORDER_EVENTS_SQL),
    ("spoofing_alerts", orderbook.spoofing_alerts_job, orderbook.SPOOFING_ALERTS_SQL),
    ("spoofing_alert_feed", orderbook.spoofing_alert_feed_job, orderbook.SPOOFING_ALERT_FEED_SQL),
    ("trade_prevailing_quote", orderbook.trade_prevailing_quote_job, orderbook.TRADE_PREVAILING_QUOTE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("base", ["sf", "odd"])
def test_matches_duckdb_sql(spark, name, job, sql, base):
    folder = sf_dir("0.01") if base == "sf" else odd_dir()
    n = assert_same_rows(job(spark, folder), sql, folder)
    assert n > 0


def test_rejects_hold_unknown_codes(spark):
    folder = odd_dir()
    raw = spark.read.parquet(f"{folder}/order_events.parquet")
    kept = orderbook.normalize_order_events(raw).count()
    rejected = orderbook.with_reason(raw).where("reason = 'unknown_action'").count()
    assert kept + rejected == raw.count()
