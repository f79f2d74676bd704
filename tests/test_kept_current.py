"""Stored results that follow their inputs: after every delivery they equal the result over all input so far,
and a batch that comes again changes nothing."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rivulet.plans import airline, orderbook
from rivulet.session import work_path
from rivulet.sources import changefeed
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming import documents, outbox, shop
from rivulet.streaming.keyed import KeyedTable
from rivulet.streaming.quarantine import ACCEPTED, REJECTED, CheckedFeed
from support import assert_same_rows, duck_rows, odd_dir, sf_dir
from test_streaming import _rows, _split_table


def test_only_changed_files_are_embedded(spark):
    log = work_path(spark, "embedded", unique=True)

    def embedder(texts: pd.Series) -> pd.Series:  # notes what it is given
        import os
        import uuid
        os.makedirs(log, exist_ok=True)
        with open(f"{log}/{uuid.uuid4()}", "w") as f:
            f.write("\n".join(texts))
        return texts.map(lambda t: [float(len(t))] if t else None)

    def embedded():
        import os
        names = os.listdir(log) if os.path.exists(log) else []
        texts = sorted(t for n in names for t in open(f"{log}/{n}").read().split("\n"))
        for n in names:
            os.remove(f"{log}/{n}")
        return texts

    store = KeyedTable(spark, work_path(spark, "store", unique=True), ["file_name"])
    deliveries = [([("a", 1, "first"), ("b", 2, "text"), ("a", 3, "second"), ("c", 4, None)], ["second", "text"]),
                  ([("b", 5, "text"), ("a", 6, "third"), ("d", 7, "new")], ["new", "third"]),
                  ([("a", 2, "late"), ("c", 8, "now"), ("d", 9, None)], ["now"])]
    newest = {}
    for n, (rows, changed) in enumerate(deliveries):
        delivery = spark.createDataFrame(rows, "file_name string, version long, content string")
        for name, version, content in rows:
            newest[name] = max(newest.get(name, (0, None)), (version, content), key=lambda x: x[0])
        for expected in (changed, changed):  # the second time as after a stop
            documents.refresh(store, delivery, n, embedder)
            assert embedded() == expected
        found = {r.file_name: (r.version, r.content, r.embedding) for r in store.read().collect()}
        assert found == {k: (v, c, c and [float(len(c))]) for k, (v, c) in newest.items()}


def test_shop_tables_change_together(spark):
    base, deliver = _split_table("change_feed", parts=3)
    folder = work_path(spark, "shop", unique=True)
    for i in range(3):
        deliver(i)
        replica = shop.ShopReplica(spark, folder)
        replica.follow(stream_table(spark, base, "change_feed"))
        feed = read_table(spark, base, "change_feed")
        for name in changefeed.SCHEMAS:
            assert _rows(replica.current(name)) == _rows(changefeed.current_state(feed, name))
    before = _rows(replica.report())
    assert _rows(replica.feed.read(REJECTED, feed.schema)) == _rows(changefeed.rejects(feed).distinct())
    # A batch that stops before it is complete isn't seen; the same batch, come again, is.
    added = spark.createDataFrame([(10**9, "users", "insert", 10**9, None, '{"user_id": 1000000000}')], feed.schema)
    after = replica.newest_commit() + 1
    commits, replica.commits = replica.commits, None
    with pytest.raises(AttributeError):
        replica.apply(added, after)
    replica.commits = commits
    assert _rows(replica.report()) == before
    for _ in range(2):
        replica.apply(added, after)
        [old], [new] = ([r for r in rows if r[0] == "users"] for rows in (before, _rows(replica.report())))
        assert new == ("users", old[1] + 1, old[2], old[3] + 1, old[4], old[5])


@pytest.mark.parametrize("base", [odd_dir(), sf_dir("0.01")])
def test_shop_report(spark, base):
    assert assert_same_rows(shop.sync_shop_tables_job(spark, base), shop.SYNC_SHOP_TABLES_SQL, base) == 3


def test_every_record_is_accepted_or_rejected(spark):
    orders = read_table(spark, odd_dir(), "order_events").withColumn(
        "action", F.when(F.col("size") % 3 == 0, F.lit("?")).otherwise(F.col("action")))
    feed = CheckedFeed(spark, work_path(spark, "checked", unique=True), orderbook.with_reason)
    assert feed.read(REJECTED, orders.schema).count() == 0
    halves = orders.where("size % 2 = 0"), orders.where("coalesce(size % 2 <> 0, true)")
    for n, half in enumerate([*halves, halves[1]]):
        feed.add(half, min(n, 1))
    both = feed.read(ACCEPTED, orders.schema).unionByName(feed.read(REJECTED, orders.schema))
    assert _rows(both.drop("reason")) == _rows(orders)
    assert feed.read(REJECTED, orders.schema).select("reason").distinct().collect() == [("unknown_action",)]


def test_messages_go_out_once(spark):
    path = work_path(spark, "outbox", unique=True)

    def sent(rows, run):
        messages = outbox.messages_of(spark.createDataFrame(rows, "a int, b string"), "t")
        outbox.publish(messages, path, run)
        return sorted(tuple(r) for r in outbox.read_outbox(messages, path).select("message_value", "batch_id").collect())

    one, two = '{"a":1,"b":null}', '{"a":2,"b":"x"}'
    for _ in range(2):
        assert sent([(1, None), (1, None)], 0) == [(one, 0), (one, 0)]
    for _ in range(2):
        assert sent([(1, None), (1, None), (1, None), (2, "x")], 1) == [(one, 0), (one, 0), (one, 1), (two, 1)]


@pytest.mark.parametrize("base", [odd_dir(), sf_dir("0.01")])
def test_meal_status(spark, base):
    assert assert_same_rows(airline.flight_meal_status_job(spark, base), airline.FLIGHT_MEAL_STATUS_SQL, base) > 0
    assert len(duck_rows(airline.MEAL_SHORTAGE_NOTIFICATION_SQL, sf_dir("0.01"))[1]) > 0
