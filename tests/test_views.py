"""Views that follow their inputs equal the batch result after every batch, and touch no more than the change does."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from rivulet.plans import airline, pricing, warehouse
from rivulet.session import work_path
from rivulet.sources.tables import read_table
from rivulet.streaming.keyed import BATCH, GroupedSums, KeyedTable
from rivulet.streaming.views import MovingView, StockLevels, TopRows
from test_streaming import _rows


def test_late_stock_moves(spark):
    rng = random.Random(2)
    begin = dt.datetime(2026, 3, 1, 22)
    inventory = spark.createDataFrame([(p, f"p{p}", 30, 5, 1) for p in range(4)],
                                      "product_id long, product_name string, stock_level int, reorder_threshold int, base_price int")
    moves = [(rng.randrange(5), None if i == 7 else begin + dt.timedelta(minutes=rng.randrange(300)),
              rng.choice([None, 1, 2, -1, -3])) for i in range(200)]
    levels, kind = StockLevels(spark, work_path(spark, "stock", unique=True)), "product_id long, time timestamp_ntz, change long"
    for n in range(2):  # the second half is as old as the first
        for _ in range(n + 1):
            levels.apply(spark.createDataFrame(moves[100 * n:100 * n + 100], kind), n)
        so_far = spark.createDataFrame(moves[:100 * n + 100], kind)
        bought, added = (so_far.where(which).select("product_id", F.abs("change").alias("quantity"), "time")
                         for which in ("change < 0", "coalesce(change > 0, true)"))
        assert _rows(levels.status(inventory)) == _rows(pricing.product_stock_status(inventory, bought, added))


def test_rows_leave_as_the_clock_moves(spark):
    now = dt.datetime(2026, 3, 20)
    sales = spark.createDataFrame([(w, p, w + p, now - dt.timedelta(hours=30 * w + p)) for w in range(9) for p in range(3)] + [
        (1, 1, 5, None)], "warehouse_id int, product_id int, quantity_sold int, timestamp timestamp_ntz")
    view = MovingView(spark, work_path(spark, "recent", unique=True), warehouse.recent_sales, ["warehouse_id", "product_id"],
                      "timestamp", [dt.timedelta(days=7)])
    left = []
    for n, hours in enumerate([0, 1, 1, 40, 400]):
        time = now + dt.timedelta(hours=hours)
        view.run(sales if n == 0 else sales.limit(0), time, n)
        assert _rows(view.table.read()) == _rows(warehouse.recent_sales(sales, time))
        left.append(view.table.read().count())
    assert left[0] > left[3] > left[4] == 0
    written = spark.read.parquet(f"{view.table.path}/from=0").groupBy(BATCH).count().collect()
    assert dict(map(tuple, written))[3] < left[0]  # only keys with a sale that has left


def test_check_in_opens_and_closes_without_input(spark):
    now = dt.datetime(2026, 3, 20)
    flights = spark.createDataFrame([(i, f"F{i}", now - dt.timedelta(hours=i), i % 5 > 0, "x") for i in range(40, 90)],
                                    "passenger_ref_number long, flight_id string, departure_time timestamp_ntz, opted_in boolean, "
                                    "contact_info string")
    view = MovingView(spark, work_path(spark, "checkin", unique=True), airline.checkin_open_notification,
                      ["passenger_ref_number"], "departure_time", [dt.timedelta(hours=72), dt.timedelta(hours=48)])
    for n, hours in enumerate([0, 6, 100]):
        time = now + dt.timedelta(hours=hours)
        view.run(flights if n == 0 else flights.limit(0), time, n)
        assert _rows(view.table.read()) == _rows(airline.checkin_open_notification(flights, time))


def test_top_pages_as_visitors_change_age(spark):
    """Pages are ranked by how many visitors under 35 they have; visitors grow older and leave."""
    rng = random.Random(6)
    base = work_path(spark, "top", unique=True)
    pages = GroupedSums(KeyedTable(spark, f"{base}/pages", ["page_id"]), "unique_visitors")
    top = TopRows(pages.table, f"{base}/top", "unique_visitors", k=3, reserve=2)
    visits = {(rng.randrange(12), user) for user in range(60) for _ in range(3)}
    young = Counter()
    for n in range(6):
        changes = [("insert", *v) for v in visits if v[1] % 2 == 0] if n == 0 else [
            ("insert" if n == 1 else "delete", *v) for v in visits if v[1] % 2 == (n == 1) and v[1] % 5 == n - 1 and young[v] == (n > 1)]
        for op, *visit in changes:
            young[tuple(visit)] = op == "insert"
        rows = spark.createDataFrame(changes, "op string, page_id long, user_id long")
        for _ in range(2):
            pages.apply(rows, n)
            top.apply(rows.select("page_id").distinct(), pages.table.read().schema, n)
        if n == 1:  # pages that only gain visitors don't make it read all pages again
            assert top.refills == 2
        counts = Counter(page for (page, _), there in young.items() if there)
        assert [tuple(r) for r in top.read().collect()] == sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:3]
