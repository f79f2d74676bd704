"""Views kept current by work that follows the change, not the size of what is stored.

Each class has a folder of its own and takes one batch after the other, by
``apply`` or ``run``. Batches are numbered upwards; one that comes again
changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.functions.scalar import epoch_micros
from rivulet.operators.time import is_ntz, rolling_sums, temporal_filter
from rivulet.plans import markets, pricing
from rivulet.streaming.keyed import BatchLog, GroupedSums, History, KeyedTable, of_keys

HOUR_MICROS = 3_600_000_000


class TrailingAverages:
    """``markets.avg_price_bid_ask_spread`` over a stream of ticks.

    A tick changes the averages of its asset from its own time to ``lookback``
    later, and no others. Only these are computed anew, from the ticks of the
    minutes around, also if the tick comes late.
    """

    def __init__(self, spark: SparkSession, folder: str, lookback: dt.timedelta = dt.timedelta(seconds=3)):
        self.lookback = lookback
        self.ticks = History(spark, f"{folder}/ticks", ["asset_id", "minute"])
        self.table = KeyedTable(spark, f"{folder}/averages", ["asset_id", "timestamp"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        minute = lambda t: F.date_trunc("minute", t)
        placed = batch.where(F.col("timestamp").isNotNull()).withColumn("minute", minute(F.col("timestamp")))
        self.ticks.write(placed, batch_id)
        reach = F.make_dt_interval(secs=F.lit(self.lookback.total_seconds()))
        around = F.sequence(minute(F.col("timestamp") - reach), minute(F.col("timestamp") + reach), F.expr("INTERVAL 1 MINUTE"))
        near = self.ticks.rows_of(placed.select("asset_id", F.explode(around).alias("minute")).distinct(), placed.schema, batch_id)
        marked = near.select("asset_id", "timestamp", F.lit(0).alias("new")).unionAll(
            placed.select("asset_id", "timestamp", F.lit(1).alias("new")))
        changed = rolling_sums(marked, ["asset_id"], "timestamp", self.lookback, {"recent": F.col("new")}).where("recent > 0")
        self.table.upsert(of_keys(markets.avg_price_bid_ask_spread(near, self.lookback), changed, self.table.keys), batch_id)


class StockLevels:
    """``pricing.product_stock_status`` over streams of purchases and restocks.

    What comes in and goes out is summed by minute and by hour. A reader adds up
    the hours before and the minutes since, so a late event changes two numbers
    instead of every level after it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        table = lambda grain: KeyedTable(spark, f"{folder}/{grain}", ["product_id", grain])
        self.sums = {grain: GroupedSums(table(grain), "moves", {"change": F.col("change")}) for grain in ("minute", "hour")}

    def apply(self, moves: DataFrame, batch_id: int) -> None:
        """Count a batch of ``product_id, time, change``; ``change`` is negative for purchases."""
        timed = moves.where(F.col("time").isNotNull()).withColumn("op", F.lit("insert"))
        for grain, sums in self.sums.items():
            sums.apply(timed.withColumn(grain, F.date_trunc(grain, "time").cast(moves.schema["time"].dataType)), batch_id)

    def status(self, inventory: DataFrame) -> DataFrame:
        hours, minutes = (self.sums[grain].table.read() for grain in ("hour", "minute"))
        earlier = Window.partitionBy("product_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
        carried = hours.select("product_id", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
        within = Window.partitionBy("product_id", "hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
        hour = F.date_trunc("hour", "minute").cast(minutes.schema["minute"].dataType)
        levels = minutes.withColumn("hour", hour).join(carried, ["product_id", "hour"]).select(
            "product_id", F.col("minute").alias("window_start"), (F.sum("change").over(within) + F.col("carried")).alias("net"))
        return pricing.stock_status(inventory, levels)


class MovingView:
    """A view of rows in a time span that ends a fixed time before now, so that rows enter and leave as the clock moves.

    ``view(rows, now)`` computes it, each key from its own rows. A run, which may
    bring no input, looks up the rows that have crossed one of the ``bounds``
    since the last run, by the hours in which they lie, and computes their keys
    anew.
    """

    def __init__(self, spark: SparkSession, folder: str, view: Callable[[DataFrame, dt.datetime], DataFrame],
                 keys: Sequence[str], time: str, bounds: Sequence[dt.timedelta]):
        self.spark, self.view, self.time, self.bounds = spark, view, time, bounds
        self.rows = History(spark, f"{folder}/rows", keys)
        self.times = History(spark, f"{folder}/times", ["hour"])
        self.table = KeyedTable(spark, f"{folder}/view", keys)
        self.runs = BatchLog(spark, f"{folder}/runs")

    def run(self, batch: DataFrame, now: dt.datetime, run: int) -> None:
        """Add a batch of rows and move the clock on to ``now``; a time without a zone is in UTC."""
        hour = F.floor(epoch_micros(self.time, ntz=is_ntz(batch, self.time)) / HOUR_MICROS)
        timed = batch.select(*self.rows.keys, self.time, hour.alias("hour")).where(F.col("hour").isNotNull())
        self.rows.write(batch, run)
        self.times.write(timed, run)
        at = now.replace(tzinfo=now.tzinfo or dt.timezone.utc)
        schema = StructType().add("now", "double")
        last = self.runs.read(schema, run - 1).agg(F.max("now")).first()[0]
        touched = batch.select(*self.rows.keys)
        for bound in self.bounds if last is not None else ():
            ends = [int((t - bound.total_seconds()) // 3600) for t in (last, at.timestamp())]
            hours = self.spark.range(ends[0], ends[1] + 1).toDF("hour")
            since = dt.timedelta(seconds=at.timestamp() - last)
            crossed = temporal_filter(self.times.rows_of(hours, timed.schema, run), self.time, now, bound + since, bound, True)
            touched = touched.unionByName(crossed.select(*self.rows.keys))
        touched = touched.distinct()
        self.table.replace(self.view(self.rows.rows_of(touched, batch.schema, run), now), touched, run)
        self.runs.write(self.spark.createDataFrame([(at.timestamp(),)], schema), run)


class TopRows:
    """The ``k`` rows of a keyed table with the greatest ``value``, ties by key, and a reserve of the next ones.

    Changed rows move within the reserve, enter it or drop out. The table is read
    as a whole only when so many have dropped out that fewer than ``k`` are left.
    The driver holds ``k + reserve`` rows.
    """

    def __init__(self, source: KeyedTable, folder: str, value: str, k: int, reserve: int = 100):
        [self.key] = source.keys
        self.source, self.value, self.k, self.size, self.refills = source, value, k, k + reserve, 0
        self.table = KeyedTable(source.spark, folder, ["list"])

    def _best(self, rows: DataFrame) -> list[tuple]:
        found = rows.select(self.value, self.key).orderBy(F.desc(self.value), F.asc(self.key)).limit(self.size).collect()
        return [tuple(r) for r in found]

    def apply(self, touched: DataFrame, schema: StructType, batch_id: int) -> None:
        """Follow a batch that has changed the ``touched`` keys of the source, whose rows have this ``schema``."""
        kind = StructType().add("list", "integer").add(schema[self.value]).add(schema[self.key]).add("whole", "boolean")
        order = lambda row: (-row[0], (row[1] is not None, row[1]))
        stored = self.table.read(kind, batch_id - 1).collect()
        kept = sorted(((r[self.value], r[self.key]) for r in stored), key=order)
        whole = bool(stored) and stored[0].whole  # the reserve then holds every row there is
        if kept:
            moved = {r[0] for r in of_keys(self.source.spark.createDataFrame([(key,) for _, key in kept], StructType().add(
                schema[self.key])), touched, [self.key]).collect()}
            changed = self.source.rows_of(touched, schema, batch_id)
            if not whole:  # what ranks after the last kept row may have better ones outside
                least, last = kept[-1]
                changed = changed.where((F.col(self.value) > least) | (F.col(self.value) == least) & (
                    F.lit(last is not None) & F.col(self.key).isNull() | (F.col(self.key) <= last)))
            kept = sorted([r for r in kept if r[1] not in moved] + self._best(changed), key=order)
            whole, kept = whole and len(kept) <= self.size, kept[:self.size]
        if len(kept) < self.k and not whole:
            self.refills += 1
            kept = self._best(self.source.read(schema, batch_id))
            whole = len(kept) < self.size
        lists = self.source.spark.createDataFrame([(0,)], StructType().add("list", "integer"))
        self.table.replace(self.source.spark.createDataFrame([(0, *row, whole) for row in kept], kind), lists, batch_id)

    def read(self) -> DataFrame:
        """The ``k`` greatest rows."""
        return self.table.read().select(self.key, self.value).orderBy(F.desc(self.value), F.asc(self.key)).limit(self.k)
