"""Tables that streaming jobs keep current, stored as what each micro-batch changed.

A batch adds one folder and leaves older ones alone, so a stop at any moment
loses nothing, and a repeated batch only replaces its own folder by equal rows.
Readers see a batch whole or not at all. Every ``compact_every`` batches the
whole state is also written to a new folder, where reading starts from then on.
Older folders are kept for readers that still use them; what the storage's
retention rule removes later isn't read again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructType

BUCKET, DELETED, BATCH = "key_bucket", "key_deleted", "batch_id"


def overwrite_partitions(rows: DataFrame, path: str, *by: str) -> None:
    """Write ``rows``; partitions that they don't touch stay as they are. Spark splits large partitions into tasks."""
    (rows.hint("rebalance", *map(F.col, by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by).parquet(path))


def of_keys(rows: DataFrame, touched: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows whose key is among ``touched`` (``left_anti``: isn't). NULL keys count as equal."""
    other = touched.select(*[F.col(k).alias(f"touched_{i}") for i, k in enumerate(keys)])
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"touched_{i}"))
    return rows.join(other, same, how)


def subfolders(spark: SparkSession, path: str) -> set[str]:
    """Names of the folders in ``path``, in any storage that Spark reads; none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return {f.getPath().getName() for f in storage.listStatus(folder) if f.isDirectory()} if storage.exists(folder) else set()


class BatchLog:
    """Rows by the batch that wrote them. Rows of near keys lie together, so that Parquet skips most of the others."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = (), buckets: int = 64, compact_every: int = 50):
        self.spark, self.path, self.keys = spark, path, list(keys)
        self.buckets, self.compact_every = buckets, compact_every

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int") if self.keys else F.lit(0)

    def _start(self, upto: int | None) -> int:
        """The newest batch up to ``upto`` at which the whole state was written; 0 if there is none."""
        starts = sorted((int(name.removeprefix("from=")) for name in subfolders(self.spark, self.path)
                         if name.startswith("from=")), reverse=True)
        return next((s for s in starts if (upto is None or s <= upto)
                     and f"{BATCH}={s}" in subfolders(self.spark, f"{self.path}/from={s}")), 0)

    def _rows(self, schema: StructType | None, upto: int | None) -> DataFrame:
        folder = f"{self.path}/from={self._start(upto)}"
        if schema is None:
            rows = self.spark.read.parquet(folder)
        else:
            stored = StructType(list(schema.fields)).add(BUCKET, IntegerType()).add(BATCH, LongType())
            if not subfolders(self.spark, folder):
                return self.spark.createDataFrame([], stored)
            rows = self.spark.read.schema(stored).parquet(folder)
        return rows if upto is None else rows.where(F.col(BATCH) <= upto)

    def rows_of(self, touched: DataFrame, schema: StructType, upto: int | None = None) -> DataFrame:
        """Valid rows of some keys. The driver gets the numbers of their buckets, at most ``buckets``."""
        found = [r[0] for r in touched.select(self.bucket()).distinct().collect()]
        near = of_keys(self._rows(schema, upto).where(F.col(BUCKET).isin(found)), touched, self.keys)
        return self.current(near).drop(BUCKET, BATCH)

    def current(self, rows: DataFrame) -> DataFrame:
        """What of the stored rows is still valid."""
        return rows

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch."""
        start = self._start(batch_id - 1)
        self._put(rows, start, batch_id)
        if batch_id - start >= self.compact_every:
            self._put(self.current(self._rows(rows.schema, batch_id)), batch_id, batch_id)

    def _put(self, rows: DataFrame, start: int, batch_id: int) -> None:
        placed = rows.drop(BUCKET, BATCH).withColumn(BUCKET, self.bucket()).withColumn(BATCH, F.lit(batch_id).cast("long"))
        (placed.hint("rebalance", F.col(BUCKET)).sortWithinPartitions(BATCH, BUCKET).write.mode("overwrite")
               .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(f"{self.path}/from={start}"))

    def read(self, schema: StructType | None = None, upto: int | None = None) -> DataFrame:
        """Valid rows, as they were after batch ``upto``. With ``schema``, a table that nothing was written to is empty."""
        return self.current(self._rows(schema, upto)).drop(BUCKET, BATCH)


class KeyedTable(BatchLog):
    """The current rows of each key: those of the newest batch that touched it."""

    def current(self, rows: DataFrame) -> DataFrame:
        """Newest rows of each key. The join leaves a key with very many rows to several tasks."""
        newest = rows.groupBy(*[F.col(k).alias(f"newest_{i}") for i, k in enumerate(self.keys)]).agg(
            F.max(BATCH).alias("newest_batch"))
        same = F.col(BATCH) == F.col("newest_batch")
        for i, k in enumerate(self.keys):
            same = same & F.col(k).eqNullSafe(F.col(f"newest_{i}"))
        return rows.join(newest, same, "left_semi").where(~F.col(DELETED))

    def read(self, schema: StructType | None = None, upto: int | None = None) -> DataFrame:
        return super().read(schema and StructType(list(schema.fields)).add(DELETED, BooleanType()), upto).drop(DELETED)

    def rows_of(self, touched: DataFrame, schema: StructType, upto: int | None = None) -> DataFrame:
        return super().rows_of(touched, StructType(list(schema.fields)).add(DELETED, BooleanType()), upto).drop(DELETED)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Put ``rows`` in the place of all rows of their keys."""
        self.write(rows.withColumn(DELETED, F.lit(False)), batch_id)

    def replace(self, rows: DataFrame, touched: DataFrame, batch_id: int) -> None:
        """Put ``rows`` in the place of all rows of the ``touched`` keys."""
        gone = of_keys(touched.select(*self.keys).distinct(), rows, self.keys, "left_anti")
        self.write(rows.withColumn(DELETED, F.lit(False)).unionByName(
            gone.withColumn(DELETED, F.lit(True)), allowMissingColumns=True), batch_id)


class History(BatchLog):
    """All input rows so far, so that a key's result can be computed anew."""

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Keep a batch, and return all rows of the keys it touches."""
        self.write(batch, batch_id)
        return self.rows_of(batch.select(*self.keys).distinct(), batch.schema, batch_id)


class GroupedSums:
    """Row count and sums by key over another view, kept current from that view's changes alone.

    What a change takes away is subtracted, what it brings is added, so the
    other view is never read again. Sums should be of exact numbers. A group
    without rows disappears.
    """

    def __init__(self, table: KeyedTable, count: str = "rows", sums: Mapping[str, Column] | None = None):
        self.table, self.count, self.sums = table, count, dict(sums or {})

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Follow the changes of one batch: rows with ``op`` as ``diff`` names them."""
        sign = F.when(F.col("op").isin("insert", "update_after"), 1).otherwise(-1)
        moved = changes.groupBy(*self.table.keys).agg(F.sum(sign).alias(self.count), *[
            F.sum(F.coalesce(value, F.lit(0)) * sign).alias(name) for name, value in self.sums.items()])
        before = self.table.rows_of(moved, moved.schema, batch_id - 1)
        after = before.unionByName(moved).groupBy(*self.table.keys).agg(*[
            F.sum(c).cast(moved.schema[c].dataType).alias(c) for c in (self.count, *self.sums)])
        self.table.replace(after.where(F.col(self.count) > 0), moved, batch_id)


def log_rows(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a batch's rows to a folder of all batches, once, and return them as read back."""
    marked = rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
    overwrite_partitions(marked, path, BATCH)
    folders = subfolders(rows.sparkSession, path)
    if f"{BATCH}={batch_id}" not in folders:
        return rows.sparkSession.createDataFrame([], rows.schema)
    return rows.sparkSession.read.schema(marked.schema).parquet(path).where(F.col(BATCH) == batch_id).drop(BATCH)


def follow(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Give ``apply`` what has arrived on a stream since the last call, as numbered batches; after a stop the last one comes again."""
    (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
           .trigger(availableNow=True).start().awaitTermination())
