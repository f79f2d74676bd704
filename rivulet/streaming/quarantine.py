"""Setting aside records that can't be typed or applied.

A check is a function that adds a ``reason`` to each record of a feed: why it is
rejected, or NULL. ``rivulet.plans.wiki``, ``rivulet.plans.flights``,
``rivulet.plans.orderbook`` and ``rivulet.sources.changefeed`` have one each,
named ``with_reason``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rivulet.streaming.keyed import BATCH, overwrite_partitions, subfolders

ACCEPTED, REJECTED = "accepted", "rejected"


class CheckedFeed:
    """The records of a feed in two tables, accepted and rejected ones, both written in one scan.

    Every record is in one of them, with its ``reason``. A batch that is
    written again replaces its own records.
    """

    def __init__(self, spark: SparkSession, path: str, check: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.check = spark, path, check

    def add(self, batch: DataFrame, batch_id: int) -> None:
        outcome = F.when(F.col("reason").isNull(), ACCEPTED).otherwise(REJECTED)
        marked = self.check(batch).withColumn("outcome", outcome).withColumn(BATCH, F.lit(batch_id).cast("long"))
        overwrite_partitions(marked, self.path, "outcome", BATCH)

    def read(self, outcome: str, schema: StructType, batch_id: int | None = None) -> DataFrame:
        """Accepted or rejected records with the feed's ``schema`` and ``reason``; of one batch, if given."""
        stored = StructType(list(schema.fields)).add("reason", StringType())
        if f"outcome={outcome}" not in subfolders(self.spark, self.path):
            return self.spark.createDataFrame([], stored)
        rows = self.spark.read.schema(StructType(list(stored.fields)).add(BATCH, "long")).parquet(f"{self.path}/outcome={outcome}")
        return (rows if batch_id is None else rows.where(F.col(BATCH) == batch_id)).drop(BATCH)


def count_reasons(rejected: Mapping[str, DataFrame]) -> DataFrame:
    """Number of rejected records by ``feed`` and ``reason``."""
    return reduce(DataFrame.unionByName, [
        rows.groupBy("reason").agg(F.count("*").alias("records")).select(F.lit(feed).alias("feed"), "reason", "records")
        for feed, rows in rejected.items()])
