"""A replica of a shop's users, products and sales, kept current from its change feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.plans.commerce import (APPLY_CDC_PRODUCTS_SQL, APPLY_CDC_SALES_SQL, APPLY_CDC_USERS_SQL,
                                    CHANGE_FEED_REJECTS_SQL)
from rivulet.session import work_path
from rivulet.sources import changefeed
from rivulet.sources.tables import stream_table
from rivulet.streaming.jobs import source_key
from rivulet.streaming.keyed import BatchLog, KeyedTable, follow
from rivulet.streaming.quarantine import ACCEPTED, REJECTED, CheckedFeed

COMMIT = (StructType().add("batch", "long").add("table_name", "string").add("changes", "long").add("rejected", "long")
          .add("last_seq", "long"))


def newest_image(changes: DataFrame) -> DataFrame:
    """The change of each ``row_key`` with the greatest ``seq``, deletes included."""
    return changes.groupBy("row_key").agg(F.max_by(F.struct("*"), "seq").alias("newest")).select("newest.*")


class ShopReplica:
    """Three tables that one micro-batch changes together.

    A batch first writes the tables and then notes itself among the commits.
    Readers take every table as of the newest noted batch, so they see all three
    at the same point of the feed, also while a batch is being written. Deletes
    stay in the tables, so that an older change that comes late revives nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.tables = {name: KeyedTable(spark, f"{folder}/{name}", ["row_key"]) for name in changefeed.SCHEMAS}
        self.feed = CheckedFeed(spark, f"{folder}/changes", changefeed.with_reason)
        self.commits = BatchLog(spark, f"{folder}/commits")

    def image_schema(self, name: str) -> StructType:
        fields = [f"{column} {kind}" for column, kind in changefeed.SCHEMAS[name] if column != changefeed.KEY_FIELDS[name]]
        return StructType.fromDDL(", ".join(["row_key long", "seq long", "op string", *fields]))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch of changes, no ``seq`` of which has come before."""
        self.feed.add(batch, batch_id)
        accepted, rejected = (self.feed.read(outcome, batch.schema, batch_id) for outcome in (ACCEPTED, REJECTED))
        for name, table in self.tables.items():
            schema = self.image_schema(name)
            typed = changefeed.parsed(accepted.where(F.col("table_name") == name)).select(
                F.col("row_key"), "seq", "op", *changefeed.typed_image(name)).select(schema.names)
            table.upsert(newest_image(typed.unionByName(table.rows_of(typed, schema, batch_id - 1))), batch_id)
        both = accepted.withColumn("good", F.lit(1)).unionByName(rejected.withColumn("good", F.lit(0)))
        self.commits.write(both.groupBy("table_name").agg(
            F.sum("good").alias("changes"), F.sum(1 - F.col("good")).alias("rejected"), F.max("seq").alias("last_seq"))
            .withColumn("batch", F.lit(batch_id).cast("long")).select(COMMIT.names), batch_id)

    def follow(self, feed: DataFrame) -> None:
        """Apply what a stream of changes has brought since the last call; each ``seq`` counts once, however often it comes."""
        follow(feed.dropDuplicates(["seq"]), self.apply, f"{self.folder}/checkpoint")

    def newest_commit(self) -> int:
        """The newest batch that is complete in all tables; -1 if there is none."""
        newest = self.commits.read(COMMIT).agg(F.max("batch")).first()[0]
        return -1 if newest is None else newest

    def read(self, name: str, upto: int | None = None) -> DataFrame:
        """Newest change of every key of a table, at the newest common point or after batch ``upto``."""
        return self.tables[name].read(self.image_schema(name), self.newest_commit() if upto is None else upto)

    def current(self, name: str, upto: int | None = None) -> DataFrame:
        """The table's rows as the shop has them."""
        key = changefeed.KEY_FIELDS[name]
        live = self.read(name, upto).where("op <> 'delete'").withColumn(key, F.col("row_key"))
        return live.select([column for column, _ in changefeed.SCHEMAS[name]])

    def report(self) -> DataFrame:
        """Per table: changes applied and rejected, rows now there, keys deleted, and sales without a user or product."""
        upto = self.newest_commit()
        sales, users, products = (self.current(name, upto) for name in ("sales", "users", "products"))
        whole = sales.join(users, "user_id", "left_semi").join(products, "product_id", "left_semi")
        parts = [self.commits.read(COMMIT).where(F.col("batch") <= upto).select("table_name", "changes", "rejected"),
                 whole.agg((-F.count("*")).alias("orphan_rows")).withColumn("table_name", F.lit("sales"))]
        for name in self.tables:
            live = F.count_if(F.col("op") != "delete")
            parts.append(self.read(name, upto).agg(
                live.alias("live_rows"), F.count_if(F.col("op") == "delete").alias("deleted_keys"),
                (live if name == "sales" else F.lit(0)).cast("long").alias("orphan_rows")).withColumn("table_name", F.lit(name)))
        counts = ["changes", "rejected", "live_rows", "deleted_keys", "orphan_rows"]
        both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        return both.where(F.col("table_name").isin(*self.tables)).groupBy("table_name").agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


def sync_shop_tables_job(spark: SparkSession, base: str) -> DataFrame:
    """Bring the replica up to date with the change feed and report on its tables."""
    replica = ShopReplica(spark, work_path(spark, "state", "shop", source_key(base)))
    replica.follow(stream_table(spark, base, "change_feed"))
    return replica.report()


_STATE = "\nUNION ALL\n".join(f"""SELECT '{name}' AS table_name, count(*) FILTER (WHERE op <> 'delete') AS live_rows,
  count(*) FILTER (WHERE op = 'delete') AS deleted_keys FROM newest WHERE table_name = '{name}'""" for name in changefeed.SCHEMAS)

SYNC_SHOP_TABLES_SQL = f"""
WITH feed AS (SELECT DISTINCT * FROM change_feed),
bad AS (SELECT DISTINCT seq FROM ({CHANGE_FEED_REJECTS_SQL})),
newest AS (SELECT * FROM feed ANTI JOIN bad USING (seq)
           QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY seq DESC) = 1),
orphans AS (SELECT count(*) AS n FROM ({APPLY_CDC_SALES_SQL}) s
            WHERE NOT EXISTS (FROM ({APPLY_CDC_USERS_SQL}) u WHERE u.user_id = s.user_id)
               OR NOT EXISTS (FROM ({APPLY_CDC_PRODUCTS_SQL}) p WHERE p.product_id = s.product_id))
SELECT table_name, (SELECT count(DISTINCT seq) FROM feed ANTI JOIN bad USING (seq) WHERE feed.table_name = t.table_name) AS changes,
  (SELECT count(DISTINCT seq) FROM feed SEMI JOIN bad USING (seq) WHERE feed.table_name = t.table_name) AS rejected,
  live_rows, deleted_keys, CASE WHEN table_name = 'sales' THEN (SELECT n FROM orphans) ELSE 0 END AS orphan_rows
FROM ({_STATE}) t
"""
