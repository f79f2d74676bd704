"""Writing results: range-clustered tables, catalog appends, keyed JSON messages and JDBC delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.scalar import JSON_OPTIONS


def write_clustered(df: DataFrame, path: str, cols: Sequence[str], partitions: int | None = None,
                    max_records_per_file: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted on ``cols``.

    Each file then covers a narrow, non-overlapping range of ``cols``, so the
    Parquet min/max statistics let a range lookup (``asset_id = x AND
    timestamp BETWEEN ...``) skip almost every file and row group.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).write
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)


def to_messages(df: DataFrame, key: str) -> DataFrame:
    """``(key, value)`` pairs for a Kafka topic or an outbox table: the key
    column as text and the whole row as a JSON object (NULLs kept)."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)
    return df.select(F.col(key).cast("string").alias("key"), value.alias("value"))


def write_kafka(df: DataFrame, servers: str, topic: str, key: str) -> None:
    """Publish rows as JSON messages (needs the Spark Kafka connector on the classpath)."""
    (to_messages(df, key).write.format("kafka").option("kafka.bootstrap.servers", servers)
        .option("topic", topic).save())


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Deliver rows to a remote table, inserts only (parallel, one connection per task)."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def read_jdbc_snapshot(spark, url: str, query: str, partition_column: str, lower: int, upper: int,
                       partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """A one-off table from a remote query, read in ``partitions`` parallel ranges."""
    return spark.read.jdbc(url, f"({query}) AS snapshot", column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=properties or {})


def append(df: DataFrame, table: str, path: str | None = None, fmt: str = "parquet") -> None:
    """Append rows to catalog table ``table``, creating it (at ``path`` if given) when absent."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        df.write.mode("append").insertInto(table)
        return
    writer = df.write.format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def jdbc_upsert(url: str, table: str, keys: list[str], staging: str,
                properties: dict[str, str] | None = None):
    """A ``foreachBatch`` function that keeps a remote keyed table equal to a
    view's rows: each batch is written in parallel to a staging table, then one
    ``MERGE`` applies it, so the remote table changes in one statement.
    """
    props = properties or {}

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.jdbc(url, staging, mode="overwrite", properties=props)
        cols = batch.columns
        on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
        sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
        merge = (f"MERGE INTO {table} t USING {staging} s ON {on} "
                 f"WHEN MATCHED THEN UPDATE SET {sets} "
                 f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})")
        jvm = batch.sparkSession.sparkContext._jvm
        info = jvm.java.util.Properties()
        for k, v in props.items():
            info.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(url, info)
        try:
            conn.createStatement().executeUpdate(merge)
        finally:
            conn.close()

    return apply
