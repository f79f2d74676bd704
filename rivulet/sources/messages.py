"""Message payloads: decoding JSON topics into typed rows, bounded topic
scans, messages landed from MQTT-style brokers, and order-book snapshots.

The transport (Kafka, files, an MQTT bridge) only supplies raw records; the
functions here are the transport-independent part and take DataFrames.
A Kafka record has ``key, value (binary), topic, partition, offset,
timestamp``; a landed broker message has at least ``topic`` and ``payload``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def decode_json(raw: DataFrame, schema: StructType | str, value_col: str = "value",
                keep: Sequence[str] = (), aliases: dict[str, str] | None = None) -> DataFrame:
    """Typed rows from JSON message values.

    Fields bind by name; a malformed message or field becomes NULL. ``keep``
    carries transport columns along (for example the broker ``timestamp`` as
    ``ingest_ts``); ``aliases`` maps a producer's key to the schema's name
    when the two disagree.
    """
    text = F.col(value_col).cast("string")
    if not aliases:
        parsed = raw.select(*[F.col(c) for c in keep], F.from_json(text, schema).alias("__m"))
        return parsed.select(*keep, "__m.*")
    # Parse the producer's names as extra fields, then fold them into the
    # schema's names (the schema's own name wins when both are present).
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    types = {f.name: f.dataType for f in schema.fields}
    producer = StructType([StructField(src, types[dst], True) for src, dst in aliases.items()])
    parsed = raw.select(*[F.col(c) for c in keep], F.from_json(text, schema).alias("__m"),
                        F.from_json(text, producer).alias("__a"))
    cols = []
    for f in schema.fields:
        srcs = [src for src, dst in aliases.items() if dst == f.name]
        cols.append(F.coalesce(F.col(f"__m.{f.name}"), *[F.col(f"__a.{x}") for x in srcs]).alias(f.name)
                    if srcs else F.col(f"__m.{f.name}"))
    return parsed.select(*keep, *cols)


def json_rejects(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages whose value is not a JSON object, kept for inspection."""
    v = F.try_parse_json(F.col(value_col).cast("string"))
    return raw.where(~F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)))


def scan_topic(raw: DataFrame, schema: StructType | str, start: dt.datetime, end: dt.datetime,
               time_col: str = "timestamp") -> DataFrame:
    """Bounded ad-hoc read: messages with ``start <= broker time < end``, decoded.

    On Kafka pass the same bounds as ``startingTimestamp``/``endingTimestamp``
    (see ``read_kafka``) so the broker skips the rest of the topic.
    """
    bounded = raw.where((F.col(time_col) >= F.lit(start)) & (F.col(time_col) < F.lit(end)))
    return decode_json(bounded, schema, keep=[time_col]).withColumnRenamed(time_col, "ingest_ts")


def read_kafka(spark: SparkSession, servers: str, topic: str, earliest: bool = True, stream: bool = True,
               start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Raw Kafka records (needs the Spark Kafka connector on the classpath)."""
    reader = (spark.readStream if stream else spark.read).format("kafka")
    reader = reader.option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    if start is not None:
        reader = reader.option("startingTimestamp", str(int(start.timestamp() * 1000)))
    else:
        reader = reader.option("startingOffsets", "earliest" if earliest else "latest")
    if end is not None and not stream:
        reader = reader.option("endingTimestamp", str(int(end.timestamp() * 1000)))
    return reader.load()


def read_messages(raw: DataFrame, topic: str, schema: StructType | str, dedup_on: Sequence[str] | None = None,
                  payload_col: str = "payload") -> DataFrame:
    """Messages of one topic decoded into typed rows.

    Brokers such as MQTT deliver at least once; ``dedup_on`` drops repeats of
    the same message (on a stream this keeps de-duplication state per key).
    """
    rows = decode_json(raw.where(F.col("topic") == topic), schema, value_col=payload_col)
    return rows.dropDuplicates(list(dedup_on)) if dedup_on else rows


def normalize_quotes(snapshots: DataFrame, levels_col: str = "levels") -> DataFrame:
    """Top-of-book prices from order-book snapshots carrying price levels.

    ``levels`` is an array of ``struct<bid_px, ask_px, ...>`` best first; an
    empty book side gives NULL.
    """
    top = F.try_element_at(F.col(levels_col), F.lit(1))
    return snapshots.select("ts_event", "symbol", "exchange", top["bid_px"].alias("bid_px_00"),
                            top["ask_px"].alias("ask_px_00"))


def parse_times(df: DataFrame, cols: Sequence[str], fmt: str | None = None) -> DataFrame:
    """Replace text time columns with timestamps (ISO text by default, or a
    Spark datetime pattern); text that does not parse becomes NULL."""
    out = df
    for c in cols:
        parsed = F.try_to_timestamp(F.col(c), F.lit(fmt)) if fmt else F.col(c).try_cast("timestamp")
        out = out.withColumn(c, parsed)
    return out
