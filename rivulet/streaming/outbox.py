"""An outbox of JSON messages, from which a relay passes them on to a broker's topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.scalar import JSON_OPTIONS
from rivulet.streaming.keyed import BATCH, overwrite_partitions, subfolders

MESSAGE = "message_value string, topic string, batch_id long"


def messages_of(rows: DataFrame, topic: str) -> DataFrame:
    """``topic`` and ``message_value`` of each row: a JSON object with a field for every column, NULLs included."""
    return rows.select(F.lit(topic).alias("topic"), F.to_json(F.struct("*"), JSON_OPTIONS).alias("message_value"))


def read_outbox(like: DataFrame, path: str) -> DataFrame:
    """All messages with the run that wrote them, in the session of ``like``."""
    spark = like.sparkSession
    return spark.read.schema(MESSAGE).parquet(path) if subfolders(spark, path) else spark.createDataFrame([], MESSAGE)


def publish(messages: DataFrame, path: str, run: int) -> None:
    """Add the messages that earlier runs haven't sent; runs are numbered upwards.

    If a view has a row twice, its message goes out twice. A run that is
    repeated, for example after a stop, replaces its own messages.
    """
    sent = read_outbox(messages, path).where(F.col(BATCH) < run).select("topic", "message_value")
    new = messages.select("topic", "message_value").exceptAll(sent)
    overwrite_partitions(new.withColumn(BATCH, F.lit(run).cast("long")), path, "topic", BATCH)
