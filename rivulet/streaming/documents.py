"""The document store behind retrieval: contents of files and their embeddings, kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from rivulet.operators.changes import upsert
from rivulet.plans.retrieval import embed
from rivulet.streaming.keyed import KeyedTable

STORED = (StructType().add("file_name", "string").add("version", "long").add("content", "string")
          .add("content_hash", "string").add("embedding", ArrayType(FloatType())))


def refresh(store: KeyedTable, delivery: DataFrame, batch_id: int, embedder=None) -> None:
    """Load ``delivery`` (``file_name, version, content``) into the store, whose key is ``file_name``.

    Of each file the greatest version stays, whatever order versions arrive
    in; a null or empty content counts like any other. A file is embedded only
    if its content differs from what the store has.
    """
    files = ["file_name", "version", "content"]
    stored = store.rows_of(delivery, STORED, batch_id - 1)
    current = upsert(stored.select(*files), delivery.select(*files), ["file_name"], "version").withColumn(
        "content_hash", F.sha2("content", 256))
    known = stored.select(F.col("file_name").alias("known_name"), F.col("content_hash").alias("known_hash"), "embedding")
    met = current.join(known, F.col("file_name").eqNullSafe(F.col("known_name")), "left")
    changed = F.col("content").isNotNull() & ~F.col("known_hash").eqNullSafe(F.col("content_hash"))
    fresh = embed(met.where(changed).select(*files, "content_hash"), "content", embedder)
    kept = met.where(~changed).withColumn("embedding", F.when(F.col("content").isNotNull(), F.col("embedding")))
    store.upsert(kept.select(STORED.names).unionByName(fresh), batch_id)
