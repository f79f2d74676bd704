"""Reading the raw tables a pipeline starts from.

Every table is one Parquet dataset named ``<name>.parquet`` under a base folder
(a local path or an object-store prefix). Reads are lazy, so Catalyst pushes
column selection and filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base``."""
    return spark.read.parquet(table_path(base, name))



def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a file stream: each new file is a micro-batch.

    A table stored as a folder is watched as that folder; a table stored as a
    single file is watched through its parent folder, filtered to its name.
    """
    schema = read_table(spark, base, name).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
    return reader.load(path)
