"""Spark session settings and shared working folders.

Every pipeline in this package is a pure function of DataFrames, so it runs in
whatever session the caller owns. ``build_session`` is a convenience for local
runs and tests; on a cluster, pass the same settings through ``spark-submit``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every pipeline assumes. Times are compared and truncated in UTC, and
# AQE re-plans shuffles at run time (partition coalescing and skew splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "rivulet",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's default settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        set_checkpoint_dir_if_unset(spark, checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jsc_dir.isDefined():
        return jsc_dir.get()
    return None


def set_checkpoint_dir_if_unset(spark: SparkSession, path: str) -> str:
    """Use ``path`` as the shared checkpoint folder unless one is configured."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared checkpoint folder for tables a job writes.

    Streaming checkpoints, landed tables and lineage cuts go here, because a
    machine-local temporary folder does not survive the loss of an executor.
    """
    base = checkpoint_dir(spark)
    if not base and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster-wide folder to lose.
        import tempfile
        base = set_checkpoint_dir_if_unset(spark, tempfile.mkdtemp(prefix="rivulet-"))
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running this job")
    leaf = list(parts)
    if unique:
        leaf.append(uuid.uuid4().hex[:12])
    return os.path.join(base, "rivulet", *leaf)
