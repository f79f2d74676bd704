"""Top-k, newest-row-per-key and rule-based classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import work_path


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] | None = None,
          rank_col: str | None = None) -> DataFrame:
    """The ``k`` first rows under ``order``, globally or per ``by`` group.

    ``order`` must break every tie so the result is deterministic. A global
    top-k plans as ``TakeOrderedAndProject`` (each task keeps k rows, one merge);
    a per-group top-k as a rank filter that Spark pushes below the shuffle
    (``WindowGroupLimit``), so no group is materialised in full.
    """
    if not by:
        out = df.orderBy(*order).limit(k)
        if rank_col:
            out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
        return out
    w = Window.partitionBy(*by).orderBy(*order)
    name = rank_col or "__rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` per key (NULL order values never win).

    Uses ``max_by`` over a struct, an ordinary aggregate: each task reduces its
    rows to one per key before the shuffle, so a hot key costs one row per task.
    ``order`` should break every tie to make the pick deterministic.
    """
    cols = [c for c in (columns or df.columns) if c not in keys]
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    first = order[0]
    first_c = F.col(first) if isinstance(first, str) else first
    picked = (df.where(first_c.isNotNull())
                .groupBy(*keys)
                .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("__row")))
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in cols])


def classify(rules: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """Searched CASE: the label of the first rule whose condition is true.

    A NULL condition does not fire. Without a default the result is NULL.
    """
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def global_rank(df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order`` across the
    whole DataFrame (``order`` must be a total order).

    A window with no partition key would sort everything in one task. Instead
    the rows are range-partitioned on ``order`` and sorted within partitions;
    each row's position is its index in its partition plus the number of rows
    in all earlier partitions, taken from a one-row-per-partition count that is
    broadcast back (its size is the partition count). The ranged rows are
    written to the shared working folder once, because partition bounds are
    sampled and a second evaluation could draw others.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("__pid", F.spark_partition_id())
                .withColumn("__mid", F.monotonically_increasing_id()))
    path = work_path(df.sparkSession, "global_rank", unique=True)
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__off"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), "__pid")
                  .withColumn(name, F.col("__off") + local + 1)
                  .drop("__pid", "__mid", "__off"))


def with_neighbour(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, ahead: bool = False,
                   block: int = 100_000) -> DataFrame:
    """Add ``out``: the ``value`` of the key's previous row by ``order``, or of the next one (``ahead``); NULL if there is none.

    ``order`` is an integer that no two rows of a key share. A key's rows are
    cut into blocks of ``block`` numbers, and a row at the edge of a block takes
    the value from a summary of the blocks, so a hot key is spread over tasks.
    """
    placed = df.withColumn("__block", F.floor(F.col(order) / block)).withColumn("__value", F.struct(F.col(value)))
    step = F.lead if ahead else F.lag
    edge = (F.min_by if ahead else F.max_by)("__value", order)
    blocks = placed.groupBy(*keys, "__block").agg(edge.alias("__edge")).select(
        *[F.col(k).alias(f"__at_{k}") for k in keys], F.col("__block").alias("__at"),
        step("__edge").over(Window.partitionBy(*keys).orderBy("__block")).alias("__edge"))
    same = F.col("__block") == F.col("__at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__at_{k}"))
    within = placed.withColumn("__near", step("__value").over(Window.partitionBy(*keys, "__block").orderBy(order)))
    return within.join(blocks, same).select(*df.columns, F.coalesce("__near", "__edge")[value].alias(out))
