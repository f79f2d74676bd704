"""Time windows: tumbling windows, trailing range frames and temporal filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from rivulet.functions.scalar import epoch_micros, wall_clock_literal

_MICROS = 1_000_000


def to_micros(d: dt.timedelta | int | float) -> int:
    """A duration (timedelta or seconds) in microseconds."""
    if isinstance(d, dt.timedelta):
        return int(round(d.total_seconds() * _MICROS))
    return int(round(float(d) * _MICROS))


def _interval(width: dt.timedelta | int | float) -> str:
    return f"{to_micros(width)} microseconds"


def tumble(df: DataFrame, ts: str, width: dt.timedelta | int | float,
           start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Add epoch-aligned, half-open tumbling window bounds on ``ts``.

    Rows with a NULL time have no window and are dropped, as in a streaming
    ``GROUP BY window(...)``. Wall-clock (NTZ) times give wall-clock bounds.
    """
    w = F.window(F.col(ts), _interval(width))
    return (df.where(F.col(ts).isNotNull())
              .withColumn("__w", w)
              .withColumn(start, F.col("__w.start"))
              .withColumn(end, F.col("__w.end"))
              .drop("__w"))


def is_ntz(df: DataFrame, ts: str) -> bool:
    return isinstance(df.schema[ts].dataType, TimestampNTZType)


def rolling(df: DataFrame, keys: Sequence[str], ts: str, lookback: dt.timedelta | int | float,
            aggs: Mapping[str, Column], bucket: dt.timedelta | int | float | None = None) -> DataFrame:
    """Evaluate ``aggs`` over the trailing frame ``[ts - lookback, ts]`` of each row.

    Same-time peers and exact repeats belong to the frame, as in SQL
    ``RANGE BETWEEN INTERVAL ... PRECEDING AND CURRENT ROW``. Rows with a NULL
    time are dropped. Every input row yields one output row.

    A window partitioned by the key alone would put a hot key into a single
    task. Instead the time axis is cut into buckets of width ``bucket``
    (default ``max(8 x lookback, 1 minute)``); each row is processed in its own
    bucket, and rows within ``lookback`` of the next bucket are copied there
    as read-only context. Frames are therefore exact and the partitioning key
    is ``(keys, bucket)``, so one key spreads over many tasks. The copy
    overhead is ``lookback / bucket`` of the input.
    """
    d_us = to_micros(lookback)
    src = _bucketed(df, ts, d_us, _bucket_micros(d_us, bucket))
    w = (Window.partitionBy(*keys, "__bucket").orderBy("__t")
         .rangeBetween(-d_us, Window.currentRow))
    out = src.select("*", *[agg.over(w).alias(name) for name, agg in aggs.items()])
    return out.where(F.col("__bucket") == F.col("__own")).drop("__t", "__own", "__bucket")


def _bucketed(df: DataFrame, ts: str, d_us: int, b_us: int) -> DataFrame:
    """Rows tagged with their own time bucket, plus copies of the rows within
    ``d_us`` of the next bucket placed in that bucket as context."""
    t = epoch_micros(F.col(ts), ntz=is_ntz(df, ts))
    src = df.where(F.col(ts).isNotNull()).withColumn("__t", t)
    own = F.floor(F.col("__t") / F.lit(b_us))
    spill = (F.col("__t") >= (own + 1) * F.lit(b_us) - F.lit(d_us))
    return (src.withColumn("__own", own)
               .withColumn("__bucket", F.explode(F.when(spill, F.array(own, own + 1)).otherwise(F.array(own)))))


def _for_each_row(df: DataFrame, keys: Sequence[str], ts: str, parts: Mapping[str, Column],
                  trailing: Callable[[DataFrame], DataFrame], outputs: Sequence[str]) -> DataFrame:
    """Add ``outputs``, which depend on a row's key and time alone.

    ``parts`` are aggregates over the rows of one key and instant, and
    ``trailing`` computes the outputs from them. So a busy key's window holds
    its instants, however many rows share them, and the rows themselves are
    only joined with the result.
    """
    instants = df.where(F.col(ts).isNotNull()).groupBy(*keys, ts).agg(*[c.alias(n) for n, c in parts.items()])
    found = trailing(instants).select(*[F.col(c).alias(f"__at_{c}") for c in (*keys, ts)], *outputs)
    same = F.col(ts) == F.col(f"__at_{ts}")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__at_{k}"))
    return df.join(found, same).drop(*[f"__at_{c}" for c in (*keys, ts)])


def _bucket_micros(d_us: int, bucket: dt.timedelta | int | float | None) -> int:
    b_us = to_micros(bucket) if bucket is not None else max(8 * d_us, 60 * _MICROS)
    if b_us < d_us:
        raise ValueError("bucket must be at least as wide as the lookback")
    return b_us


def _frame_sum(value: Column, order, d_us: int) -> Column:
    """Trailing sum as a running sum less the running sum of what is older than the frame."""
    upto = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    older = order.rangeBetween(Window.unboundedPreceding, -(d_us + 1))
    return F.coalesce(F.sum(value).over(upto), F.lit(0)) - F.coalesce(F.sum(value).over(older), F.lit(0))


def rolling_sums(df: DataFrame, keys: Sequence[str], ts: str, lookback: dt.timedelta | int | float,
                 sums: Mapping[str, Column], bucket: dt.timedelta | int | float | None = None) -> DataFrame:
    """Trailing sums over ``[ts - lookback, ts]`` (peers included), computed in
    linear time.

    Rows of one key and instant are summed first. Each value is then a running
    sum up to the instant minus the running sum of instants older than
    ``ts - lookback``. Both are running frames that start at the partition's
    first row, which Spark evaluates incrementally, whereas a sliding range
    frame re-aggregates the whole frame for every row. ``sums`` maps an output
    name to a numeric column (use an indicator ``0/1`` column for counts).
    Exact for integer and decimal inputs. Partitioning as in ``rolling``: by
    key and time bucket, with one frame of overlap.
    """
    d_us = to_micros(lookback)
    b_us = _bucket_micros(d_us, bucket)

    def trailing(instants: DataFrame) -> DataFrame:
        order = Window.partitionBy(*keys, "__bucket").orderBy("__t")
        return _bucketed(instants, ts, d_us, b_us).select(
            *keys, ts, "__bucket", "__own", *[_frame_sum(F.col(f"__v_{n}"), order, d_us).alias(n) for n in sums]).where(
            F.col("__bucket") == F.col("__own"))

    return _for_each_row(df, keys, ts, {f"__v_{n}": F.sum(F.coalesce(c, F.lit(0))) for n, c in sums.items()}, trailing, list(sums))


def rolling_stddev(df: DataFrame, keys: Sequence[str], ts: str, lookback: dt.timedelta | int | float,
                   col: str, out: str, bucket: dt.timedelta | int | float | None = None) -> DataFrame:
    """Trailing sample standard deviation of ``col`` over ``[ts - lookback, ts]``
    (NULL below two values), in linear time.

    Count, mean and variance of each instant combine to the count, sum and sum
    of squares of its frame, in running frames as in ``rolling_sums``. Values
    are first centred on the first mean of their partition (key and time
    bucket), so the sums stay small and the difference of squares keeps full
    double precision.
    """
    d_us = to_micros(lookback)
    b_us = _bucket_micros(d_us, bucket)
    x = F.col(col).cast("double")

    def trailing(instants: DataFrame) -> DataFrame:
        order = Window.partitionBy(*keys, "__bucket").orderBy("__t")
        whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        src = _bucketed(instants, ts, d_us, b_us).withColumn(
            "__y", F.col("__mean") - F.first("__mean", ignorenulls=True).over(whole))
        n, y = F.col("__count"), F.col("__y")
        src = src.select(*keys, ts, "__bucket", "__own", _frame_sum(n, order, d_us).alias("__n"),
                         _frame_sum(n * y, order, d_us).alias("__s1"),
                         _frame_sum(n * (F.col("__var") + y * y), order, d_us).alias("__s2"))
        var = (F.col("__s2") - F.col("__s1") * F.col("__s1") / F.col("__n")) / (F.col("__n") - 1)
        sd = F.when(F.col("__n") >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))
        return src.where(F.col("__bucket") == F.col("__own")).withColumn(out, sd)

    return _for_each_row(df, keys, ts, {"__count": F.count(x), "__mean": F.avg(x), "__var": F.var_pop(x)}, trailing, [out])


def rolling_extrema(df: DataFrame, keys: Sequence[str], ts: str, lookback: dt.timedelta | int | float,
                    extrema: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Trailing minima and maxima over ``[ts - lookback, ts]`` (peers
    included) without re-scanning each frame.

    ``extrema`` maps an output name to ``(column, "min" | "max")``. Rows of one
    key and instant are reduced to one first. Time is cut
    into blocks as wide as the frame, so a frame is the row's own block up to
    the row plus the previous block from ``ts - lookback`` on. Each instant
    is emitted three times into partitions keyed by ``(keys, block)``: as
    itself, as a probe at ``ts - lookback``, and as a context copy in the next
    block. A running extreme in ascending time over the block's own rows
    gives the first part; a running extreme in descending time over the
    context copies, read at the probe, gives the second. The two halves of a
    row meet again in an aggregate on ``(keys, block, row id)``, which the
    existing partitioning already satisfies, so there is one shuffle and the
    cost does not grow with the number of rows per frame.
    """
    parts = {f"__{how}_{n}": {"max": F.max, "min": F.min}[how](c) for n, (c, how) in extrema.items()}
    return _for_each_row(df, keys, ts, parts, lambda instants: _instant_extrema(
        instants, keys, ts, lookback, {n: (f"__{how}_{n}", how) for n, (_, how) in extrema.items()}), list(extrema))


def _instant_extrema(df: DataFrame, keys: Sequence[str], ts: str, lookback: dt.timedelta | int | float,
                     extrema: Mapping[str, tuple[str, str]]) -> DataFrame:
    """``rolling_extrema`` for one row per key and instant."""
    d_us = max(to_micros(lookback), 1)
    agg = {"max": F.max, "min": F.min}
    pick = {"max": F.greatest, "min": F.least}
    cols = df.columns
    t = epoch_micros(F.col(ts), ntz=is_ntz(df, ts))
    src = (df.where(F.col(ts).isNotNull())
             .select(F.struct(*[F.col(c) for c in cols]).alias("__row"), *[F.col(k).alias(f"__k_{k}") for k in keys],
                     *[F.col(c).alias(f"__v_{n}") for n, (c, _) in extrema.items()],
                     t.alias("__t"), F.monotonically_increasing_id().alias("__rid"))
             .withColumn("__blk", F.floor(F.col("__t") / F.lit(d_us))))
    role = F.col("__role")
    x = (src.withColumn("__role", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))))
            .withColumn("__pblk", F.when(role == 2, F.col("__blk") + 1).otherwise(F.col("__blk")))
            .withColumn("__pt", F.when(role == 1, F.col("__t") - F.lit(d_us)).otherwise(F.col("__t"))))
    part = [f"__k_{k}" for k in keys] + ["__pblk"]
    up = Window.partitionBy(*part).orderBy("__pt").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*part).orderBy(F.desc("__pt")).rangeBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    exprs = []
    for n, (_, how) in extrema.items():
        v = F.col(f"__v_{n}")
        exprs.append(agg[how](F.when(role == 0, v)).over(up).alias(f"__p_{n}"))
        exprs.append(agg[how](F.when(role == 2, v)).over(down).alias(f"__s_{n}"))
    w = x.select("__row", *part, "__rid", "__role", *exprs).where(role < 2)
    out = w.groupBy(*part, "__rid").agg(
        F.first(F.when(role == 0, F.col("__row")), ignorenulls=True).alias("__row"),
        *[agg[how](F.when(role == 0, F.col(f"__p_{n}"))).alias(f"__p_{n}") for n, (_, how) in extrema.items()],
        *[agg[how](F.when(role == 1, F.col(f"__s_{n}"))).alias(f"__s_{n}") for n, (_, how) in extrema.items()])
    return out.select(*[F.col("__row")[c].alias(c) for c in cols],
                      *[pick[how](F.col(f"__p_{n}"), F.col(f"__s_{n}")).alias(n) for n, (_, how) in extrema.items()])


def temporal_filter(df: DataFrame, ts: str, now: dt.datetime | Column,
                    newer_than: dt.timedelta | None = None, older_than: dt.timedelta | None = None,
                    include_newer_bound: bool = False, include_older_bound: bool = True) -> DataFrame:
    """Keep rows whose time lies in ``(now - newer_than, now - older_than]``.

    A bound that is None is open. This is the batch form of a view whose rows
    enter and leave as the clock moves: evaluate it at read time or on a timed
    refresh with the current ``now``.
    """
    now_c = now if isinstance(now, Column) else F.lit(now)
    if is_ntz(df, ts) and not isinstance(now, Column):
        now_c = wall_clock_literal(now)
    cond = F.lit(True)
    c = F.col(ts)
    if newer_than is not None:
        lo = now_c - F.make_dt_interval(secs=F.lit(newer_than.total_seconds()))
        cond = cond & ((c >= lo) if include_newer_bound else (c > lo))
    if older_than is not None:
        hi = now_c - F.make_dt_interval(secs=F.lit(older_than.total_seconds()))
        cond = cond & ((c <= hi) if include_older_bound else (c < hi))
    return df.where(cond)
