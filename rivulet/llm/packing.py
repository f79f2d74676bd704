"""Pack pieces of documents into training sequences of a fixed length.

Documents are cut into full sequences and a rest. How the rests share
sequences is decided on their length histogram alone: lengths are placed from
the longest down, each into the emptiest pattern that has room, with a count of
how many sequences follow a pattern. Pieces then find their place by their
rank among those of equal length.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Slot(NamedTuple):
    """Pieces of ``length`` with ranks from ``first`` to before ``stop`` go to sequences from ``sequence`` on,
    ``copies`` of them side by side in each, from ``offset`` on."""

    length: int
    first: int
    stop: int
    sequence: int
    offset: int
    copies: int


def pack_histogram(histogram: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Patterns (lengths that share a sequence) and how many sequences follow each."""
    open_packs: dict[int, list[tuple[list[int], int]]] = defaultdict(list)  # by free space
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((free for free, packs in open_packs.items() if packs and free >= length), default=None)
            if room is None:
                copies = size // length
                for in_each, count in ((copies, left // copies), (left % copies, 1)):
                    if in_each and count:
                        open_packs[size - in_each * length].append(([length] * in_each, count))
                break
            pattern, count = open_packs[room].pop()
            used = min(count, left)
            if count > used:
                open_packs[room].append((pattern, count - used))
            open_packs[room - length].append(([*pattern, length], used))
            left -= used
    return [pack for free in sorted(open_packs) for pack in open_packs[free]]


def slots_of(patterns: list[tuple[list[int], int]]) -> list[Slot]:
    """Number the sequences, and deal out the ranks of each length."""
    slots, ranks, sequence = [], defaultdict(int), 0
    for pattern, count in patterns:
        offset = 0
        for length, same in groupby(pattern):
            copies = len(list(same))
            slots.append(Slot(length, ranks[length], ranks[length] + count * copies, sequence, offset, copies))
            ranks[length] += count * copies
            offset += length * copies
        sequence += count
    return slots


def cut_documents(encoded: DataFrame, dtype: str, size: int) -> DataFrame:
    """Pieces of at most ``size`` ids: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids`` and a rank.

    ``place`` counts the pieces of equal length that task ``part`` has made before.
    """
    width = np.dtype(dtype).itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, places = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                total = len(ids) // width
                for start in range(0, total, size):
                    length = min(size, total - start)
                    rows.append((doc, start, length, total, ids[start * width:(start + length) * width], part,
                                 places[length]))
                    places[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    schema = StructType([encoded.schema["doc_id"], *StructType.fromDDL(
        "start long, length int, doc_tokens long, ids binary, part int, place long").fields])
    kinds, names = to_arrow_schema(schema).types, schema.names
    return encoded.mapInArrow(cut, schema)


def place_pieces(pieces: DataFrame, size: int, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Give each piece its ``sequence_id`` and ``offset``. ``pieces`` is read twice, so it must be a written table."""
    spark = pieces.sparkSession
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = by_part.select("part", "length", "n", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    histogram = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(slots_of(pack_histogram(histogram, size)) or [Slot(0, 0, 0, 0, 0, 1)],
                                  "length int, first long, stop long, sequence long, offset long, copies int")
    if by_part.count() <= max_broadcast_rows:
        before = F.broadcast(before)
    ranked = pieces.join(before.drop("n"), ["part", "length"]).withColumn("rank", F.col("before") + F.col("place"))
    # At most a few slots for each of ``size`` lengths, however many documents there are.
    return (ranked.join(F.broadcast(slots), "length")
            .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("stop")))
            .withColumn("sequence_id", F.col("sequence") + F.expr("(rank - first) div copies"))
            .withColumn("offset", F.col("offset") + (F.col("rank") - F.col("first")) % F.col("copies") * F.col("length"))
            .drop("part", "place", "before", "rank", "first", "stop", "sequence", "copies"))


def pack_documents(encoded: DataFrame, dtype: str, folder: str, size: int = 1024) -> DataFrame:
    """Pack documents (``doc_id`` and ``ids``) into sequences of at most ``size`` ids.

    Returns a row per piece: ``doc_id``, ``start`` (its document's ids before
    it), ``length``, ``doc_tokens``, ``ids``, ``sequence_id`` and ``offset``
    there. Every id lies in one piece, and the pieces of a sequence leave no
    gap. Repeated documents are packed as often as they occur; one without ids
    has no piece. Ids and pieces are written to a new folder under ``folder``,
    which all executors must share. Ids come first, so that no task needs one
    Python worker for encoding and another for cutting at the same time.
    """
    spark, path = encoded.sparkSession, f"{folder}/{uuid.uuid4().hex}"
    encoded.write.option("compression", "zstd").parquet(f"{path}/ids")
    cut_documents(spark.read.schema(encoded.schema).parquet(f"{path}/ids"), dtype, size).write.parquet(f"{path}/pieces")
    return place_pieces(spark.read.parquet(f"{path}/pieces"), size)
