"""Compact files of token ids: canonical, length-limited Huffman codes.

A store is a folder with two Parquet tables. ``code`` has the code length of
each id, from the ids' counts over all documents. ``documents`` has a block of
coded ids per document, in folders ``shard=N`` that follow each other in order
of document id, as do the rows in each. A block is decoded on its own, by
table lookups that start at all of its checkpoints at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CODED = "shard int, doc_id long, n_tokens long, block binary, checkpoints array<long>"
DOCUMENTS = "doc_id long, n_tokens long, block binary, checkpoints array<long>, start long, shard int"
MAX_LENGTH = 20  # bits of the longest code
INTERVAL = 256  # ids from one checkpoint to the next


def code_lengths(counts: np.ndarray, limit: int = MAX_LENGTH) -> np.ndarray:
    """Lengths of an optimal prefix code with at most ``limit`` bits (package-merge); 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids don't fit codes of {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    row, single = weights, [np.ones(len(used), bool)]
    for _ in range(limit - 1):
        pairs = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        row = np.concatenate([weights, pairs])
        order = np.argsort(row, kind="stable")
        row = row[order]
        single.append(order < len(used))
    taken, found = 2 * len(used) - 2, np.zeros(len(used), np.uint8)
    for own in reversed(single):
        singles = int(own[:taken].sum())
        found[:singles] += 1
        taken = 2 * (taken - singles)
    lengths[used] = found
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.uint64(1) << (MAX_LENGTH - lengths[order].astype(np.uint64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(steps) - steps) >> (MAX_LENGTH - lengths[order].astype(np.uint64))
    return codes


def encode_block(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Coded ids, and the bit offset of every ``INTERVAL``-th."""
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    word, bit = starts >> 5, starts & 31
    shifted = codes[ids] << (64 - bit - sizes).astype(np.uint64)
    total = int(ends[-1]) if len(ids) else 0
    count = (total >> 5) + 2
    # The codes' bits don't overlap, so a sum joins them; doubles hold 32-bit sums exactly.
    words = (np.bincount(word, (shifted >> np.uint64(32)).astype(np.float64), count)
             + np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), count))
    return words.astype(">u4").tobytes()[:(total + 7) // 8], starts[::INTERVAL]


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For each ``MAX_LENGTH`` bits: the id that they begin with, times 32, plus its length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0].astype(np.int64)
    table = np.zeros(1 << MAX_LENGTH, np.int64)
    filled = np.repeat(order * 32 + lengths[order], 1 << (MAX_LENGTH - lengths[order].astype(np.int64)))
    table[:len(filled)] = filled
    return table


def decode_blocks(blocks: list[bytes], counts: list[int], checkpoints: list[list[int]],
                  table: np.ndarray) -> list[np.ndarray]:
    """Ids of each block, decoded from all checkpoints at once."""
    data = np.frombuffer(b"".join(blocks) + b"\0\0\0\0", np.uint8).astype(np.uint32)
    windows = ((data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]).astype(np.int64)
    first_bit = np.cumsum([0, *map(len, blocks)])[:-1] * 8
    first_id = np.cumsum([0, *counts])
    at = np.concatenate([np.asarray(c, np.int64) + b for c, b in zip(checkpoints, first_bit)])
    put = np.concatenate([np.arange(0, n, INTERVAL) + f for n, f in zip(counts, first_id)])
    left = np.concatenate([np.minimum(INTERVAL, n - np.arange(0, n, INTERVAL)) for n in counts])
    order = np.argsort(-left, kind="stable")
    at, put, left = at[order], put[order], left[order]
    out = np.zeros(first_id[-1], np.uint32)
    for step in range(int(left[0]) if len(left) else 0):
        if left[-1] <= step:
            running = np.searchsorted(-left, -step)
            at, put, left = at[:running], put[:running], left[:running]
        entry = table[(windows[at >> 3] >> (32 - MAX_LENGTH - (at & 7))) & ((1 << MAX_LENGTH) - 1)]
        out[put + step] = entry >> 5
        at = at + (entry & 31)
    return np.split(out, first_id[1:-1])


def count_ids(encoded: DataFrame, dtype: str) -> np.ndarray:
    """How often each id occurs. A task counts what it reads; sums of ids, not of documents, come to the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids").to_pylist():
                found = np.bincount(np.frombuffer(ids, dtype))
                if len(found) > len(total):
                    found, total = total, found
                total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=-1) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    return counts


def write_store(encoded: DataFrame, path: str, dtype: str) -> None:
    """Write ``doc_id`` and ``ids`` rows as a store, in ascending order of the numeric document id.

    ``encoded`` is read three times, so it should be a written table. Repeated
    document ids lie next to each other, and a null one comes first. An empty
    table gives an empty store.
    """
    spark = encoded.sparkSession
    counts = count_ids(encoded, dtype)
    lengths = code_lengths(counts)
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths) if n], "id long, length int").coalesce(1) \
        .write.parquet(os.path.join(path, "code"))
    shards = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = encoded.agg(F.percentile_approx("doc_id", [i / shards for i in range(1, shards)] or [0.5], 10_000)).first()[0]
    cuts = sorted(set(cuts or ()))
    shard = F.size(F.filter(F.lit(cuts), lambda c: c < F.col("doc_id"))) if cuts else F.lit(0)
    code = spark.sparkContext.broadcast((canonical_codes(lengths), lengths))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, sizes = code.value
        for batch in batches:
            ids = [np.frombuffer(x, dtype) for x in batch.column("ids").to_pylist()]
            blocks = [encode_block(x, codes, sizes) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("doc_id"), pa.array(map(len, ids), pa.int64()),
                 pa.array([b for b, _ in blocks], pa.binary()), pa.array([c for _, c in blocks], pa.list_(pa.int64()))],
                names=["shard", "doc_id", "n_tokens", "block", "checkpoints"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, start = None, 0
        for batch in batches:
            starts = []
            for shard, n in zip(batch.column("shard").to_pylist(), batch.column("n_tokens").to_pylist()):
                current, start = shard, start if shard == current else 0
                starts.append(start)
                start += n
            yield batch.append_column("start", pa.array(starts, pa.int64()))

    narrow = encoded.select(shard.cast("int").alias("shard"), F.col("doc_id").cast("long"), "ids")
    ordered = narrow.mapInArrow(encode, CODED).repartition(shards, "shard").sortWithinPartitions(
        "shard", "doc_id", "block")
    (ordered.mapInArrow(number, f"{CODED}, start long")
     .write.partitionBy("shard").parquet(os.path.join(path, "documents")))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (32-bit, little-endian)."""
    rows = spark.read.parquet(os.path.join(path, "code")).collect()
    lengths = np.zeros(max((r.id for r in rows), default=-1) + 1, np.uint8)
    for r in rows:
        lengths[r.id] = r.length
    stored = spark.read.schema(DOCUMENTS).parquet(os.path.join(path, "documents"))
    sizes = dict(stored.groupBy("shard").agg(F.sum("n_tokens")).collect())  # as many as there are shards
    first = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[s] for s in sorted(sizes))]).tolist()))
    code = spark.sparkContext.broadcast((lengths, first))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(code.value[0])
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = decode_blocks(*(part.column(c).to_pylist() for c in ("block", "n_tokens", "checkpoints")), table)
                starts = [code.value[1][shard] + start for shard, start in zip(
                    part.column("shard").to_pylist(), part.column("start").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(starts, pa.int64()), part.column("n_tokens"),
                     pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return stored.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
