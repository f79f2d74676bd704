"""Score texts with n-gram counts held in log-frequency Bloom filters.

N-grams are pairs of neighbouring words, words, and the bytes of a word with
the space before it, up to ``ORDER`` long. A filter holds, for an n-gram seen c
times, the entries (n-gram, 1) to (n-gram, 1 + 2 log2 c). A count is read back
by asking for one entry after the other until one is missing. Probabilities are
smoothed from pairs to words, from unseen words to their bytes, and from long
n-grams of bytes to short ones.

Words and bytes share one filter that every worker holds. Pairs of words are
too many for that: they are dealt into parts, each with a filter of its own,
and the texts' pairs are sent there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.words import Words, mix, slices, small_batches, split_words

ORDER = 6  # bytes
BLOCK = 1 << 15  # bits; all bits of an n-gram lie in one block of the filter
PROBES = 3
PRIOR = 4.0  # how many sightings the shorter n-gram's probability counts for
SPREAD = 0.7  # the more often a word was seen, the more different words may follow: about this power
WORD, GRAM, PAIR = 0, 1, 2
FREQUENT = 2000  # a pair that makes up one in so many is frequent
HELD = 4_000_000  # pairs of words that a task gathers before it sends them on
PART = 1_000_000  # pairs of words in one part; a task holds one part, and the questions for it, at a time


class Distinct(NamedTuple):
    """Different words of a batch, and where each word of the batch is among them."""

    hashes: np.ndarray
    index: np.ndarray
    letters: np.ndarray  # their bytes, each word between spaces
    starts: np.ndarray  # where each begins there


def distinct_words(words: Words) -> Distinct:
    hashes, first, index = np.unique(words.hashes, return_index=True, return_inverse=True)
    sizes = words.stops[first] - words.starts[first] + 1  # with the space after it
    starts = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) - np.repeat(starts - words.starts[first], sizes)
    return Distinct(hashes, index, words.data[places], starts)


def pairs_of(words: Words) -> np.ndarray:
    """Each word together with the one before it, as one number; a text's first word follows an end."""
    return mix(np.roll(words.hashes, 1) * np.uint64(0x9E3779B97F4A7C15) + words.hashes)


def weight(seen: np.ndarray) -> np.ndarray:
    """For how many sightings a word's own probability counts after a word seen so often."""
    return PRIOR * np.maximum(seen, 1) ** SPREAD


def histories(letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """At each byte, it and up to ``ORDER`` - 1 bytes before it in its word, the space before included, as one number."""
    sizes = np.diff(np.concatenate([starts, [len(letters)]]))
    inside = np.arange(len(letters)) - np.repeat(starts, sizes)
    packed = letters.astype(np.uint64)
    for back in range(1, ORDER):
        before = np.zeros(len(letters), np.uint64)
        before[back:] = letters[:-back]
        before[inside < back] = 0
        before[inside == back - 1] = 32
        packed |= before << np.uint64(8 * back)
    return packed


def gram(packed: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` bytes, marked with their number."""
    return (packed & np.uint64((1 << 8 * n) - 1)) | np.uint64(n << 56)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``kind``, ``key`` and ``n``: sightings of every word, by hash, of every n-gram of bytes, and of frequent pairs of words.

    Of a pair, slices of texts where it is rarer than a twentieth of
    ``FREQUENT`` asks for don't count; that is less than a level of the filter.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple[np.ndarray, np.ndarray]]] = [[], [], []]
        size = 0

        def flush() -> pa.RecordBatch:
            keys, counts, kinds = [], [], []
            for kind, parts in enumerate(held):
                key, n = add_up([k for k, _ in parts], [n for _, n in parts])
                keys.append(key)
                counts.append(n)
                kinds.append(np.full(len(key), kind, np.int8))
                parts.clear()
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(kinds)), pa.array(np.concatenate(keys).view(
                np.int64)), pa.array(np.concatenate(counts))], names=["kind", "key", "n"])

        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices([len(t or "") for t in texts]):
                words = split_words(texts[a:b])
                found = distinct_words(words)
                times = np.bincount(found.index)
                held[WORD].append((found.hashes, times))
                sizes = np.diff(np.concatenate([found.starts, [len(found.letters)]]))
                packed, weights = add_up([histories(found.letters, found.starts)], [np.repeat(times, sizes)])
                held[GRAM].append(add_up([gram(packed, n) for n in range(1, ORDER + 1)], [weights] * ORDER))
                pairs, sightings = np.unique(pairs_of(words), return_counts=True)
                often = sightings * (20 * FREQUENT) >= len(words.hashes)
                held[PAIR].append((pairs[often], sightings[often]))
                size += len(found.hashes) + len(held[GRAM][-1][0]) + len(held[PAIR][-1][0])
                if size > 5_000_000:
                    yield flush()
                    size = 0
        if size:
            yield flush()

    return docs.select("text").mapInArrow(count, "kind byte, key long, n long").groupBy("kind", "key").agg(
        F.sum("n").alias("n"))


def add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    found, index = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(index, np.concatenate(counts), len(found)).astype(np.int64)


def homes_of(keys: np.ndarray, blocks: int) -> np.ndarray:
    """The filter's block that holds all bits of an n-gram."""
    return (mix(keys) % np.uint64(blocks)).astype(np.int64)


def bits_of(keys: np.ndarray, level: int, starts: np.ndarray) -> list[np.ndarray]:
    """The filter's bits for (key, level), in blocks that begin at ``starts``."""
    h = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    return [starts + bit_of(h, i) for i in range(PROBES)]


def bit_of(h: np.ndarray, probe: int) -> np.ndarray:
    return ((h >> np.uint64(20 * probe)) & np.uint64(BLOCK - 1)).astype(np.int64)


def fill(keys: np.ndarray, counts: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The blocks that hold these n-grams, and the bytes of each."""
    levels = levels_of(counts)
    homes = homes_of(keys, blocks)
    there = np.zeros(blocks, bool)
    there[homes] = True
    own, starts = np.flatnonzero(there), ((np.cumsum(there) - 1) * BLOCK)[homes]
    bits = np.zeros(len(own) * BLOCK, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        at = levels >= level
        for bit in bits_of(keys[at], level, starts[at]):
            bits[bit] = True
    return own, np.packbits(bits.reshape(-1, BLOCK), axis=1)


def levels_of(counts: np.ndarray) -> np.ndarray:
    return np.floor(2 * np.log2(counts)).astype(np.int64) + 1


def build_filter(counts: DataFrame, max_bytes: int) -> np.ndarray:
    """Bits of all (n-gram, level) pairs: about 12 a pair, but at most ``max_bytes`` together.

    Each block is built by one task from its own n-grams. Past the limit no
    n-gram is left out; the filter errs more often instead.
    """
    levels = counts.agg(F.coalesce(F.sum(F.floor(2 * F.log2("n")) + 1), F.lit(0))).first()[0]
    blocks = max(1, min(max_bytes * 8, 12 * int(levels)) // BLOCK)
    groups = min(blocks, 4096)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            yield batch.append_column("part", pa.array((mix(keys) % np.uint64(blocks)).astype(np.int64) % groups))

    def build(table: pa.Table) -> pa.Table:
        own, rows = fill(table.column("key").to_numpy().view(np.uint64), table.column("n").to_numpy(), blocks)
        return pa.table({"block": own, "bits": [x.tobytes() for x in rows]})

    rows = counts.select("key", "n").mapInArrow(place, "key long, n long, part long").groupBy("part").applyInArrow(
        build, "block long, bits binary")
    bloom = np.zeros(blocks * BLOCK // 8, np.uint8)
    for r in rows.toLocalIterator():
        bloom[r.block * BLOCK // 8:(r.block + 1) * BLOCK // 8] = np.frombuffer(r.bits, np.uint8)
    return bloom


def read_counts(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Approximate sightings of n-grams: the middle of their level, 0 for unseen ones."""
    level = np.zeros(len(keys), np.int64)
    asked, starts = np.arange(len(keys)), homes_of(keys, len(bloom) * 8 // BLOCK) * BLOCK
    for next_level in range(1, 121):
        if not len(asked):
            break
        h = mix(keys + np.uint64(next_level * 0x9E3779B97F4A7C15 % (1 << 64)))
        for i in range(PROBES):  # most missing entries are out after the first
            bit = starts + bit_of(h, i)
            there = (bloom[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
            asked, keys, starts, h = asked[there], keys[there], starts[there], h[there]
        level[asked] = next_level
    least, most = np.ceil(2.0 ** (np.arange(120) / 2)), np.ceil(2.0 ** (np.arange(1, 121) / 2)) - 1
    return np.append(0, np.maximum(least, (least + most) / 2))[level]


def log_probabilities(bloom: np.ndarray, packed: np.ndarray, total: float) -> np.ndarray:
    """log10 probability of each last byte after the bytes before it."""
    p = np.full(len(packed), 1 / 256)
    for n in range(1, ORDER + 1):
        seen = read_counts(bloom, gram(packed, n))
        before = np.full(len(packed), total) if n == 1 else read_counts(bloom, gram(packed >> np.uint64(8), n - 1))
        p = (np.minimum(seen, before) + PRIOR * p) / (before + PRIOR)
    return np.log10(p)


def look_up(keys: np.ndarray, counts: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Counts of the asked keys, 0 for those not among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(asked), np.int64)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, counts[at], 0)


def packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of the values between each two ``edges``."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(
        (edges * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(values: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), kind)


def deal(pairs: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that puts pairs of one part together, the parts, and the edges between them.

    Within a part, the lower 32 bits tell pairs apart.
    """
    part = ((pairs >> np.uint64(32)) % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    return order, found.astype(np.int64), np.append(starts, len(part))


def learned_pairs(learned: DataFrame, parts: int) -> DataFrame:
    """Pairs of words in ``text`` and their sightings, packed by part."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            order, part, edges = deal(pairs, parts)
            return pa.RecordBatch.from_arrays([pa.array(part), packed(pairs[order].astype("<u4"), edges), packed(
                n[order].astype("<u4"), edges)], names=["part", "pairs", "n"])

        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices([len(t or "") for t in texts]):
                held.append(pairs_of(split_words(texts[a:b])))
                if sum(map(len, held)) > HELD:
                    yield flush()
        if held:
            yield flush()

    return learned.select("text").mapInArrow(count, "part long, pairs binary, n binary")


def answer(asked: pa.Table, learned: pa.Table) -> pa.Table:
    """What the known pairs of one part add to the texts that ask for them."""
    both = np.sort(unpacked(learned["pairs"], "<u4").astype(np.uint64) << np.uint64(32) | unpacked(learned["n"], "<u4"))
    keys = both >> np.uint64(32)
    first = np.flatnonzero(np.diff(keys, prepend=np.uint64(1 << 32)))
    keys, n = keys[first], np.add.reduceat((both & np.uint64((1 << 32) - 1)).astype(np.int64), first) if len(first) else first
    blocks = 1 + 12 * int(levels_of(n).sum()) // BLOCK
    bloom = np.zeros((blocks, BLOCK // 8), np.uint8)
    own, rows = fill(keys, n, blocks)
    bloom[own] = rows
    counts = np.array([len(x) // 4 for x in asked["pairs"].to_pylist()], np.int64)
    texts, gains = [], []
    for a, b in slices(counts.tolist(), 500_000):
        some = asked.slice(a, b - a)
        seen = read_counts(bloom.reshape(-1), unpacked(some["pairs"], "<u4").astype(np.uint64))
        known = np.flatnonzero(seen)
        gain = np.log10(1 + seen[known] / 10 ** unpacked(some["expected"], "<f2")[known].astype(float))
        row = np.repeat(np.arange(b - a), counts[a:b])[known]
        own, index = np.unique(row << 16 | unpacked(some["texts"], "<u2")[known], return_inverse=True)
        edges = np.searchsorted(own, np.arange(b - a + 1) << 16)
        texts.append(packed((own & 0xFFFF).astype("<u2"), edges))
        gains.append(packed(np.bincount(index, gain, len(own)).astype("<f4"), edges))
    return pa.table({"slice": asked["slice"], "texts": pa.chunked_array(texts, pa.binary()),
                     "gains": pa.chunked_array(gains, pa.binary()), "text_keys": asked["text_keys"]})


def pair_gains(asked: DataFrame, learned: DataFrame) -> DataFrame:
    """``text_key`` and ``gain``: what known pairs of words add to the score of each different text.

    ``asked`` has, for a slice of texts and a part, the pairs, the places of
    their texts in the slice, and log10 of the sightings expected without
    knowing pairs. One row a slice also has the texts' keys.
    """
    def add(table: pa.Table) -> pa.Table:
        keys = unpacked(table["text_keys"].drop_null(), "<i8")
        return pa.table({"text_key": keys, "gain": np.bincount(
            unpacked(table["texts"], "<u2"), unpacked(table["gains"], "<f4"), len(keys)).astype(float)})

    answers = asked.groupBy("part").cogroup(learned.groupBy("part")).applyInArrow(
        answer, "slice long, texts binary, gains binary, text_keys binary")
    return answers.groupBy("slice").applyInArrow(add, "text_key long, gain double").groupBy("text_key").agg(
        F.max("gain").alias("gain"))  # equal texts gain the same


class Spelling:
    """Log probabilities of histories, remembered in sorted arrays because most occur again and again."""

    def __init__(self, bloom: np.ndarray, total: float, max_remembered: int = 2_000_000):
        self.bloom, self.total, self.max_remembered = bloom, total, max_remembered
        self.keys, self.values = np.zeros(0, np.uint64), np.zeros(0)

    def __call__(self, packed: np.ndarray) -> np.ndarray:
        """For sorted, distinct histories."""
        new = np.setdiff1d(packed, self.keys, assume_unique=True)
        if len(new):
            if len(self.keys) + len(new) > self.max_remembered:
                self.keys, self.values, new = self.keys[:0], self.values[:0], packed
            keys = np.concatenate([self.keys, new])
            order = np.argsort(keys, kind="stable")
            values = np.concatenate([self.values, log_probabilities(self.bloom, new, self.total)])
            self.keys, self.values = keys[order], values[order]
        return self.values[np.searchsorted(self.keys, packed)]


_spellings: dict[str, Spelling] = {}  # of this Python worker, by the folder of the run


def spelling_of(run: str, bloom: np.ndarray, total: float) -> Spelling:
    """This worker's memory for one run, kept from task to task."""
    if run not in _spellings:
        _spellings.clear()
        _spellings[run] = Spelling(bloom, total)
    return _spellings[run]


def score_texts(docs: DataFrame, learned: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                max_filter_bytes: int = 64_000_000, max_words: int = 1_000_000, frequent: int = FREQUENT) -> DataFrame:
    """Score whole texts by counts from the texts of ``learned``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that occur in ``learned``), ``train_tokens``, ``base_score`` (log10
    probability by add-one word frequencies) and ``score`` (that of the n-gram
    model, each word after the one before it). Null texts are empty; repeated
    rows stay; with nothing learned all bytes are equally likely.

    Sent to all workers are the filter of words and bytes, of at most
    ``max_filter_bytes``, the counts of the ``max_words`` commonest words, and
    those of pairs of words that make up one in ``frequent`` or more. Other
    words and pairs are counted by joins. Tables go to new folders in ``folder``.
    """
    spark = docs.sparkSession
    learned = learned.select(F.col(text_col).alias("text"))
    count_tokens(learned).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("kind byte, key long, n long").parquet(f"{folder}/counts")
    words, grams, pairs = (counts.where(F.col("kind") == kind) for kind in (WORD, GRAM, PAIR))
    bloom = build_filter(counts.where(F.col("kind") != PAIR), max_filter_bytes)
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    letters = grams.where(F.shiftright("key", 56) == 1).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    new = kinds / (total + kinds) if total else 1.0  # share of tokens that are new words
    step = F.floor(8 * F.log2("n"))
    least, held = math.inf, 0
    for r in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # a few hundred rows at most
        held += r["count"]
        if held > max_words:
            break
        least = r["step"]
    tables = [bloom]
    for rows in (words.where(step >= F.lit(least)), pairs.where(F.col("n") * frequent >= total)):
        rows = rows.select("key", "n").toArrow().sort_by("key")
        tables += [rows["key"].to_numpy(), rows["n"].to_numpy()]
    shared = spark.sparkContext.broadcast(tables)
    parts = 1 + total // PART

    def known_score(seen: np.ndarray) -> np.ndarray:
        """log10 probability of words seen so often, whatever stands before them."""
        return np.log10((1 - new) * np.clip(seen, 1, max(1, total)) / max(1, total)) if total else np.zeros(len(seen))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, keys, sightings, pair_keys, pair_sightings = shared.value
        spelling = spelling_of(folder, bits, letters)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices([len(t or "") for t in texts]):
                words = split_words(texts[a:b])
                found = distinct_words(words)
                seen = read_counts(bits, found.hashes)
                by_word = known_score(seen)
                unseen = seen == 0
                if unseen.any():
                    sizes = np.diff(np.append(found.starts, len(found.letters)))
                    starts = np.cumsum(sizes[unseen]) - sizes[unseen]
                    packed, place = np.unique(histories(found.letters[np.repeat(unseen, sizes)], starts), return_inverse=True)
                    by_word[unseen] = math.log10(new) + np.add.reduceat(spelling(packed)[place], starts)
                before = np.roll(found.index, 1)
                expected = by_word[found.index] + np.log10(weight(seen))[before]
                by_place = np.where(seen[before] > 0, expected - np.log10(seen + weight(seen))[before], by_word[found.index])
                often = np.minimum(look_up(pair_keys, pair_sightings, pairs_of(words).view(np.int64)), seen[before])
                by_place += np.log10(1 + often / 10 ** np.maximum(expected, -300))
                common = look_up(keys, sightings, found.hashes.view(np.int64))
                n = b - a
                tokens = np.bincount(words.texts, minlength=n)
                known = np.bincount(words.texts, (common > 0)[found.index], n).astype(np.int64)
                base = np.bincount(words.texts, np.log10(common + 1.0)[found.index], n)
                scores = np.bincount(words.texts, by_place, n)
                rare = np.flatnonzero(common[found.index] == 0)
                ends = np.cumsum(np.bincount(words.texts[rare], minlength=n))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(a, n) for c in ("row", "doc_id", "text_key")), pa.array(tokens), pa.array(known),
                     pa.array(base), pa.array(scores), pa.ListArray.from_arrays(pa.array(
                         np.concatenate([[0], ends]), pa.int32()), pa.array(words.hashes[rare].view(np.int64)))],
                    names=["row", "doc_id", "text_key", "n_tokens", "known", "base", "score", "rare"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of known words that aren't frequent, for ``pair_gains``."""
        bits, _, _, pair_keys, pair_sightings = shared.value
        _spellings.clear()  # all texts are scored by now
        for batch in small_batches(batches, 1 << 16):  # places fit into 16 bits
            texts = batch.column("text").to_pylist()
            for a, b in slices([len(t or "") for t in texts]):
                words = split_words(texts[a:b])
                hashes, index = np.unique(words.hashes, return_inverse=True)
                seen, pairs, before = read_counts(bits, hashes), pairs_of(words), np.roll(index, 1)
                open_ = np.flatnonzero((seen[index] > 0) & (seen[before] > 0) & (
                    look_up(pair_keys, pair_sightings, pairs.view(np.int64)) == 0))
                if not len(open_):
                    continue
                order, part, edges = deal(pairs[open_], parts)
                at = open_[order]
                expected = known_score(seen)[index[at]] + np.log10(weight(seen))[before[at]]
                text_keys = batch.column("text_key").slice(a, b - a).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), batch.column("row")[a].as_py())), pa.array(part), packed(pairs[at].astype("<u4"), edges),
                     packed(words.texts[at].astype("<u2"), edges), packed(expected.astype("<f2"), edges),
                     pa.array([text_keys.tobytes()] + [None] * (len(part) - 1), pa.binary())],
                    names=["slice", "part", "pairs", "texts", "expected", "text_keys"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                       F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_key"), F.col(text_col).alias("text"))
    rows.mapInArrow(score, "row long, doc_id long, text_key long, n_tokens long, known long, base double, score double, "
                           "rare array<long>").write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    others = words.where(step < F.lit(least)).select("key", "n")
    found = scored.select("row", F.explode("rare").alias("key")).join(others, "key").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gained"))
    gains = pair_gains(rows.select("row", "text_key", "text").mapInArrow(
        ask, "slice long, part long, pairs binary, texts binary, expected binary, text_keys binary"), learned_pairs(learned, parts))
    return scored.drop("rare").join(found, "row", "left").join(gains, "text_key", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("gained", F.lit(0.0)) - F.col("n_tokens") * math.log10(total + kinds + 1)).alias("base_score"),
        F.least(F.lit(0.0), F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"))  # a filter may err upwards
