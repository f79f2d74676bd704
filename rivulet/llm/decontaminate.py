"""Find passages of benchmark items inside training documents.

The benchmark's windows of consecutive words go into Aho-Corasick automata,
and every document is scanned once per automaton. Texts are normalised to
lower-case words, and the automaton reads two letters for each word: the digits
of the word's number in the benchmark's vocabulary. Matches are mapped back to
character offsets of the original text.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rivulet.session import work_path

#: ASCII letters (lowered) and digits stay, other ASCII becomes a space; bytes of other characters stay.
NORMALISE = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text; None has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMALISE).split()


class Passages:
    """One automaton over all runs of ``width`` words of (item id, text) rows; a shorter item is one run.

    It takes about 100 bytes for each character of the items.
    """

    def __init__(self, items: Iterable[tuple[str, str | None]], width: int) -> None:
        rows = [(item, words_of(text)) for item, text in items]
        vocabulary = {w for _, words in rows for w in words}
        base = math.isqrt(len(vocabulary)) + 1
        self.codes = {w: chr(1 + i // base) + chr(1 + base + i % base) for i, w in enumerate(vocabulary)}
        self.width = width
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.owners: list[tuple[int, str | None]] = [(0, None)]  # an item, and the place of the others with the same run
        places: dict[tuple[int, str | None], int] = {}
        for item, words in rows:
            coded = "".join([self.codes[w] for w in words])
            for i in range(0, 2 * max(1, len(words) - width + 1) if words else 0, 2):
                run = coded[i:i + 2 * width]
                others = self.automaton.get(run, 0) // (width + 1)
                if not others or self.owners[others][1] != item:
                    place = places.setdefault((others, item), len(self.owners))
                    if place == len(self.owners):
                        self.owners.append((others, item))
                    self.automaton.add_word(run, place * (width + 1) + len(run) // 2)
        self.automaton.make_automaton()
        self.found: dict[int, frozenset[str]] = {}

    def items_at(self, place: int) -> frozenset[str]:
        """Ids of all items with the same run."""
        if place not in self.found:
            ids, at = set(), place
            while at:
                at, item = self.owners[at]
                ids.add(item)
            self.found[place] = frozenset(ids - {None})
        return self.found[place]

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[str]]:
        """Ranges of words inside any run, and the ids of the items it comes from."""
        if not words or not len(self.automaton):
            return [], []
        found = list(self.automaton.iter("".join([self.codes.get(w, "\0\0") for w in words])))
        ranges = merge_ranges((end // 2 - value % (self.width + 1) + 1, end // 2) for end, value in found)
        places = {value // (self.width + 1) for _, value in found}
        return ranges, sorted(frozenset().union(*map(self.items_at, places)))


_passages: dict[str, Passages] = {}  # of this Python worker, by the scan it belongs to


def passages_of(scan: str, items: list[tuple[str, str | None]], width: int) -> Passages:
    """This worker's automaton for one scan, kept from task to task."""
    if scan not in _passages:
        _passages.clear()
        _passages[scan] = Passages(items, width)
    return _passages[scan]


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of inclusive integer ranges; overlapping and adjacent ones become one."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def scan_text(text: str | None, passages: Passages) -> tuple[int, list, list, list]:
    """Word count, hit word ranges, character spans and item ids of one text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    flat = raw.translate(NORMALISE)
    words = flat.split()
    ranges, ids = passages.matches(words)
    if not ranges:
        return len(words), [], [], []
    solid = np.frombuffer(b" " + flat + b" ", np.uint8) != 32
    edges = np.flatnonzero(solid[1:] != solid[:-1])  # byte offsets where words begin and end, in turn
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    spans = [(int(chars[edges[2 * first]]), int(chars[edges[2 * last + 1]])) for first, last in ranges]
    return len(words), ranges, spans, ids


def benchmark_blocks(items: DataFrame, id_col: str, text_col: str, max_block_chars: int) -> list[DataFrame]:
    """The items in blocks of about ``max_block_chars`` characters, so that no broadcast exceeds a known size."""
    chars = items.agg(F.coalesce(F.sum(F.length(text_col)), F.lit(0))).first()[0]
    blocks = -(-chars // max_block_chars)
    rows = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    if blocks <= 1:
        return [rows]
    return [rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b) for b in range(blocks)]


def find_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text", window_words: int = 10,
                       max_block_chars: int = 8_000_000) -> DataFrame:
    """Mark the words of each document that lie inside an occurrence of a benchmark window.

    A window is ``window_words`` consecutive words of an item; a shorter item
    is one window, an item without words none. All columns of ``docs`` stay
    and ``contamination`` is added (replacing a column of that name): a struct
    of ``n_words``, ``n_hit``, ``items`` (ids as strings, sorted) and ``spans``
    (start and stop characters in the original text). A null or empty text has
    no words; repeated documents are marked alike; an item without an id marks
    words but adds no id; with no items nothing is marked.

    Each automaton holds at most about ``max_block_chars`` characters of items,
    which take under 1 GB in a Python worker. A larger benchmark is scanned for
    in blocks and the findings are united; the documents are first written to
    the shared folder, so that their row numbers hold if an executor is lost.
    """
    spark = docs.sparkSession
    keyed = docs.drop("contamination").withColumn("__row", F.monotonically_increasing_id())
    blocks = benchmark_blocks(items, item_id_col, item_text_col, max_block_chars)
    if len(blocks) == 1:
        return _scan(spark, keyed, text_col, blocks[0], window_words).drop("__row")
    folder = work_path(spark, "contamination", unique=True)
    keyed.write.parquet(folder)
    keyed = spark.read.schema(keyed.schema).parquet(folder)
    narrow = keyed.select("__row", F.col(text_col).alias("text"))
    parts = [_scan(spark, narrow, "text", b, window_words).select("__row", "contamination") for b in blocks]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    united = every.groupBy("__row").agg(
        F.max("contamination.n_words").alias("n_words"),
        F.flatten(F.collect_list("contamination.hit_words")).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("contamination.items")))).alias("items"),
        F.flatten(F.collect_list("contamination.spans")).alias("spans"))
    merged = united.select("__row", F.struct(
        "n_words", _covered(_united("hit_words", 1)).alias("n_hit"), "items", _united("spans", 0).alias("spans"),
        _united("hit_words", 1).alias("hit_words")).alias("contamination"))
    return keyed.join(merged, "__row").drop("__row")


def _united(ranges: str, gap: int):
    """Union of an array of (start, stop) ranges; ones at most ``gap`` apart become one."""
    kind = "array<struct<start:bigint,stop:bigint>>"
    return F.expr(f"""
        aggregate(array_sort(cast({ranges} as {kind})), cast(array() as {kind}), (done, r) ->
          if(size(done) > 0 and r.start <= element_at(done, -1).stop + {gap},
             concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                    'stop', greatest(element_at(done, -1).stop, r.stop)))),
             concat(done, array(r))))""")


def _covered(ranges):
    return F.aggregate(ranges, F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"] + 1)


def _scan(spark: SparkSession, keyed: DataFrame, text_col: str, items: DataFrame, width: int) -> DataFrame:
    patterns = spark.sparkContext.broadcast([(r.item, r.text) for r in items.collect()])
    name = uuid.uuid4().hex
    pair = "array<struct<start:long,stop:long>>"
    added = StructType.fromDDL(
        f"contamination struct<n_words:long,n_hit:long,items:array<string>,spans:{pair},hit_words:{pair}>")
    kind = to_arrow_type(added[0].dataType)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = passages_of(name, patterns.value, width)
        for batch in batches:
            column = []
            for text in batch.column(text_col).to_pylist():
                n, ranges, spans, ids = scan_text(text, passages)
                column.append({"n_words": n, "n_hit": sum(b - a + 1 for a, b in ranges),
                               "items": ids,
                               "spans": [{"start": a, "stop": b} for a, b in spans],
                               "hit_words": [{"start": a, "stop": b} for a, b in ranges]})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(column, kind)],
                                             names=[*batch.schema.names, "contamination"])

    return keyed.mapInArrow(scan, StructType([*keyed.schema.fields, *added.fields]))
