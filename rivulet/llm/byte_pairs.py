"""Byte-level BPE from a file of ranks: token ids of whole texts, and texts from ids.

A text is split into pieces. A piece that is a token itself gets its id from a
minimal perfect hash of the vocabulary. Any other piece is merged from its
bytes: they form a linked list, and a heap tells which neighbours join next.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from rivulet.llm.words import small_batches

#: The split pattern of byte-level BPE vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class PerfectHash:
    """Gives each of ``n`` different keys a place of its own among ``n``.

    Keys are dealt into buckets by hash. The largest buckets come first, and
    each looks for a shift that sends all its keys to free places. What is left
    goes to the buckets of one key; their shift is the place itself, below 0.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        self.keys: list[bytes | None] = [None] * self.n
        self.shifts = [0] * self.n
        buckets = defaultdict(list)
        for key in keys:
            h = xxh3_64_intdigest(key)
            buckets[h % self.n].append((h, key))
        for at in sorted((b for b in buckets if len(buckets[b]) > 1), key=lambda b: -len(buckets[b])):
            shift, own = 0, buckets.pop(at)
            while len(places := {self._place(h, shift) for h, _ in own}) < len(own) or any(
                    self.keys[p] is not None for p in places):
                shift += 1
            self.shifts[at] = shift
            for h, key in own:
                self.keys[self._place(h, shift)] = key
        free = [place for place, key in enumerate(self.keys) if key is None]
        for place, (at, [(_, key)]) in zip(free, buckets.items(), strict=True):
            self.shifts[at], self.keys[place] = -1 - place, key

    def _place(self, h: int, shift: int) -> int:
        return -1 - shift if shift < 0 else (h // self.n + shift * (h >> 40 | 1)) % self.n

    def find(self, key: bytes) -> int:
        """The key's place, or -1 for anything that isn't a key."""
        h = xxh3_64_intdigest(key)
        place = self._place(h, self.shifts[h % self.n])
        return place if self.keys[place] == key else -1


class Vocabulary:
    """Tokens and their ranks, which are their ids. Every single byte must be a token.

    Whole pieces are looked up in the perfect hash. A merge asks for the ranks
    of many short neighbours, for which Python's own dictionary is quicker.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.hash = ranks, PerfectHash(list(ranks))
        self.ids = [ranks[key] for key in self.hash.keys]

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece: time and again the neighbours of least rank join, from the left among equal ones."""
        size, rank = len(piece), self.ranks.get
        after, before = [*range(1, size + 1)], [*range(-1, size)]  # of the part that starts at a byte; 0: it starts none
        heap = [(r, at, at + 2) for at in range(size - 1) if (r := rank(piece[at:at + 2])) is not None]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = after[start]
            if not middle or middle == size or after[middle] != stop:
                continue  # one of the two has joined another part
            after[start], after[middle], before[stop] = stop, 0, start
            left = before[start]
            if left >= 0 and (r := rank(piece[left:stop])) is not None:
                heappush(heap, (r, left, stop))
            if stop < size and (r := rank(piece[start:after[stop]])) is not None:
                heappush(heap, (r, start, after[stop]))
        parts, at = [], 0
        while at < size:
            parts.append(self.ranks[piece[at:after[at]]])
            at = after[at]
        return parts


class Encoder(dict):
    """Ids of pieces as little-endian 32-bit integers.

    It remembers short pieces. When there are ``max_remembered``, it forgets
    those that weren't met since the last time.
    """

    def __init__(self, vocabulary: Vocabulary, max_remembered: int = 250_000, max_length: int = 32):
        super().__init__()
        self.vocabulary, self.split, self.older = vocabulary, regex.compile(SPLIT).findall, {}
        self.max_remembered, self.max_length = max_remembered, max_length

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            data = piece.encode("utf-8", "surrogatepass")
            place = self.vocabulary.hash.find(data)
            ids = [self.vocabulary.ids[place]] if place >= 0 else self.vocabulary.merge(data)
            packed = pack(f"<{len(ids)}I", *ids)
        if len(piece) <= self.max_length:
            self[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for a null or empty one."""
        if len(self) > self.max_remembered:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, self.split(text or "")))


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks from a file with a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_encoders: list[Encoder] = []


def _encoder(vocabulary: Vocabulary) -> Encoder:
    """This Python worker's encoder, which keeps what it remembers from task to task."""
    if not _encoders or _encoders[0].vocabulary is not vocabulary:
        _encoders[:] = [Encoder(vocabulary)]
    return _encoders[0]


def _with_column(df: DataFrame, column: str, make) -> DataFrame:
    """Add a binary ``column`` of the values that ``make()`` gives for small batches."""
    kind = StructType([*df.drop(column).schema, *StructType.fromDDL(f"`{column}` binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = make()
        for batch in small_batches(batches, 256):
            kept = batch.drop_columns([column]) if column in batch.schema.names else batch
            yield kept.append_column(column, pa.array(values(batch), pa.binary()))

    return df.mapInArrow(run, kind)


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Put ids in the place of texts: ``ids_col`` has them as little-endian 32-bit integers, other columns stay.

    A null or empty text has no ids. Special tokens aren't recognised: their strings are ordinary text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(read_ranks(ranks_path)))

    def make():
        encode = _encoder(vocabulary.value).encode
        return lambda batch: [encode(t) for t in batch.column(ids_col).to_pylist()]

    narrow = docs.select(*[docs[c] for c in docs.columns if c not in (text_col, ids_col)], docs[text_col].alias(ids_col))
    return _with_column(narrow, ids_col, make)


def decode_ids(encoded: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "bytes") -> DataFrame:
    """Add the bytes that the ids of ``encode_texts`` stand for; none for null or no ids."""
    tokens = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in read_ranks(ranks_path).items()})

    def make():
        get = tokens.value.__getitem__
        return lambda batch: [b"".join(map(get, np.frombuffer(x or b"", "<u4").tolist()))
                              for x in batch.column(ids_col).to_pylist()]

    return _with_column(encoded, bytes_col, make)
