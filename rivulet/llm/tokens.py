"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

The library splits a text into pieces before it merges bytes, so a piece has
the same ids wherever it occurs. Texts are therefore cut into words, each of one
or more whole pieces, and each Python worker encodes a word once and remembers
it in arrays, where it looks up all words of many texts together. This holds
for byte-level BPE with the standard split pattern and no normaliser;
``Encoder`` passes whole texts to the library for any other tokenizer, and for
texts that hold one of its added tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rivulet.llm.words import hash_spans, slices

#: White space other than spaces and line breaks.
OTHER_SPACE = re.compile("[\\t\\r\\v\\f\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]")
SPACES = re.compile(b"[ \n]{2,}")

# Bytes that no UTF-8 text has: before a word as it stands, and for a space and a line break that don't begin a word.
BARE = b"\xff"
HIDE, SHOW = bytes.maketrans(b" \n", b"\xfe\xfd"), bytes.maketrans(b"\xfe\xfd", b" \n")
OPENS, SIGN, PLAIN = 1, 2, 3
KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in ((OPENS, b" \n" + BARE), (SIGN, punctuation.encode()), (PLAIN, (ascii_letters + digits).encode())):
    KINDS[list(_bytes)] = _kind

LONG = 40  # bytes; longer words, such as runs of text without spaces, rarely return and aren't remembered


def part_spaces(run: re.Match) -> bytes:
    """Of several spaces or line breaks, the last belongs to the word after them; the others are a piece of their own."""
    spaces = run[0]
    if run.end() == len(run.string):
        return BARE + spaces.translate(HIDE)
    return BARE + spaces[:-1].translate(HIDE) + spaces[-1:]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where words begin: at white space, and at a punctuation mark after an ASCII letter or digit."""
    kinds = KINDS[data]
    opens = kinds == OPENS
    opens[1:] |= (kinds[1:] == SIGN) & (kinds[:-1] == PLAIN)
    return np.flatnonzero(opens)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places from each start on, ``sizes`` of them."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class Remembered:
    """Words and their ids, one after the other. A word is found by its hash, which has one slot."""

    def __init__(self, dtype: np.dtype, most: int):
        slots = 1 << (2 * most).bit_length()
        self.hashes, self.numbers = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
        self.letters, self.letter_edges = np.zeros(0, np.uint8), np.zeros(1, np.int64)
        self.ids, self.id_edges = np.zeros(0, dtype), np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.id_edges) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.letters[a:b].tobytes() for a, b in zip(self.letter_edges, self.letter_edges[1:]))

    def slots_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.hashes) - 1)).astype(np.int64)

    def add(self, words: list[bytes], ids: list[bytes]) -> None:
        self.letters = np.concatenate([self.letters, np.frombuffer(b"".join(words), np.uint8)])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), self.ids.dtype)])
        self.letter_edges = np.concatenate([self.letter_edges, self.letter_edges[-1] + np.cumsum([*map(len, words)])])
        self.id_edges = np.concatenate([
            self.id_edges, self.id_edges[-1] + np.cumsum([*map(len, ids)]) // self.ids.dtype.itemsize])

    def keep(self, n: int) -> None:
        """Forget all words but the first ``n``."""
        self.letter_edges, self.id_edges = self.letter_edges[:n + 1], self.id_edges[:n + 1]
        self.letters, self.ids = self.letters[:self.letter_edges[-1]], self.ids[:self.id_edges[-1]]


class Encoder:
    """Encodes texts to token ids without special tokens, as bytes of ``dtype``."""

    def __init__(self, tokenizer: str, max_remembered: int = 800_000):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer)
        self.dtype = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        rules = json.loads(tokenizer)
        split = rules.get("pre_tokenizer") or {}
        self.added = [t["content"] for t in rules.get("added_tokens") or ()]
        self.by_piece = (rules["model"]["type"] == "BPE" and not rules.get("normalizer")
                         and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not any(re.search(r"\s", t) for t in self.added))
        # Byte-level BPE writes a space and a line break as these letters.
        self.opens = np.array([(self.library.id_to_token(i) or "").startswith(("\u0120", "\u010a"))
                               for i in range(self.library.get_vocab_size())])
        self.max_remembered = max_remembered
        self.known = Remembered(self.dtype, max_remembered)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.asarray(e.ids, self.dtype).tobytes()
                for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word. Those after white space are encoded as long texts, cut where an id starts with it."""
        joined = [i for i, w in enumerate(words) if len(w) > 1 and w[0] in b" \n"]
        alone = sorted({*range(len(words))}.difference(joined))
        ids = [b""] * len(words)
        for i, x in zip(alone, self._encode([words[i].removeprefix(BARE).translate(SHOW).decode() for i in alone])):
            ids[i] = x
        data = b"".join(self._encode([b"".join([words[i] for i in joined[a:a + 200]]).decode()
                                      for a in range(0, len(joined), 200)]))
        edges = (np.flatnonzero(self.opens[np.frombuffer(data, self.dtype)]) * self.dtype.itemsize).tolist() + [len(data)]
        for i, a, b in zip(joined, edges[:-1], edges[1:], strict=True):
            ids[i] = data[a:b]
        return ids

    def _look_up(self, data: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words that begin at ``starts``, one after the other, and how many each has."""
        if len(self.known) > self.max_remembered:
            self.known = Remembered(self.dtype, self.max_remembered)
        known, letters, sizes = self.known, np.frombuffer(data, np.uint8), np.diff(starts, append=len(data))
        hashes = hash_spans(letters, starts, starts + sizes)
        slots = known.slots_of(hashes)
        numbers = known.numbers[slots].astype(np.int64)
        before = short = len(known)
        new = np.flatnonzero(known.hashes[slots] != hashes)
        if len(new):
            found, first, index = np.unique(hashes[new], return_index=True, return_inverse=True)
            order = np.argsort(sizes[new[first]] > LONG, kind="stable")  # long ones last
            own = new[first[order]]
            words = [data[a:b] for a, b in zip(starts[own].tolist(), (starts + sizes)[own].tolist())]
            known.add(words, self._encode_words(words))
            short += int((sizes[own] <= LONG).sum())
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(before, len(known))
            numbers[new] = place[index]
            kept = slots[own[:short - before]]
            known.hashes[kept], known.numbers[kept] = found[order[:short - before]], np.arange(before, short)
        at, ends = known.letter_edges[numbers], known.letter_edges[numbers + 1]
        if not ((ends - at == sizes).all() and (known.letters[spread(at, sizes)] == letters).all()):
            known.keep(short)  # different words have equal hashes
            ids = self._encode_words([data[a:b] for a, b in zip(starts.tolist(), (starts + sizes).tolist())])
            return np.frombuffer(b"".join(ids), self.dtype), np.array([*map(len, ids)]) // self.dtype.itemsize
        at = known.id_edges[numbers]
        counts = known.id_edges[numbers + 1] - at
        ids = known.ids[spread(at, counts)]
        known.keep(short)
        return ids, counts

    def _words(self, text: str) -> bytes | None:
        """The text with marks where words begin without white space; None if it must be encoded whole."""
        if not self.by_piece or OTHER_SPACE.search(text) or any(t in text for t in self.added):
            return None
        data = text.encode()
        if b"  " in data or b" \n" in data or b"\n\n" in data or b"\n " in data:
            data = SPACES.sub(part_spaces, data)
        return BARE + data

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        done = []
        for a, b in slices([len(t or "") for t in texts], 1_000_000):
            parts = [self._words(t or "") for t in texts[a:b]]
            edges = np.cumsum([0, *(len(p or b"") for p in parts)])
            data = b"".join(p for p in parts if p)
            ids = b""
            if data:
                starts = word_starts(np.frombuffer(data, np.uint8))
                found, counts = self._look_up(data, starts)
                ids = found.tobytes()
                edges = (np.append(0, np.cumsum(counts)) * self.dtype.itemsize)[np.searchsorted(starts, edges)]
            edges = edges.tolist()
            done += [self._encode([t])[0] if p is None else ids[x:y] for t, p, x, y in zip(texts[a:b], parts, edges, edges[1:])]
        return done


_encoders: dict[str, Encoder] = {}


def encoder(tokenizer: str) -> Encoder:
    """This Python worker's encoder, which keeps what it remembers from task to task."""
    if tokenizer not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders.clear()
        _encoders[tokenizer] = Encoder(tokenizer)
    return _encoders[tokenizer]


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                     end_id: int = 0) -> DataFrame:
    """``doc_id`` and ``ids`` of every document: its token ids and then ``end_id``, as little-endian integers.

    They have 16 bits if the vocabulary fits, else 32 (``id_type`` tells which).
    A null or empty text has the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer.value)
        end = np.asarray([end_id], coder.dtype).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [x + end for x in coder.encode(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())],
                                                 names=["doc_id", "ids"])

    narrow = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return narrow.mapInArrow(encode, StructType([narrow.schema["doc_id"], *StructType.fromDDL("ids binary").fields]))


def id_type(tokenizer_path: str) -> str:
    """NumPy type of the ids that ``encode_documents`` returns."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return Encoder(file.read()).dtype.str
