"""Words of many texts at once, as 64-bit hashes in NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Lower-case ASCII letters, and one kind of white space.
_TABLE = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

END = b"\xff"  # not part of any UTF-8 text


class Words(NamedTuple):
    """Words in order: hash, place in ``data``, and number of the text. ``END`` is each text's last word."""

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    texts: np.ndarray
    data: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's factor and of its inverse."""
    if len(_powers[0]) < n:
        for k, factor in enumerate((_STEP, _BACK)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to before its stop."""
    forward, back = powers(len(data))
    sums = np.cumsum(_BYTES[data] * forward, dtype=np.uint64)
    return mix((sums[stops - 1] - np.where(starts > 0, sums[starts - 1], np.uint64(0))) * back[starts])


def split_words(texts: list[str | None]) -> Words:
    """Words of all texts, parted by white space, ASCII letters lowered; None counts as empty."""
    data = np.frombuffer(b"".join(
        b" " + (t or "").encode("utf-8", "surrogatepass").translate(_TABLE) + b" " + END for t in texts) + b" ", np.uint8)
    solid = data != 32
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    hashes = hash_spans(data, starts, stops)
    ends = data[starts] == END[0]
    return Words(hashes, starts, stops, np.cumsum(ends) - ends, data)


def slices(sizes: list[int], limit: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``limit`` characters together; a longer text stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size + 1
    if start < len(sizes):
        yield start, len(sizes)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker holds few texts as Python strings at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
