"""Document fingerprints from closed syncmers.

A k-mer is an anchor if the smallest hash among its inner substrings lies at
its start or end. That depends on the k-mer alone, so an unchanged passage
keeps its anchors wherever it moves. A fingerprint holds the anchors with the
smallest hashes, each with its place in the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

INNER, LENGTH = 8, 24  # bytes of an inner substring and of a k-mer (three inner ones)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def syncmers(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes and byte offsets of the closed syncmers; a shorter text is one anchor, an empty one has none."""
    if len(data) < LENGTH:
        padded = np.frombuffer(data.ljust(LENGTH, b"\0"), "<u8")
        whole = mix(padded[0] + mix(padded[1:2] + mix(padded[2:] + np.uint64(len(data)))))
        return (whole >> np.uint64(32))[:min(1, len(data))], np.zeros(min(1, len(data)), np.int64)
    raw = np.frombuffer(data, np.uint8).astype(np.uint64)
    inner = raw
    for width in (1, 2, 4):  # each value packs the next 2, 4, 8 bytes
        inner = inner[:-width] | (inner[width:] << np.uint64(8 * width))
    inner = mix(inner * _MULTIPLIER)
    smallest = inner
    for width in (1, 2, 4, 8):
        smallest = np.minimum(smallest[:-width], smallest[width:])
    first, last = inner[:-(LENGTH - INNER)], inner[LENGTH - INNER:]
    smallest = np.minimum(smallest[:len(first)], last)
    at = np.flatnonzero((first == smallest) | (last == smallest))
    hashes = mix(inner[at] + _MULTIPLIER * mix(inner[at + INNER] + _MULTIPLIER * inner[at + 2 * INNER]))
    return hashes >> np.uint64(32), at


def fingerprint_of(text: str | None, anchors: int = 64) -> str:
    """The ``anchors`` smallest distinct hashes, each as 8 hex digits, ``@`` and its first byte offset."""
    hashes, places = syncmers((text or "").encode("utf-8", "surrogatepass"))
    if len(hashes) > 4 * anchors:
        near = np.argpartition(hashes, 4 * anchors)[:4 * anchors]
        if len(np.unique(hashes[near])) >= anchors:
            bound = hashes[near].max()
            keep = hashes <= bound
            hashes, places = hashes[keep], places[keep]
    values, index = np.unique(hashes, return_index=True)
    return " ".join(f"{h:08x}@{p}" for h, p in zip(values[:anchors].tolist(), places[index[:anchors]].tolist()))


def likeness_of(a: str, b: str, anchors: int = 64) -> float:
    """Estimated share of common anchors among all anchors of two texts; two empty texts are alike."""
    if a == b:
        return 1.0
    left, right = ({x[:8] for x in f.split()} for f in (a, b))
    smallest = sorted(left | right)[:anchors]
    return sum(x in left and x in right for x in smallest) / len(smallest)


def shift_of(a: str, b: str) -> int | None:
    """By how many bytes most common anchors have moved from text ``a`` to ``b``; None without common anchors."""
    left, right = (dict(x.split("@") for x in f.split()) for f in (a, b))
    moves = [int(right[h]) - int(p) for h, p in left.items() if h in right]
    return max(sorted(set(moves)), key=moves.count) if moves else None


def fingerprint(text: Column | str, anchors: int = 64) -> Column:
    """Fingerprint of a whole text. Null and empty texts have an empty one; equal texts have equal ones."""
    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:  # one text at a time becomes a Python string
        return pa.array([fingerprint_of(t.as_py(), anchors) for t in texts], pa.string())

    return fingerprints(F.coalesce(text, F.lit("")))


def likeness(a: Column | str, b: Column | str, anchors: int = 64) -> Column:
    """``likeness_of`` two fingerprints, 0 to 1; a null one counts as that of an empty text."""
    a, b = F.coalesce(a, F.lit("")), F.coalesce(b, F.lit(""))
    left, right = (F.transform(F.split(f, " "), lambda x: x.substr(1, 8)) for f in (a, b))
    smallest = F.slice(F.sort_array(F.array_union(left, right)), 1, anchors)
    common = F.array_intersect(smallest, F.array_intersect(left, right))
    return F.when(a == b, 1.0).otherwise(F.size(common) / F.size(smallest))


def shift(a: Column | str, b: Column | str) -> Column:
    """Bytes by which the common passages of two fingerprinted texts have moved; null if they share none."""
    @F.pandas_udf("long")
    def shifts(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([shift_of(x, y) for x, y in zip(left, right)], dtype="Int64")

    return shifts(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))
