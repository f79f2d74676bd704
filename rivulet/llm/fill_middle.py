"""Fill-in-the-middle training texts: the middle of a text moves behind its suffix.

Cuts fall between units, which are words with the white space before them. An
indexable skip list of a text's units leads from a cut's rank to its place in
the text: each link knows how many units and how many code points it spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.llm.words import small_batches

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
FIELDS = "n long, form string, prefix_chars long, middle_chars long, output string"


def unit_widths(text: str) -> np.ndarray:
    """Code points of each unit: white space and then a word, or white space at the end."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    space = (points == 32) | ((points >= 9) & (points <= 13))
    last = ~space
    last[:-1] &= space[1:]
    last[-1:] = True
    return np.diff(np.flatnonzero(last), prepend=-1)


class SkipList:
    """A text's units under express lanes, each link of which spans ``step`` links of the lane below."""

    def __init__(self, widths: np.ndarray, step: int = 16):
        self.step, self.units = step, len(widths)
        lane = np.ones(len(widths), np.int64), widths.astype(np.int64)
        self.lanes = [lane]  # from the units up: units and code points that each link spans
        while len(lane[0]) > step:
            starts = np.arange(0, len(lane[0]), step)
            lane = tuple(np.add.reduceat(width, starts) for width in lane)
            self.lanes.append(lane)

    def place(self, rank: int) -> int:
        """Code points before unit ``rank``: on each lane it goes on while a link doesn't pass the rank, then descends."""
        link = units = chars = 0
        for unit_width, char_width in reversed(self.lanes):
            link *= self.step
            while link < len(unit_width) and units + unit_width[link] <= rank:
                units += int(unit_width[link])
                chars += int(char_width[link])
                link += 1
        return chars


def rearrange(text: str, draws: list[int], share: int, suffix_first_share: int) -> tuple:
    """Values of ``FIELDS`` for one text and its four random numbers."""
    units = SkipList(unit_widths(text))
    n = units.units
    if not text or any(mark in text for mark in MARKS) or draws[2] % 100 >= share:
        return n, "plain", None, None, text
    start, stop = (units.place(rank) for rank in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if draws[3] % 100 < suffix_first_share:
        return n, "spm", start, stop - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", start, stop - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, share: int = 50,
                   suffix_first_share: int = 80) -> DataFrame:
    """``doc_id`` and ``FIELDS`` of every document; ``share`` percent of the texts are rearranged.

    Of these, ``suffix_first_share`` percent start with the suffix (``spm``),
    the others with the prefix (``psm``). Empty and null texts, and texts that
    hold one of the marks, stay ``plain``. Cuts depend on the seed and the id
    alone; rows without an id share theirs.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), docs[id_col].cast("string")), 256)
    narrow = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
                         F.substring(digest, 1, 32).alias("draws"))
    kind = StructType([narrow.schema["doc_id"], *StructType.fromDDL(FIELDS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [rearrange(text, [int(draws[i:i + 8], 16) for i in range(0, 32, 8)], share, suffix_first_share)
                    for text, draws in zip(batch.column("text").to_pylist(), batch.column("draws").to_pylist())]
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows), types)], kind.names)

    return narrow.mapInArrow(run, kind)


def restore(output: Column | str, form: Column | str) -> Column:
    """The original text. Its parts hold no marks, so the output is cut at its three marks."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(MARKS))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
             .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
