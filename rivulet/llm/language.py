"""Language identification by known words, with character n-grams for unseen ones.

Every word that the training texts hold scores by its log frequency in each
language. A word they don't hold falls back to its longest character n-grams
that are known, then to shorter ones.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.llm.words import small_batches

WORD = regex.compile(r"\p{L}+")
UNDETERMINED = "und"


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word, with marks at its edges for n over 1."""
    padded = f"<{word}>" if n > 1 else word
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


class Counts:
    """Counts by key and language, in one flat array."""

    def __init__(self, languages: int):
        self.languages, self.rows, self.cells = languages, {}, array("d")

    def add(self, key: str, language: int, count: int) -> None:
        row = self.rows.setdefault(key, len(self.rows))
        if row * self.languages == len(self.cells):
            self.cells.extend([0.0] * self.languages)
        self.cells[row * self.languages + language] += count

    def log_frequencies(self, smoothing: float = 0.1) -> tuple[dict[str, int], np.ndarray]:
        """Row numbers of the keys, and their smoothed log frequency in each language."""
        table = np.frombuffer(self.cells).reshape(-1, self.languages)
        total = table.sum(axis=0) + smoothing * len(table)
        return self.rows, np.log((table + smoothing) / total).astype(np.float32)


@dataclass
class LanguageModel:
    """Word and n-gram log frequencies by language; scores of unseen words are remembered, up to a limit."""

    languages: list[str]
    words: tuple[dict[str, int], np.ndarray]
    grams: dict[int, tuple[dict[str, int], np.ndarray]]
    memory: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, rows: list[tuple[str, str, int]], max_gram: int = 5) -> LanguageModel:
        """From (language, word, count) rows."""
        languages = sorted({lang for lang, _, _ in rows})
        place = {lang: i for i, lang in enumerate(languages)}
        words = Counts(len(languages))
        parts = {n: Counts(len(languages)) for n in range(max_gram, 0, -1)}
        for lang, word, count in rows:
            words.add(word, place[lang], count)
            for n, table in parts.items():
                for gram in grams(word, n):
                    table.add(gram, place[lang], count)
        return cls(languages, words.log_frequencies(), {n: t.log_frequencies() for n, t in parts.items() if t.rows})

    def unseen(self, word: str) -> np.ndarray:
        """Mean score of the longest n-grams of the word that are known; zeros if none is."""
        score = self.memory.get(word)
        if score is None:
            score = np.zeros(len(self.languages))
            for n, (keys, table) in self.grams.items():
                known = [keys[g] for g in grams(word, n) if g in keys]
                if known:
                    score = table[known].mean(axis=0)
                    break
            if len(self.memory) > 50_000:
                self.memory.clear()
            self.memory[word] = score
        return score

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the evidence of an average word, 0 to 1."""
        counts = Counter(WORD.findall((text or "").lower()))
        if not counts or not self.languages:
            return UNDETERMINED, 0.0
        keys, table = self.words
        rows = [(keys[w], n) for w, n in counts.items() if w in keys]
        total = np.zeros(len(self.languages))
        if rows:
            at, times = zip(*rows)
            total += np.asarray(times, dtype=np.float64) @ table[list(at)]
        for word, n in counts.items():
            if word not in keys:
                total += n * self.unseen(word)
        mean = total / counts.total()
        share = np.exp(mean - mean.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       texts_per_language: int = 1000) -> LanguageModel:
    """Learn from labelled texts.

    Of each language about ``texts_per_language`` different texts are read,
    chosen by a hash of the text, so that the model's size does not follow the
    corpus. Copies of a text count once.
    Rows with a null text or language are left out.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], ({}, np.zeros((0, 0))), {})
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items()
                                        for x in (lang, min(1.0, texts_per_language / n))]), F.col("lang"))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    words = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    return LanguageModel.fit([tuple(r) for r in words.groupBy("lang", "word").count().collect()])


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to all columns of ``docs``, replacing columns of these names.

    Whole texts are read. A text that is null or has no letter gets ``und``
    and 0, as does every text if nothing was learned. Equal scores go to the
    language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "lang_score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [shared.value.predict(text) for text in batch.column(text_col).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "lang_score"])

    added = StructType.fromDDL("lang_pred string, lang_score double")
    return kept.mapInArrow(predict, StructType([*kept.schema.fields, *added.fields]))
