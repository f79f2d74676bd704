"""Word counts and base scores against plain Python; the model's scores on held-out texts."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rivulet.llm.ngram_model import PART, answer, score_texts
from rivulet.llm.queries import text_scores
from rivulet.session import work_path
from rivulet.sources.tables import read_table
from support import odd_dir, sf_dir


def tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall("[^\x20\x09-\x0D]+", lowered), None]


def expected(texts, learned):
    counts = Counter(t for text in learned for t in tokens(text))
    total = counts.total() + len(counts) + 1
    return [(len(own := tokens(t)), sum(w in counts for w in own), counts.total(),
             sum(math.log10((counts[w] + 1) / total) for w in own)) for t in texts]


@pytest.mark.parametrize("base", [odd_dir(), sf_dir("0.01")])
def test_base_scores_and_held_out_texts(spark, base):
    docs = read_table(spark, base, "documents").orderBy("doc_id").collect()
    held = [zlib.crc32(str(d.doc_id).encode()) % 7 == 2 for d in docs]
    rows = text_scores(spark, base).orderBy("doc_id").collect()
    for r, h, (n, known, total, score) in zip(rows, held, expected(
            [d.text for d in docs], [d.text for d, h in zip(docs, held) if not h]), strict=True):
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (h, n, known, total)
        assert math.isclose(r.base_score, score, rel_tol=1e-9)


def test_held_out_texts_score_above_scrambled_ones(spark):
    docs = read_table(spark, sf_dir("0.01"), "documents").select("doc_id", "text").collect()
    texts = [d.text for d in docs if d.doc_id % 5 == 0 and len(d.text) > 200]
    mixed = [" ".join("".join(random.Random(len(w)).sample(w, len(w))) for w in t.split()) for t in texts]
    learned = spark.createDataFrame([d for d in docs if d.doc_id % 5], "doc_id long, text string")
    rows = spark.createDataFrame(list(enumerate(texts + mixed)), "doc_id long, text string")
    scores = [r.score for r in score_texts(rows, learned, work_path(spark, "scores", unique=True)).orderBy("doc_id").collect()]
    assert np.mean([a > b for a, b in zip(scores, scores[len(texts):])]) > 0.95


@pytest.mark.parametrize("frequent", [1, 1000, 1_000_000_000])
def test_the_order_of_words_counts(spark, frequent):
    docs = read_table(spark, sf_dir("0.01"), "documents").select("doc_id", "text").collect()
    texts = [d.text for d in docs if d.doc_id % 5 == 0 and len(d.text) > 200]
    shuffled = [" ".join(random.Random(1).sample(words := t.split(), len(words))) for t in texts]
    learned = spark.createDataFrame([d for d in docs if d.doc_id % 5], "doc_id long, text string")
    rows = spark.createDataFrame(list(enumerate(texts + shuffled)), "doc_id long, text string")
    found = score_texts(rows, learned, work_path(spark, "scores", unique=True), frequent=frequent).orderBy("doc_id").collect()
    scores = [r.score for r in found]
    assert np.mean([a > b for a, b in zip(scores, scores[len(texts):])]) > 0.95


def test_pairs_of_words_against_exact_counts(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(40)) for _ in range(50)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts, pairs = Counter(), Counter()
    for t in texts:
        words = tokens(t)
        counts.update(words)
        pairs.update(zip([None, *words], words))
    total = counts.total()
    share = total / (total + len(counts))  # of words that aren't new
    for frequent in (1, 1_000_000_000):
        rows = score_texts(df, df, work_path(spark, "scores", unique=True), frequent=frequent).orderBy("doc_id").collect()
        for r, t in zip(rows, texts, strict=True):
            words, exact = tokens(t), 0.0
            for a, b in zip([None, *words], words):
                room = 4 * counts[a] ** 0.7
                exact += math.log10((pairs[a, b] + room * share * counts[b] / total) / (counts[a] + room))
            assert abs(r.score - exact) < 0.08 * len(words)  # counts are kept in steps of a factor of 1.4


def test_a_full_part_of_pairs_takes_little_memory():
    pairs = np.random.default_rng(5).permutation(PART).astype("<u4")
    learned = pa.table({"pairs": [pairs.tobytes()], "n": [np.full(PART, 2, "<u4").tobytes()]})
    slices = np.split(pairs, range(10_000, PART, 10_000))
    asked = pa.table({
        "slice": range(len(slices)), "pairs": [x.tobytes() for x in slices],
        "texts": [(np.arange(len(x)) // 1000).astype("<u2").tobytes() for x in slices],
        "expected": [np.zeros(len(x), "<f2").tobytes() for x in slices], "text_keys": pa.nulls(len(slices), pa.binary())})
    tracemalloc.start()
    found = answer(asked, learned)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    gains = np.frombuffer(b"".join(found["gains"].to_pylist()), "<f4") / (1000 * math.log10(3))
    assert len(gains) == PART // 1000 and gains.min() > 0.999 and gains.max() < 1.05  # a filter may err upwards
    assert peak < 200_000_000, peak


def test_rare_words_are_joined_and_odd_texts_scored(spark, odd_texts):
    texts = [*odd_texts, "a a a b b c", "c d"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    for words in (0, 2, 1000):
        rows = score_texts(df, df, work_path(spark, "scores", unique=True), max_words=words).orderBy("doc_id").collect()
        for r, (n, known, total, score) in zip(rows, expected(texts, texts), strict=True):
            assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total)
            assert math.isclose(r.base_score, score, rel_tol=1e-9) and r.score < 0
    nothing = score_texts(df, df.limit(0), work_path(spark, "scores", unique=True)).collect()
    assert all(r.n_known == r.base_score == 0 for r in nothing)
    assert score_texts(df.limit(0), df, work_path(spark, "scores", unique=True)).count() == 0
