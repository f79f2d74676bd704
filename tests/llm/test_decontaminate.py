"""Contamination marks against a search for every window in every document."""

import random
import re

from rivulet.llm.decontaminate import Passages, find_contamination
from rivulet.llm.queries import benchmark_contamination
from rivulet.sources.tables import read_table
from support import sf_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, width):
    """For each document: words, hit words, ids of items found."""
    windows = [(i, tuple(w[k:k + width])) for i, t in items if (w := words(t)) for k in range(max(1, len(w) - width + 1))]
    out = []
    for text in docs:
        w = words(text)
        hit, ids = set(), set()
        for item, window in windows:
            for k in range(len(w) - len(window) + 1):
                if w[k] == window[0] and tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    ids.add(item)
        out.append((len(w), len(hit), sorted(str(i) for i in ids if i is not None)))
    return out


def test_marks_equal_brute_force(spark, odd_texts):
    # Items and documents are made up.
    items = [(1, "One two three four five"), (2, "three FOUR-five six"), (3, "Ünï cödé"), (4, ""), (5, None),
             (None, "double spaces and breaks"), (6, "word"), (6, "two two")]
    docs = [*odd_texts, "zero one two three four five six", "two two two", "one, two; three (four) five!", "sword words"]
    d = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(docs)], "doc_id long, text string, contamination string")
    b = spark.createDataFrame(items, "item_id long, text string")
    for block in (32_000_000, 20):
        rows = sorted(find_contamination(d, b, window_words=3, max_block_chars=block).collect())
        got = [(r.contamination.n_words, r.contamination.n_hit, r.contamination["items"]) for r in rows]
        assert got == brute(docs, items, 3)
        for r in rows:
            covered = [words(r.text[s.start:s.stop]) for s in r.contamination.spans]
            assert sum(map(len, covered)) == r.contamination.n_hit
    assert find_contamination(d, b.limit(0)).where("contamination.n_hit > 0").count() == 0
    assert find_contamination(d.limit(0), b).count() == 0


def test_job_equals_brute_force_on_a_table(spark):
    docs = read_table(spark, sf_dir("0.001"), "documents").orderBy("doc_id").collect()
    items = [tuple(r) for r in read_table(spark, sf_dir("0.001"), "benchmark").select("item_id", "text").collect()]
    rows = benchmark_contamination(spark, sf_dir("0.001")).orderBy("doc_id").collect()
    expected = brute([d.text for d in docs], items, 10)
    assert [(r.n_words, r.n_hit, r.n_items) for r in rows] == [(a, b, len(c)) for a, b, c in expected]
    assert any(r.contaminated for r in rows)


def test_automaton_needs_a_known_share_of_memory():
    # Made-up items of 50 words each, some words far more common than others.
    rng = random.Random(2)
    items = [(str(i), " ".join(f"word{int(rng.paretovariate(0.6)) % 50_000}" for _ in range(50))) for i in range(2000)]
    passages = Passages(items, 10)
    assert passages.automaton.get_stats()["total_size"] < 110 * sum(len(t) for _, t in items)
    assert passages.matches(words_as_bytes := [w.encode() for w in items[7][1].split()]) == ([(0, 49)], ["7"])
    assert passages.matches(words_as_bytes[:9]) == ([], [])
