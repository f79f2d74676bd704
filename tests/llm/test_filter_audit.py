"""The audit equals filters that run one after the other, in every order."""

import re
from collections import Counter
from itertools import permutations

import pytest

from rivulet.llm import filter_audit
from rivulet.sources.tables import read_table
from support import odd_dir, sf_dir


def run_filters(docs, labels):
    """Rows of (part, order, step, counts) from one pass of the documents through each order."""
    good = {d for d, quality, _ in labels if quality == 1}
    toxic = {d for d, _, bad in labels if bad == 1}
    first, failed = {}, {}
    for doc, text, _ in docs:
        first[text or ""] = min(doc, first.get(text or "", doc))
    for doc, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed[doc] = {letter for letter, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": doc > first[text]}.items() if fails}
    rows = {}
    for part in {lang or "" for _, _, lang in docs}:
        own = [doc for doc, _, lang in docs if (lang or "") == part]
        total = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                fails = [d for d in own if letter in failed[d]]
                gone = [d for d in left if letter in failed[d]]
                left = [d for d in left if letter not in failed[d]]
                total[letter] += len(gone)
                rows[part, order, step] = [len(left), len(gone), len(fails) - len(gone), sum(len(failed[d]) == 1 for d in fails),
                                           len(good.intersection(gone)), len(toxic.intersection(gone))]
        for (p, order, step), counts in rows.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return rows


def as_found(rows):
    return {(r.part, r.filter_order, r.step): list(r)[3:] for r in rows}


@pytest.mark.parametrize("base", [odd_dir(), sf_dir("0.01")])
def test_tables(spark, base):
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    found = as_found(filter_audit.audit_filters(docs, labels).collect())
    assert found == run_filters([tuple(r) for r in docs.select("doc_id", "text", "lang").collect()],
                                [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])


def test_odd_texts_copies_and_clashing_columns(spark, odd_texts):
    docs = [(i, t, [None, "", "en", "de"][i % 4], "x") for i, t in enumerate([*odd_texts, *odd_texts, "A# " * 300, " ".join(map(str, range(250)))])]
    labels = [(i, i % 2, i % 3 == 0 and 1 or None) for i in range(0, 28, 2)] + [(2, None, None), (None, 1, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, failed string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert as_found(filter_audit.audit_filters(table, marks).collect()) == run_filters([d[:3] for d in docs], labels)
    assert filter_audit.audit_filters(table.limit(0), marks).count() == 0


def test_one_of_equal_rows_passes_as_the_first(spark):
    docs = spark.createDataFrame([(1, "same", "en"), (1, "same", "en"), (None, "other", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    [row] = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert (row.kept, row.removed) == (2, 1)
