"""Cuts and forms equal a plain version, and every text comes back from its output."""

import re
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest

from rivulet.llm import fill_middle, queries
from rivulet.sources.tables import read_table
from support import odd_dir, sf_dir

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    """Number of units, form, lengths of prefix and middle, and output."""
    digest = sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = UNIT.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("n", [0, 1, 16, 17, 256, 257, 5000])
def test_skip_list_reaches_every_rank(n):
    widths = np.random.default_rng(n).integers(1, 9, n)
    units = fill_middle.SkipList(widths)
    assert [units.place(rank) for rank in range(n + 1)] == [0, *accumulate(widths.tolist())]


def test_rearranged_texts(spark, odd_texts):
    texts = [*odd_texts, "a < b <P", "<P> is a mark", "<", "<S", "S>M>", "one two", "one\vtwo\x1cthree four"] * 12
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, output string, n int")
    moved = fill_middle.fill_in_middle(docs)
    rows = moved.withColumn("restored", fill_middle.restore("output", "form")).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert tuple(r)[1:-1] == plainly(r.doc_id, text)
        assert r.restored == text
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_rows_without_an_id_or_with_the_same(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (7, "a b"), (7, "a b")], "doc_id long, text string")
    rows = fill_middle.fill_in_middle(docs).collect()
    assert len(rows) == 4 and len(set(map(tuple, rows))) == 2


@pytest.mark.parametrize("base", [odd_dir(), sf_dir("0.001")])
def test_digests_of_a_table(spark, base):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, base, "documents").collect()}
    rows = queries.middles_to_fill(spark, base).collect()
    assert len(rows) == len(texts)
    for r in rows:
        *values, output = plainly(r.doc_id, texts[r.doc_id])
        assert tuple(r)[1:] == (*values, sha256(output.encode()).hexdigest(), sha256(texts[r.doc_id].encode()).hexdigest())
