"""Groups of near-duplicates against a comparison of all pairs."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm.near_duplicates import (BLOCK, Outlines, group_near_duplicates, meetings, outline_of, shingle_sets,
                                         signatures)
from rivulet.llm.queries import near_duplicate_groups
from rivulet.session import work_path
from rivulet.sources.tables import read_table
from support import odd_dir, sf_dir


def shingles(text):
    words = [w for w in re.split("[\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = {doc: shingles(text) for doc, text in rows}
    root = {doc: doc for doc in sets}
    owners = {}
    for doc, own in sets.items():
        for s in own:
            owners.setdefault(s, []).append(doc)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for doc, own in sets.items():
        for other in {o for s in own for o in owners[s] if o < doc}:
            common = len(own & sets[other])
            if 100 * common >= 75 * (len(own) + len(sets[other]) - common):
                a, b = sorted((find(doc), find(other)))
                root[b] = a
    return {doc: (len(own), find(doc)) for doc, own in sets.items()}


@pytest.mark.parametrize("base", [odd_dir(), sf_dir("0.01")])
def test_job_equals_all_pairs(spark, base):
    rows = [(r.doc_id, r.text) for r in read_table(spark, base, "documents").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(spark, base).collect()}
    assert found == brute(rows)


def test_similar_sets_share_a_signature():
    rng = random.Random(4)
    for n in [*range(1, 40), *range(40, 900, 37)]:
        words = [str(rng.random()) for _ in range(n + 4)]
        own, = shingle_sets([" ".join(words)])
        for kept in {max(1, -(-3 * len(own) // 4)), max(1, -(-6 * len(own) // 7)), len(own)}:
            other = set(rng.sample(own.tolist(), kept))
            while 4 * kept >= 3 * (len(own) + len(other) + 1 - kept):
                other.add(rng.getrandbits(64))
            assert set(signatures(own).tolist()) & set(signatures(np.array(sorted(other), np.uint64)).tolist())


def test_edited_copies_and_odd_texts(spark, odd_texts):
    # Copies of one made-up text, each with a few other words, among unrelated and odd ones.
    rng = random.Random(8)
    base = [str(rng.randrange(10**6)) for _ in range(200)]
    copies = [" ".join(str(rng.random()) if rng.random() < 0.012 else w for w in base) for _ in range(150)]
    texts = [*odd_texts, *copies, *(" ".join(rng.sample(base, 100)) for _ in range(50)), "a b c", "A  b\tc", "a b c d e f g"]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, digest int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(
        df, work_path(spark, "near", unique=True)).collect()}
    assert found == brute(enumerate(texts))
    assert group_near_duplicates(df.limit(0), work_path(spark, "near", unique=True)).count() == 0


def test_copies_that_resemble_only_their_original(spark):
    # Made-up originals that share a passage, each with copies that have five other words.
    rng = random.Random(3)
    passage = [str(rng.random()) for _ in range(60)]
    texts = []
    for copies in (2500, 300, 40):
        base = passage + [str(rng.random()) for _ in range(144)]
        texts.append(" ".join(base))
        for _ in range(copies):
            words = list(base)
            for i in rng.sample(range(len(base)), 5):
                words[i] = str(rng.random())
            texts.append(" ".join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.component_id for r in group_near_duplicates(df, work_path(spark, "near", unique=True)).collect()}
    assert found == {i: 0 if i <= 2500 else 2501 if i <= 2801 else 2802 for i in range(len(texts))}


def test_outlines_keep_all_similar_sets():
    rng = np.random.default_rng(6)
    for size in (1, 6, 200, 255, 256, 700, 5000, 70_000):
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        near = [base[:math.ceil(0.75 * size)], base, np.concatenate([base, rng.integers(0, 1 << 63, size // 3, dtype=np.uint64)])]
        far = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        sets = sorted([*near, far], key=len)
        outlines = Outlines(np.array([len(s) for s in sets]), [outline_of(s) for s in sets])
        found = {(i, j) for i in range(4) for j in outlines.partners(i).tolist()}
        for i, j in combinations(range(4), 2):
            common = len(np.intersect1d(sets[i], sets[j]))
            if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                assert (i, j) in found
            elif size in (200, 700, 5000) and common == 0:
                assert (i, j) not in found


def test_all_nodes_of_a_large_home_meet(spark):
    # Numbers made up for the test: one home with several blocks of nodes, and a small one.
    members = spark.range(2 * BLOCK + 9).selectExpr("id AS node", "0L AS home", "10L AS n_shingles", "X'00' AS outline")
    members = members.unionByName(members.where("node < 3").withColumn("home", F.lit(1)))
    groups = {}
    for r in meetings(members, work_path(spark, "near", unique=True)).collect():
        groups.setdefault((r.home, r.x, r.y), []).append(r.node)
    met = {h: {p for key, g in groups.items() if key[0] == h for p in combinations(sorted(g), 2)} for h in (0, 1)}
    assert len(met[0]) == math.comb(2 * BLOCK + 9, 2) and met[1] == {(0, 1), (0, 2), (1, 2)}
    assert max(map(len, groups.values())) < 2 * BLOCK
