"""Anchors of moved passages, and fingerprint likeness against exact shares of k-mers."""

import random

from rivulet.llm.fingerprints import LENGTH, fingerprint, fingerprint_of, likeness, likeness_of, shift_of, syncmers


def text(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))


def test_anchors_do_not_depend_on_context():
    passage = text(200, 1)
    alone, (moved, places) = syncmers(passage.encode()), syncmers((text(50, 2) + passage + text(50, 3)).encode())
    start = len(text(50, 2))
    inside = {(h, p - start) for h, p in zip(moved.tolist(), places.tolist()) if 0 <= p - start <= len(passage) - LENGTH}
    assert inside == set(zip(alone[0].tolist(), alone[1].tolist()))


def test_likeness_follows_the_exact_share():
    for kept in (0, 100, 250, 400, 500):
        a = text(500, kept)
        b = a[:len(a) * kept // 500] + text(500 - kept, 77)
        grams = [{x[i:i + LENGTH] for i in range(len(x) - LENGTH + 1)} for x in (a, b)]
        exact = len(grams[0] & grams[1]) / len(grams[0] | grams[1])
        assert abs(likeness_of(fingerprint_of(a), fingerprint_of(b)) - exact) < 0.2
    assert shift_of(fingerprint_of(a), fingerprint_of("12345 " + a)) == 6


def test_columns_on_odd_texts(spark, odd_texts):
    rows = spark.createDataFrame([(t,) for t in odd_texts], "text string").select("text", fingerprint("text").alias("f"))
    found = rows.select("text", "f", likeness("f", "f").alias("same"), likeness("f", fingerprint("text")).alias("again")).collect()
    assert all(r.same == r.again == 1.0 and (r.f == "") == (not r.text) for r in found)
    assert likeness_of("", fingerprint_of("word")) == 0.0


def test_likeness_column_needs_no_python_worker(spark):
    marks = [None, "", fingerprint_of("word"), *(fingerprint_of(text(n, 5) + text(900 - n, n)) for n in (0, 200, 450, 900))]
    rows = spark.createDataFrame([(a, b) for a in marks for b in marks], "a string, b string")
    found = rows.select("a", "b", likeness("a", "b").alias("same"))
    assert [r.same for r in found.collect()] == [likeness_of(r.a or "", r.b or "") for r in found.collect()]
    assert "EvalPython" not in found._jdf.queryExecution().toString()
