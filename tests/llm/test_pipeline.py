"""The corpus pipeline keeps clean documents and acts on what each stage finds."""

import corpus_pipeline
from rivulet.llm.queries import near_duplicate_groups
from rivulet.sources.tables import read_table
from support import odd_dir


def test_stages(spark):
    base = odd_dir()
    docs = read_table(spark, base, "documents")
    kept = [docs]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, kept[-1], base)
        assert out.schema.names == docs.schema.names, name
        folder = corpus_pipeline.work_path(spark, "stage", unique=True)
        out.write.parquet(folder)
        kept.append(spark.read.parquet(folder))
    ids = [{r.doc_id: r.text for r in k.collect()} for k in kept]
    assert ids[0].keys() - ids[1].keys() == {d for d, t in ids[0].items() if not any(c.isalpha() for c in t or "")}
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(spark, base).collect()}
    assert ids[2].keys() == {d for d in ids[1] if groups[d] == d}
    assert 0 < len(ids[2]) - len(ids[3]) < 0.2 * len(ids[2])
    assert ids[4].keys() == ids[3].keys() and any("[SECRET]" in t for t in ids[4].values())
    packed = corpus_pipeline.pack_sequences(spark, kept[-1], base).collect()
    assert {r.doc_id for r in packed} == ids[4].keys()


def test_texts_that_share_an_id(spark):
    prose = [" ".join(f"{w}{i}" for i in range(40)) for w in "abc"]  # made up
    rows = [(1, prose[0]), (2, prose[0] + " end"), (2, prose[1]), (2, prose[1]), (None, prose[2]), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted({rows[i] for i in (0, 2, 4, 5)}, key=str)


def test_texts_without_any_language_label_stay(spark):
    rows = [(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "слова", None)]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, "").collect()} == {1, 4}


def test_missing_language_labels_are_filled(spark):
    # Made-up texts of two languages; the last two have no label.
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "the dog", None), (4, "die Katze", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.identify_languages(spark, docs, "").collect()}
    assert kept == {1: "en", 2: "de", 3: "en", 4: "de"}


def test_short_benchmark_items_keep_ordinary_documents(spark):
    # Items and documents are made up.
    folder = corpus_pipeline.work_path(spark, "benchmark", unique=True)
    passage = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, "yes"), (2, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "they said yes to all of it"), (2, "yes"), (3, "so many other words " * 9 + passage),
                                  (4, None), (5, "clean")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, folder).collect()} == {1, 4, 5}
