"""Language predictions on texts that were not learned from."""

import unicodedata

from rivulet.llm.language import fit_language_model, predict_language
from rivulet.llm.queries import document_languages
from rivulet.sources.tables import read_table
from support import odd_dir, sf_dir


def test_held_out_accuracy(spark):
    found = document_languages(spark, sf_dir("0.01")).join(read_table(spark, sf_dir("0.01"), "documents"), "doc_id")
    held = found.where("held_out").collect()
    assert len(held) > 200
    assert sum(r.lang_pred == r.lang for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 for r in held)


def test_texts_without_letters_are_undetermined(spark):
    base = odd_dir()
    texts = {r.doc_id: r.text for r in read_table(spark, base, "documents").collect()}
    for r in document_languages(spark, base).collect():
        assert (r.lang_pred == "und") == (not any(unicodedata.category(c)[0] == "L" for c in texts[r.doc_id] or ""))


def test_unseen_words_fall_back_to_their_ngrams(spark, odd_texts):
    # Sentences made up for the test.
    learned = spark.createDataFrame([("the thing is nothing", "en"), ("das ding ist nichts", "de"), (None, "en"), ("x", None)],
                                    "text string, lang string")
    model = fit_language_model(learned)
    assert model.predict("thingness of something")[0] == "en"
    assert model.predict("dinglich nicht")[0] == "de"
    assert {model.predict(text)[0] for text in ("\u00bd \u00b2", "\u2167", "12 _", "")} == {"und"}  # number signs are no letters
    odd = spark.createDataFrame([(t, "old") for t in odd_texts], "text string, lang_pred string")
    assert predict_language(odd, model).count() == len(odd_texts)
    nothing = fit_language_model(learned.limit(0))
    assert {tuple(r) for r in predict_language(odd, nothing).select("lang_pred", "lang_score").collect()} == {("und", 0.0)}
    assert predict_language(odd.limit(0), model).count() == 0


def test_copies_do_not_crowd_out_a_language(spark):
    # Twelve made-up languages, each with 1500 copies of one text and one other text.
    texts = [(f"{a}{a} {a}o {a}i", f"l{a}") for a in "bcdfghjklmnp"]
    few = spark.createDataFrame([*texts, *((t + " end", lang) for t, lang in texts)], "text string, lang string")
    many = few.union(spark.createDataFrame(texts * 1500, "text string, lang string"))
    model, same = fit_language_model(many), fit_language_model(few)
    assert model.languages == sorted(lang for _, lang in texts)
    assert all(model.predict(t) == same.predict(t) and model.predict(t)[0] == lang for t, lang in texts)
