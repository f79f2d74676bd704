"""How text filters interact: what each removes, at each place of every order they can run in.

A filter judges a text by itself, so the order doesn't change which filters a
text fails, only which of them gets to remove it. Documents are therefore
counted by the set of filters they fail, and each such cell is then played
through all orders, in SQL's higher-order functions.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPY = "E"  #: fails texts that a document with a smaller id has too


def failed_by_text(text: Column) -> Column:
    """Letters of the filters that a text fails by itself.

    A: fewer than 200 words. B: under half of the words differ. C: more than
    3 % of the characters are capital letters A to Z. D: has one of ``#$%&*|``.
    """
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    sizes = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("different")))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return F.concat(
        F.element_at(F.transform(sizes, lambda s: F.concat(
            F.when(s["n"] < 200, "A").otherwise(""),
            F.when(100 * s["different"] < 50 * s["n"], "B").otherwise(""))), 1),
        F.when(100 * capitals.cast("long") > 3 * F.length(text), "C").otherwise(""),
        F.when(text.rlike(r"[#$%&*|]"), "D").otherwise(""))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (language) and ``failed`` (letters): how many, and how many labelled good or toxic.

    Of equal texts, the one with the smallest id passes ``COPY``. Copies are
    counted before they meet, so a text that fills a third of the table is a
    few rows by then.
    """
    text = F.coalesce(docs.text, F.lit(""))
    judged = docs.select(docs.doc_id, F.coalesce(docs.lang, F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("text_hash"),
                         failed_by_text(text).alias("failed"))
    marks = labels.groupBy(labels.doc_id.alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    known = judged.join(marks, F.col("doc_id") == F.col("labelled"), "left").na.fill(0, ["good", "toxic"])
    kind = ["part", "failed", "good", "toxic"]
    copies = known.groupBy("text_hash", *kind).agg(F.count("*").alias("n"), F.min(F.struct("doc_id")).alias("first"))
    is_first = F.row_number().over(Window.partitionBy("text_hash").orderBy("first", *kind)) == 1
    one = F.when(is_first, 1).otherwise(0)
    cells = copies.select(*kind, F.array(
        F.struct("failed", one.cast("long").alias("n")),
        F.struct(F.concat("failed", F.lit(COPY)).alias("failed"), (F.col("n") - one).alias("n"))).alias("cells"))
    return cells.select("part", "good", "toxic", F.inline("cells")).where("n > 0").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


#: An order folds to the step at which it removes the cell's documents (0: never), which gives a row for each step.
PLAYED = """flatten(transform(orders, o -> aggregate(
  sequence(1, length(o)), 0,
  (gone, step) -> if(gone = 0 and contains(failed, substr(o, step, 1)), step, gone),
  gone -> transform(sequence(1, length(o)), step -> named_struct(
    'filter_order', o,
    'step', step,
    'kept', if(gone = 0 or gone > step, n, 0),
    'removed', if(gone = step, n, 0),
    'redundant', if(gone > 0 and gone < step and contains(failed, substr(o, step, 1)), n, 0),
    'unique_fails', if(failed = substr(o, step, 1), n, 0),
    'good_lost', if(gone = step, good, 0),
    'toxic_lost', if(gone = step, toxic, 0))))))"""
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A row for every language, order of the five filters, and step; the step's filter is that letter of the order.

    ``kept`` documents are left after the step, ``removed`` ones go at it, and
    ``redundant`` ones fail its filter but went before. ``unique_fails`` fail no
    other filter. ``good_lost`` and ``toxic_lost`` are removed ones labelled as
    good or toxic. ``shapley`` adds up what the filter removes in all orders.

    A null language counts as an empty one, a null text as an empty text, and
    of rows that share the smallest id and a text, one passes as the first.
    Several labels of one id count as one. Without documents there are no rows.
    """
    orders = F.lit(["".join(order) for order in permutations("ABCDE")])
    played = failure_cells(docs, labels).withColumn("orders", orders).select("part", F.inline(F.expr(PLAYED)))
    summed = played.groupBy("part", "filter_order", "step").agg(*[F.sum(c).alias(c) for c in COUNTS])
    same_filter = Window.partitionBy("part", F.expr("substr(filter_order, step, 1)"))
    return summed.withColumn("shapley", F.sum("removed").over(same_filter))
