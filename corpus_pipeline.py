"""Prepare a corpus for training: languages, near-duplicates, benchmark passages, secrets, packing.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import decontaminate, language, near_duplicates, packing, queries, secret_scan, tokens
from rivulet.session import work_path
from rivulet.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a determinable language, such as null texts and texts without letters.

    Documents without a ``lang`` get the predicted one; labels that are there stay. Without any labelled text there is nothing to judge by, and all texts with letters stay.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language.predict_language(docs, model)
    known = judged.where(F.col("lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates.

    Different texts under one id, or without one, are judged each by itself.
    """
    groups = near_duplicates.group_near_duplicates(docs, work_path(spark, "near_duplicates", unique=True))
    copies = groups.where("component_id <> doc_id").select("doc_id", "text_hash").distinct()
    same = (docs.doc_id == copies.doc_id) & (F.xxhash64(docs.text) == copies.text_hash)
    return docs.join(copies, same, "left_anti").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item.

    That is ten or more words in a row, or half of the document's words. A
    short item, such as "yes", doesn't take all documents that mention it along.
    """
    found = decontaminate.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    passage = F.exists("contamination.hit_words", lambda r: r["stop"] - r["start"] + 1 >= 10)
    most = (F.col("contamination.n_hit") > 0) & (2 * F.col("contamination.n_hit") >= F.col("contamination.n_words"))
    return found.where(~(passage | most)).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts; the documents stay."""
    found = secret_scan.find_secrets(docs).withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets")))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024."""
    path = queries.default_tokenizer()
    return packing.pack_documents(tokens.encode_documents(docs, path), tokens.id_type(path), work_path(spark, "packing"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop benchmark passages", drop_contaminated),
    ("redact secrets", redact_secrets),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder before the next reads it."""
    folder = work_path(spark, "corpus", unique=True)
    docs = read_table(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(n))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
