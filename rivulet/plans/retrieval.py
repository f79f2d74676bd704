"""Retrieval over embedded documents: loading files, embedding, exact
cosine top-k search and context assembly.

Vectors are ``array<float>`` columns; similarity is computed in the JVM with
higher-order functions (``rivulet.functions.scalar.cosine_similarity``).
Embedding runs a caller-supplied model in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from rivulet.functions.scalar import cosine_similarity
from rivulet.operators.ranking import top_k

EMBEDDING_DIM = 64
PLAIN = (".txt", ".md", ".html", ".json")  # endings of text files that aren't compressed
_TOKEN = re.compile(r"\w+", re.UNICODE)


def hashed_token_embedder(dim: int = EMBEDDING_DIM) -> Callable[[pd.Series], pd.Series]:
    """Offline embedder: L2-normalised counts of hashed lower-case word tokens.

    Returns None for missing or token-less text (an embedding failure).
    """
    import xxhash

    def embed(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            tokens = _TOKEN.findall(text.lower()) if isinstance(text, str) else []
            if not tokens:
                out.append(None)
                continue
            idx = np.fromiter((xxhash.xxh64_intdigest(t) % dim for t in tokens), dtype=np.int64, count=len(tokens))
            v = np.bincount(idx, minlength=dim).astype(np.float32)
            out.append(v / np.linalg.norm(v))
        return pd.Series(out, dtype=object)

    return embed


def embed(df: DataFrame, text_col: str, embedder: Callable[[pd.Series], pd.Series] | None = None,
          out_col: str = "embedding", attempts: int = 3) -> DataFrame:
    """Add ``out_col``: the embedding of ``text_col``, NULL where the model fails.

    The model sees Arrow batches of texts. A batch that raises is retried up to
    ``attempts`` times, then text by text, so only a failing text gets NULL. The UDF is non-deterministic,
    so the optimiser never evaluates it twice per row.
    """
    model = embedder or hashed_token_embedder()

    def tried(texts: pd.Series) -> pd.Series | None:
        for _ in range(attempts):
            try:
                return model(texts)
            except Exception:
                continue
        return None

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            result = tried(texts)
            if result is None:
                single = [tried(texts.iloc[i:i + 1]) for i in range(len(texts))]
                result = pd.Series([None if s is None else s.iloc[0] for s in single], dtype=object)
            yield result

    udf = F.pandas_udf(run, ArrayType(FloatType())).asNondeterministic()
    return df.withColumn(out_col, udf(F.col(text_col)))


def document_embeddings(documents: DataFrame, embedder=None) -> DataFrame:
    """Embed each document's text and drop failures."""
    e = embed(documents.select("doc_id", "text"), "text", embedder)
    return e.where(F.col("embedding").isNotNull()).select("doc_id", "embedding")


def failed_embeddings(documents: DataFrame, embedded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Documents that have no stored embedding (an anti-join, not a NULL check)."""
    return documents.join(embedded.select(key), key, "left_anti")


def question_vectors(vectors: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` lowest-id vectors, used as questions."""
    return top_k(vectors.select("vec_id", "embedding"), [F.asc("vec_id")], n)


def cosine_similarity_pairs(vectors: DataFrame, questions: DataFrame) -> DataFrame:
    """Similarity of every vector with every question.

    The question set is small and bounded (``question_vectors``); it travels
    as one array-valued scalar subquery, and each vector row scores itself
    against every question in place, so no join is planned.
    """
    qs = questions.agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), F.col("embedding").alias("e")))
                       ).scalar()
    with_q = vectors.select("vec_id", "embedding", qs.alias("__qs"))
    scored = with_q.select("vec_id", F.explode(F.transform("__qs", lambda q: F.struct(
        q["id"].alias("question_id"), cosine_similarity(q["e"], F.col("embedding")).alias("similarity"))))
        .alias("__p"))
    return scored.select("__p.question_id", "vec_id", "__p.similarity")


def vector_top_k(vectors: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """For each question the ``k`` most similar other vectors, exactly.

    Ranks are by similarity, ties by ``vec_id``; NULL scores are never
    returned. The per-question rank limit is applied inside each task before
    the shuffle, so only ``k`` rows per question and task move.
    """
    pairs = cosine_similarity_pairs(vectors, questions)
    pairs = pairs.where((F.col("vec_id") != F.col("question_id")) & F.col("similarity").isNotNull())
    ranked = top_k(pairs, [F.desc("similarity"), F.asc("vec_id")], k, by=["question_id"], rank_col="rank")
    return ranked.select("question_id", "vec_id", F.col("rank").cast("int"), "similarity")


def build_context(hits: DataFrame, documents: DataFrame, separator: str = "\n\n") -> DataFrame:
    """Join each question's retrieved documents into one context text, best first.

    ``hits``: ``question_id, vec_id, rank, similarity``; ``documents``:
    ``doc_id, source, text``. At most k hits per question, so collecting them
    per question is bounded.
    """
    j = hits.join(documents.select(F.col("doc_id").alias("vec_id"), "source", "text"), "vec_id")
    item = F.struct("rank", "vec_id", "source", "text", "similarity")
    g = j.groupBy("question_id").agg(F.array_sort(F.collect_list(item)).alias("__items"))
    piece = lambda x: F.format_string("[%d] %s (score %.4f)\n%s", x["rank"], F.coalesce(x["source"], F.lit("")),
                                      x["similarity"], F.coalesce(x["text"], F.lit("")))
    return g.select("question_id", F.size("__items").alias("n_documents"),
                    F.transform("__items", lambda x: x["vec_id"]).alias("doc_ids"),
                    F.array_join(F.transform("__items", piece), separator).alias("context"))


def load_documents(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """A tree of text files as ``(file_name, content)`` rows, one per file.

    One distributed read; each file's whole text is one row. Spark's text reader
    unpacks compressed files, but takes about four times as long for a small one.
    Files that ``glob`` shows to be plain are therefore read as bytes.
    """
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    if glob.endswith(PLAIN):
        raw = files.format("binaryFile").load(path).withColumnRenamed("content", "value")
    else:
        raw = files.text(path, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").cast("string").alias("content")).coalesce(
        tasks_for(raw))


def tasks_for(files: DataFrame, task_bytes: int = 32 << 20, most: int = 256) -> int:
    """In how many tasks to read files, as Spark plans one for every few files, however small they are.

    A task gets about ``task_bytes``, and the files of at most ``most`` planned
    tasks, so that its list of files stays short.
    """
    size, planned = files._jdf.queryExecution().optimizedPlan().stats().sizeInBytes(), files.rdd.getNumPartitions()
    return max(1, 3 * files.sparkSession.sparkContext.defaultParallelism, int(size) // task_bytes, planned // most)
