"""Ready-made jobs over the raw tables under a folder: each runs one operator and returns digests of its results."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rivulet.llm import (byte_pairs, chat, decontaminate, fill_middle, filter_audit, language, near_duplicates, ngram_model,
                         packing, secret_scan, token_store, tokens, url_filter)
from rivulet.session import work_path
from rivulet.sources.tables import read_table

URL_RULES = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "example.net", "/en/"),
             url_filter.Rule("block", "example.com", "/de/"), url_filter.Rule("allow", "org", "/fr/")]


def default_tokenizer() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def crc32(ids: str, dtype: str) -> Column:
    """Unsigned check sum of a binary column of ids, as little-endian 32-bit integers."""
    if dtype == "<u4":
        return F.crc32(ids)

    @F.pandas_udf("long")
    def sums(column: pd.Series) -> pd.Series:
        return column.map(lambda x: zlib.crc32(np.frombuffer(x, dtype).astype("<u4"))).astype("int64")

    return sums(ids)


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that repeat ten words of a benchmark item, or a whole shorter item."""
    found = decontaminate.find_contamination(
        read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "benchmark"))
    hits = F.col("contamination")
    return found.select(
        "doc_id", hits.n_words.alias("n_words"), hits.n_hit.alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"), (hits.n_hit > 0).alias("contaminated"),
        hits.spans.alias("spans"))


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents' token ids as Huffman-coded files and check-sum them as read back."""
    path, folder = default_tokenizer(), work_path(spark, "token_files", unique=True)
    tokens.encode_documents(read_table(spark, base, "documents"), path).write.option(
        "compression", "zstd").parquet(f"{folder}/ids")
    token_store.write_store(spark.read.parquet(f"{folder}/ids"), f"{folder}/store", tokens.id_type(path))
    return token_store.read_store(spark, f"{folder}/store").select(
        "doc_id", "start", "n_tokens", crc32("ids", "<u4").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into sequences of 1024 token ids."""
    path = default_tokenizer()
    dtype = tokens.id_type(path)
    packed = packing.pack_documents(tokens.encode_documents(read_table(spark, base, "documents"), path), dtype,
                                    work_path(spark, "packing"))

    return packed.select("doc_id", "start", F.col("length").cast("long"), crc32("ids", dtype).alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from the output, and digest turns and learned texts."""
    formatted = chat.format_conversations(turns)
    columns = formatted.columns

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in columns)))
        done = []
        for conversation, pieces in groupby(rows, key=lambda r: r[0]):
            n = chars = size = 0
            turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
            for _, _, text, learn in pieces:
                size += len(text)
                for turn in chat.read_turns(text, [(s["start"], s["stop"]) for s in learn]):
                    n += 1
                    turns_hash.update(f"{turn.role}\n{turn.text}\n".encode("utf-8", "surrogatepass"))
                    for learned in turn.learned:
                        chars += len(learned)
                        loss_hash.update(learned.encode("utf-8", "surrogatepass"))
            done.append((conversation, n, turns_hash.hexdigest(), chars, loss_hash.hexdigest(), size))
            if len(done) == 1000:
                yield batch_of(done)
                done = []
        if done:
            yield batch_of(done)

    kind = StructType.fromDDL(
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    arrow = to_arrow_schema(kind)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return formatted.mapInArrow(digest, kind)


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Block or allow every page's URL by rule, or by how it looks."""
    return url_filter.judge_urls(read_table(spark, base, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predict every document's language, having learned from two thirds of the labelled ones."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.fit_language_model(docs.where(~held_out))
    return language.predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def secret_findings(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts by kind, spans, and a digest of those with a known form."""
    found = secret_scan.find_secrets(read_table(spark, base, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", "secrets").select(
        "doc_id", *map(count, secret_scan.KINDS),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_duplicates.group_near_duplicates(
        read_table(spark, base, "documents"), work_path(spark, "near_duplicates", unique=True)).drop("text_hash")


def text_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return ngram_model.score_texts(docs, docs.where(~held_out), work_path(spark, "text_scores", unique=True)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def middles_to_fill(spark: SparkSession, base: str) -> DataFrame:
    """Rearrange half of all documents for filling in their middle, and restore them from the output."""
    moved = fill_middle.fill_in_middle(read_table(spark, base, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restore("output", "form"), 256).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five text filters remove from each language, in every order they can run in."""
    return filter_audit.audit_filters(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def byte_pair_ids(spark: SparkSession, base: str) -> DataFrame:
    """Encode all documents by the ranks of a vocabulary, and decode the ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_texts(read_table(spark, base, "documents").select("doc_id", "text"), path)
    return byte_pairs.decode_ids(encoded, path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
