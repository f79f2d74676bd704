"""Ids equal those of the tiktoken library, and decode to the texts."""

import os
import random

import numpy as np
import pytest
import tiktoken

from rivulet.llm import byte_pairs, queries
from rivulet.sources.tables import read_table
from support import odd_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={})


@pytest.mark.parametrize("n", [0, 1, 2, 3000])
def test_perfect_hash_gives_each_key_its_own_place(n):
    keys = [str(i).encode() for i in range(n)]
    places = byte_pairs.PerfectHash(keys)
    assert sorted(map(places.find, keys)) == list(range(n))
    assert all(places.find(f"x{i}".encode()) == -1 for i in range(n))


def test_ids_equal_the_library(library, odd_texts):
    rng = random.Random(5)
    parts = ["a", "It's", "wordish", "12", "?!", " ", " ", "  ", "\n", "\t", "é", " ", "世界", "😀", "<|endoftext|>", "\0", "\x1c"]
    texts = [*odd_texts, "ab" * 20_000, "\n" * 5000, "世" * 9000, *("".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(20_000))]
    encoder = byte_pairs.Encoder(byte_pairs.Vocabulary(byte_pairs.read_ranks(RANKS)), max_remembered=1000)
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text or "")


def test_texts_come_back_and_other_columns_stay(spark, library, odd_texts):
    rows = [(i % 5, text, "kept", b"old") for i, text in enumerate(odd_texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bytes_col string, ids binary")
    back = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, RANKS), RANKS)
    assert back.columns == ["doc_id", "bytes_col", "ids", "bytes"]
    found = sorted((r.doc_id, bytes(r.ids), bytes(r.bytes).decode()) for r in back.collect())
    assert found == sorted((i, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), t or "") for i, t, *_ in rows)
    assert byte_pairs.encode_texts(docs.limit(0), RANKS).count() == 0


def test_digests_of_a_table(spark, library):
    from hashlib import sha256
    texts = {r.doc_id: r.text or "" for r in read_table(spark, odd_dir(), "documents").collect()}
    rows = queries.byte_pair_ids(spark, odd_dir()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = np.array(library.encode_ordinary(texts[r.doc_id]), "<u4")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha256(ids.tobytes()).hexdigest(), sha256(texts[r.doc_id].encode()).hexdigest())
