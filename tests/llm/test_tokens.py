"""Token ids equal the library's; the store and the packed sequences give every id back."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm import packing, queries, token_store, tokens
from rivulet.session import work_path
from rivulet.sources.tables import read_table
from support import odd_dir


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.default_tokenizer())


def test_ids_equal_the_library_for_any_white_space(library, odd_texts):
    rng = random.Random(3)
    parts = ["a", "It's", "word", "12", "?!", " ", " ", " ", "  ", "\n", "\n", "\t", "é", "\u00a0", "\u3000", "<|endoftext|>", "\0", "\x1c"]
    texts = [*odd_texts, *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000))]
    with open(queries.default_tokenizer()) as f:
        coder = tokens.Encoder(f.read(), max_remembered=5_000)
    expected = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [np.frombuffer(x, coder.dtype).tolist() for x in coder.encode(texts)] == expected


def test_long_pieces_are_not_remembered(library):
    # Made-up texts without spaces, some with punctuation at their end.
    rng = random.Random(7)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(300)) + rng.choice(["", "!", "." * 50]) for _ in range(600)]
    with open(queries.default_tokenizer()) as f:
        coder = tokens.Encoder(f.read())
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, coder.dtype).tolist() for x in coder.encode(texts)] == expected
    assert max(map(len, coder.known), default=0) <= tokens.LONG


def test_words_with_equal_hashes_keep_their_own_ids(library, monkeypatch):
    monkeypatch.setattr(tokens, "hash_spans", lambda data, starts, stops: (stops - starts).astype(np.uint64))
    texts = ["one two six", "ten\n\n\nsix, two!", "two"] * 3
    with open(queries.default_tokenizer()) as f:
        coder = tokens.Encoder(f.read())
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):
        assert [np.frombuffer(x, coder.dtype).tolist() for x in coder.encode(texts)] == expected


def test_a_word_is_encoded_once(monkeypatch):
    with open(queries.default_tokenizer()) as f:
        coder = tokens.Encoder(f.read())
    sent = []
    monkeypatch.setattr(coder, "_encode", lambda texts, own=coder._encode: sent.extend(texts) or own(texts))
    texts = [f"first word{i % 50}, (last).\n\nThen more" for i in range(1000)]
    first = coder.encode(texts)
    assert sum(map(len, sent)) < 1000
    sent.clear()
    assert coder.encode(texts) == first and not any(sent)


def test_huffman_codes_are_optimal_and_limited():
    counts = np.array([0, 5, 1, 1, 2, 9, 30])
    lengths = token_store.code_lengths(counts)
    assert lengths.tolist() == [0, 3, 5, 5, 4, 2, 1]
    short = token_store.code_lengths(2 ** np.arange(12), 5)
    assert short.max() == 5 and (2.0 ** -short.astype(int)).sum() <= 1
    assert token_store.code_lengths(np.array([0, 7])).tolist() == [0, 1]
    assert token_store.code_lengths(np.zeros(0, int)).tolist() == []


def test_blocks_decode_to_what_was_encoded():
    rng = np.random.default_rng(1)
    blocks = [(rng.zipf(1.3, n) % 50_000).astype("<u2") for n in (1, 255, 256, 257, 0, 20_000)]
    lengths = token_store.code_lengths(np.bincount(np.concatenate(blocks)))
    coded = [token_store.encode_block(b, token_store.canonical_codes(lengths), lengths) for b in blocks]
    back = token_store.decode_blocks([c for c, _ in coded], [len(b) for b in blocks], [p for _, p in coded],
                                     token_store.decoding_table(lengths))
    assert all((a == b).all() and len(a) == len(b) for a, b in zip(back, blocks))


def expected_ids(spark, library, base):
    docs = read_table(spark, base, "documents").select("doc_id", "text").collect()
    return {d.doc_id: np.array([*library.encode(d.text or "", add_special_tokens=False).ids, 0], "<u4") for d in docs}


def test_token_files_give_every_id_back(spark, library):
    ids = expected_ids(spark, library, odd_dir())
    rows = sorted(queries.token_files(spark, odd_dir()).collect())
    start = 0
    for doc, r in zip(sorted(ids), rows, strict=True):
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc, start, len(ids[doc]), zlib.crc32(ids[doc].tobytes()))
        start += len(ids[doc])


def test_store_keeps_nulls_and_repeats_and_may_be_empty(spark):
    rows = [(None, b"\1\0\2\0"), (5, b"\1\0"), (5, b"\1\0"), (-3, b"\7\0" * 700)]
    for n, some in enumerate((rows, [])):
        path = work_path(spark, "store", unique=True)
        token_store.write_store(spark.createDataFrame(some, "doc_id long, ids binary"), path, "<u2")
        got = [(r.doc_id, r.start, r.n_tokens) for r in token_store.read_store(spark, path).orderBy("start").collect()]
        assert got == ([(None, 0, 2), (-3, 2, 700), (5, 702, 1), (5, 703, 1)] if some else [])


def check_packed(rows, size):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= size
    assert set(sequences) == set(range(len(sequences)))
    return len(sequences)


def test_packed_sequences_hold_every_id_once(spark, library):
    ids = expected_ids(spark, library, odd_dir())
    rows = queries.packed_sequences(spark, odd_dir()).collect()
    found = {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        assert r.doc_tokens == len(ids[r.doc_id])
        found.setdefault(r.doc_id, []).append((r.start, r.length))
    assert found.keys() == ids.keys()
    for doc, pieces in found.items():
        ends = [0, *(s + n for s, n in sorted(pieces))]
        assert [s for s, _ in sorted(pieces)] == ends[:-1] and ends[-1] == len(ids[doc])
    n = check_packed(rows, 1024)
    assert n <= 1.03 * sum(map(len, ids.values())) / 1024


def test_packing_repeats_ties_and_nothing(spark):
    folder = work_path(spark, "packing")
    docs = spark.range(500).select((F.col("id") % 3).alias("doc_id"), F.expr("cast(repeat('ab', 5) as binary)").alias("ids"))
    rows = packing.pack_documents(docs, "<u2", folder, size=12).collect()
    assert len(rows) == 500 and check_packed(rows, 12) == 250
    assert packing.pack_documents(docs.limit(0), "<u2", folder).count() == 0
