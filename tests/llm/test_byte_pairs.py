"""Test that BPE token IDs match tiktoken and decode back to the original text."""

from __future__ import annotations

import hashlib
import os
import random
import string
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftlens.llm import byte_pairs
from shiftlens.llm.byte_pairs import (
    MAX_SQL_WORD_LENGTH,
    SPLIT_PATTERN,
    Codec,
    build_rank_tables,
    read_ranks,
)
from shiftlens.llm.queries import (
    RANKS_FILE,
    load_default_tokenizer,
    read_corpus_table,
    run_token_digests,
)
from tests.llm.corpus import documents, make_prose, word
from tests.support.compare import assert_same_rows

TEXTS = st.text() | st.text("as't1 \n\t\x1c\x85\xa0\0.é字")


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(Path(os.environ["TOKENIZER_DIR"]) / RANKS_FILE)


@pytest.fixture(scope="module")
def expected(ranks):
    return make_tiktoken_encoder(ranks)


@pytest.fixture(scope="module")
def codec(ranks):
    with Codec(*build_rank_tables(ranks), SPLIT_PATTERN) as codec:
        yield codec


def assert_round_trip(codec: Codec, reference_encoder, texts: list[str]) -> None:
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(reference_encoder, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=40)
@given(st.lists(TEXTS, min_size=1, max_size=30))
def test_encoding_matches_tiktoken_for_arbitrary_text(codec, expected, texts):
    assert_round_trip(codec, expected, texts)


def test_unicode_character_classes_match_tiktoken():
    # Here a letter, digit or tab merges with any next byte, so each word boundary shows in the IDs.
    tokens = [
        prefix + bytes([byte])
        for prefix in (b"", b"a", b"1", b"\t")
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    matched_chars = regex.findall(r"[\p{L}\p{N}\s]", all_chars)
    texts = [f"a{character}.1{character}.\t{character}" for character in matched_chars]
    with Codec(*build_rank_tables(ranks), SPLIT_PATTERN) as codec:
        assert codec.encode(pa.array(texts)).to_pylist() == list(
            map(make_tiktoken_encoder(ranks), texts)
        )


def test_encodes_words_at_and_above_sql_length_limit(codec, expected):
    rng = random.Random(1)
    letters = "".join(word(rng) for _ in range(4000))
    lengths = (MAX_SQL_WORD_LENGTH, MAX_SQL_WORD_LENGTH + 1, 20_000)
    texts = [
        text[:length]
        for length in lengths
        for text in (letters, "a" * length, " " * length)
    ]
    assert_round_trip(codec, expected, [*texts, "<|endoftext|>"])


def test_splits_long_words_at_token_boundaries_without_heap_merge(
    codec, expected, monkeypatch
):
    monkeypatch.delattr(Codec, "_merge_long_word")
    rng = random.Random(4)
    alphabets = (
        string.ascii_letters,
        "的一是不了人我在有他这为之大来以个中上们",
        string.punctuation,
    )
    assert_round_trip(
        codec,
        expected,
        ["".join(rng.choices(alphabet, k=30_000)) for alphabet in alphabets],
    )


def test_handles_merge_that_creates_lower_rank_pair():
    tokens = [bytes([byte]) for byte in range(256)] + [
        b"aba",
        b"bb",
        b"ab",
        b"aa",
        b"ccc",
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", k=rng.choice([3, 9, 300]))) for _ in range(60)]
    with Codec(*build_rank_tables(ranks), SPLIT_PATTERN) as codec:
        assert_round_trip(
            codec, make_tiktoken_encoder(ranks), [*texts, "abab", "ccc", "cccc"]
        )


def test_cache_eviction_and_chunked_decoding_preserve_results(
    codec, expected, monkeypatch
):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED_WORDS", 10)
    monkeypatch.setattr(byte_pairs, "_TOKENS_AT_ONCE", 50)
    rng = random.Random(3)
    for _ in range(3):
        assert_round_trip(
            codec, expected, [make_prose(rng, 60), "", make_prose(rng, 5)]
        )


@pytest.mark.parametrize("unknown", [10**6, None])
def test_decode_rejects_unknown_token_id(codec, unknown):
    with pytest.raises(ValueError, match="vocabulary"):
        codec.decode(pa.array([[5, unknown]], pa.list_(pa.int32())))


def test_handles_edge_case_rows(spark, expected):
    long_text = make_prose(random.Random(4), 200_000)
    docs_df = documents(
        spark, [(1, None), (2, ""), (None, "né"), (3, "né"), (3, "né"), (4, long_text)]
    )
    tokenizer = load_default_tokenizer(spark)
    encoded_df = docs_df.withColumn("ids", tokenizer.encode("text"))
    rows = encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect()
    assert len(rows) == 6
    for row in rows:
        assert (row.ids, row.decoded) == (
            expected(row.text or ""),
            (row.text or "").encode(),
        )
    null_ids_df = spark.createDataFrame([(None,)], "ids array<int>")
    assert null_ids_df.select(tokenizer.decode("ids")).first()[0] == b""
    assert documents(spark, []).select(tokenizer.round_trip("text")).collect() == []


def test_sample_token_digests_match_tiktoken(spark, sample_dir, expected):
    def compute_expected_digests(row) -> dict:
        ids = expected(row.text)
        return {
            "doc_id": row.doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            "decoded_sha256": hashlib.sha256(row.text.encode()).hexdigest(),
        }

    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    assert_same_rows(
        run_token_digests(spark, sample_dir), map(compute_expected_digests, docs)
    )
