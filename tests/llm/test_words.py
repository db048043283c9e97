"""Tests for word hashing, text chunking, the Bloom filter and array expressions."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from shiftlens.llm.bloom import build_bloom_filter
from shiftlens.llm.expressions import array_cumsum
from shiftlens.llm.texts import iter_text_chunks
from shiftlens.llm.words import split_words

TEXTS = st.lists(st.text("ab\0é \t\n\x0b\x1c\xa0", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, n):
    tokenized = [text.encode().split() for text in texts]
    ngrams = [
        tuple(words[i : i + n])
        for words in tokenized
        for i in range(len(words) - n + 1)
    ]
    hashes = split_words(pa.array(texts)).ngrams(n)[1].tolist()
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_long_word_hash_depends_on_block_order():
    hashes = split_words(
        pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa aaaaaaaabbbbbbbb"])
    ).hashes
    assert hashes[0] == hashes[2] != hashes[1]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_chunking_keeps_texts_intact_and_in_order(texts, limit):
    chunks = iter_text_chunks([pa.array(texts), pa.array([], pa.string())], limit)
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts


def test_bloom_filter_error_rates_and_size_limit(spark):
    hashes = spark.range(60_000).select(xxhash64("id")).toArrow()[0].to_numpy()
    keys_df = spark.range(10_000)
    default_filter = build_bloom_filter(keys_df, xxhash64("id"))
    assert default_filter.passes(hashes[:10_000]).all()
    assert default_filter.passes(hashes[10_000:]).mean() < 0.003

    capped_filter = build_bloom_filter(keys_df, xxhash64("id"), max_bytes=1024)
    assert capped_filter.blocks.value.nbytes <= 1024
    assert capped_filter.passes(hashes[:10_000]).all()
    assert not build_bloom_filter(keys_df.limit(0), xxhash64("id")).passes(hashes).any()


def test_array_cumsum_across_block_boundaries(spark):
    arrays = [list(range(length)) for length in (1, 255, 256, 257, 1000)]
    df = spark.createDataFrame([(values,) for values in arrays], "steps array<int>")
    sums = [row[0] for row in df.select(array_cumsum(col("steps"))).collect()]
    assert sums == [list(accumulate(values)) for values in arrays]
