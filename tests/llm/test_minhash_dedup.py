"""Tests that MinHash finds the same connected components as a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from unittest import mock

import numpy as np
import pytest

from shiftlens.llm import minhash_dedup
from shiftlens.llm.minhash import MinHash
from shiftlens.llm.minhash_dedup import find_near_duplicate_components
from shiftlens.llm.queries import WORD_PAIR_COMPONENTS_SQL, run_minhash_components
from shiftlens.llm.stars import large_star, small_star, find_connected_components
from tests.llm.all_pairs import (
    brute_force_similar_pairs,
    label_connected_components,
    shingles,
    make_near_duplicate_texts,
)
from tests.llm.corpus import documents, apply_random_edits, make_prose, run_duckdb_query
from tests.support.compare import assert_same_table, collect_sorted_tuples

BIGRAM_MINHASH = MinHash(shingle_words=2, percent=80)


def brute_force_components(texts: dict[int, str], scheme: MinHash) -> list[tuple]:
    labels = label_connected_components(
        texts, brute_force_similar_pairs(texts, scheme.shingle_words, scheme.percent)
    )
    return [
        (
            doc_id,
            len(shingles(texts[doc_id], scheme.shingle_words)),
            label,
            doc_id == label,
        )
        for doc_id, label in sorted(labels.items())
    ]


def simulate_signature_matches(
    scheme: MinHash, n_shared: int, n_unique: int, n_pairs: int
) -> np.ndarray:
    """Return signature match masks for random set pairs with the given shared and unique counts."""
    values = np.random.default_rng(n_shared).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_unique), np.uint64
    )
    return scheme.signatures(list(values[:, n_unique:])) == scheme.signatures(
        list(values[:, :-n_unique])
    )


@pytest.mark.parametrize("own", [1, 30])
def test_minhashes_match_independently_with_jaccard_probability(own):
    matches = simulate_signature_matches(BIGRAM_MINHASH, 8 * own, own, 5000)
    agreement = matches.sum(axis=1)
    assert agreement.mean() == pytest.approx(448 * 0.8, abs=1)
    assert agreement.var() == pytest.approx(448 * 0.8 * 0.2, rel=0.1)
    assert agreement.min() >= BIGRAM_MINHASH.min_agreement
    assert (
        matches.reshape(5000, 64, BIGRAM_MINHASH.band_length)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_signature_check_rejects_lsh_false_positives():
    matches = simulate_signature_matches(BIGRAM_MINHASH, 110, 45, 1000)
    assert matches.reshape(1000, 64, 7).all(axis=2).any(axis=1).mean() > 0.5
    assert matches.sum(axis=1).max() < BIGRAM_MINHASH.min_agreement


def test_band_length_and_min_agreement_derive_from_threshold():
    assert (BIGRAM_MINHASH.band_length, BIGRAM_MINHASH.min_agreement) == (7, 316)
    assert (MinHash().band_length, MinHash(percent=100).band_length) == (6, 448)
    with pytest.raises(ValueError, match="too few hashes"):
        MinHash(hashes=4)


@pytest.mark.parametrize(
    "scheme", [BIGRAM_MINHASH, MinHash()], ids=["word pairs", "five words"]
)
def test_components_match_brute_force(spark, no_broadcast, scheme):
    rng = random.Random(2)
    texts = make_near_duplicate_texts()
    base_text = make_prose(rng, 100)
    texts |= {
        10_000 + n: apply_random_edits(rng, base_text, rng.randint(2, 9))
        for n in range(150)
    }
    texts |= {20_000: "a b c d e f", 20_001: "a b c d e", 20_002: "a b c d"}
    actual = find_near_duplicate_components(
        documents(spark, texts.items()), scheme, block_shingles=5000
    )
    assert collect_sorted_tuples(actual) == brute_force_components(texts, scheme)


def test_sample_components_match_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(WORD_PAIR_COMPONENTS_SQL, sample_dir)
    assert_same_table(run_minhash_components(spark, sample_dir).toArrow(), expected)


def test_only_pairs_that_share_a_band_are_linked(spark):
    rng = random.Random(3)
    originals = [make_prose(rng, 100) for _ in range(100)]
    texts = dict(
        enumerate(originals + [f"{text} {make_prose(rng, 20)}" for text in originals])
    )
    low_recall_scheme = MinHash(2, 80, hashes=3, miss_rate=0.5)
    actual = collect_sorted_tuples(
        find_near_duplicate_components(
            documents(spark, texts.items()), low_recall_scheme
        )
    )
    duplicates = {row for row in actual if not row[-1]}
    assert 35 < len(duplicates) < 80 and duplicates < set(
        brute_force_components(texts, low_recall_scheme)
    )


def test_python_udf_runs_once_per_signature_not_per_band(spark, monkeypatch, capsys):
    monkeypatch.setattr(minhash_dedup, "_SCREENED_NODES", 2)
    prefilter_spy = mock.Mock(wraps=minhash_dedup._with_partners)
    monkeypatch.setattr(minhash_dedup, "_with_partners", prefilter_spy)
    rows = [(node, bytes(BIGRAM_MINHASH.hashes)) for node in range(3)]
    nodes = spark.createDataFrame(rows, "node long, signature binary")
    bucket_members = minhash_dedup._prefilter_buckets(nodes, BIGRAM_MINHASH)
    for df in (bucket_members, prefilter_spy.call_args.args[0]):
        df.explain("formatted")
        operators = re.findall(
            r"(?m)^\(\d+\) (ArrowEvalPython|Generate)", capsys.readouterr().out
        )
        assert operators == ["ArrowEvalPython", "Generate"]
    assert collect_sorted_tuples(bucket_members, "node") == [(0,), (1,), (2,)]


def test_skips_shingle_sets_for_texts_sharing_only_a_passage(spark):
    rng = random.Random(7)
    passage = make_prose(rng, 100)
    texts = {n: f"{passage} {make_prose(rng, 50)}" for n in range(200)}
    texts[200] = texts[0] + " more"
    with mock.patch.object(
        minhash_dedup, "_join_hubs", wraps=minhash_dedup._join_hubs
    ) as join_spy:
        actual = find_near_duplicate_components(
            documents(spark, texts.items()), BIGRAM_MINHASH
        )
    _, shingle_sets, _ = join_spy.call_args.args
    assert shingle_sets.count() == 2
    assert collect_sorted_tuples(actual) == brute_force_components(
        texts, BIGRAM_MINHASH
    )


def test_batched_prefilter_and_oversized_buckets_preserve_components(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash_dedup, "_SCREENED_NODES", 20)
    monkeypatch.setattr(minhash_dedup, "_MIN_WAVE_SIGNATURES", 1)
    rng = random.Random(8)
    originals = [make_prose(rng, 100)] * 120 + [
        make_prose(rng, 100) for _ in range(4)
    ] * 15
    texts = {
        n: apply_random_edits(rng, text, rng.randint(2, 9))
        for n, text in enumerate(originals)
    }
    prefilter_spy = mock.Mock(wraps=minhash_dedup._with_partners)
    monkeypatch.setattr(minhash_dedup, "_with_partners", prefilter_spy)
    actual = find_near_duplicate_components(
        documents(spark, texts.items()), BIGRAM_MINHASH
    )
    assert prefilter_spy.call_count > 1
    assert collect_sorted_tuples(actual) == brute_force_components(
        texts, BIGRAM_MINHASH
    )


def test_null_and_duplicate_ids_do_not_merge_components(spark):
    rng = random.Random(4)
    text_a, text_b, text_c = (make_prose(rng, 80) for _ in range(3))
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (9, text_a + " more"),
        (9, text_b),
        (None, text_c),
    ]
    actual = find_near_duplicate_components(
        documents(spark, [*rows, (4, None), (5, None)])
    )
    assert collect_sorted_tuples(actual, "doc_id", "component_id", "kept") == [
        (None, None, True),
        (None, 7, False),
        (4, 4, True),
        (5, 5, True),
        (7, 7, True),
        (7, 7, True),
        (9, 7, False),
        (9, 9, True),
    ]


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicate_components(documents(spark, [])).isEmpty()


def test_large_star_and_small_star_match_definitions(spark):
    rng = random.Random(5)
    edges = {tuple(sorted(rng.sample(range(60), 2), reverse=True)) for _ in range(90)}
    adjacency = defaultdict(set)
    for edge in edges:
        for node in edge:
            adjacency[node].update(edge)
    expected_large = {
        (n, min(neighbors))
        for node, neighbors in adjacency.items()
        for n in neighbors
        if n > node
    }
    expected_small = {
        (n, min(neighbors))
        for node, neighbors in adjacency.items()
        for n in neighbors
        if min(neighbors) < n <= node
    }
    edges_df = spark.createDataFrame(list(edges), "high long, low long")
    assert set(collect_sorted_tuples(large_star(edges_df))) == expected_large
    assert set(collect_sorted_tuples(small_star(edges_df))) == expected_small


def test_components_handle_long_paths_skew_self_loops_and_duplicate_edges(spark):
    rng = random.Random(6)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), (-1, -1), (-2, -3), (-3, -2)]
    edges += [(900, n) for n in range(500, 1200)]
    labels = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = find_connected_components(
        spark.createDataFrame(edges, "src long, dst long")
    )
    assert collect_sorted_tuples(actual) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )
