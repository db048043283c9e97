"""Test that BM25 top-k search matches exhaustive scoring and terminates early when safe."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftlens.llm.best_position import ImpactLists
from shiftlens.llm.lexical_search import Bm25Params, build_index, search, search_index
from shiftlens.llm.queries import TOP_DOCUMENTS_SQL, run_best_documents
from shiftlens.llm.words import counts_to_offsets
from shiftlens.workspace import materialize_as_table
from tests.llm.corpus import documents, items, make_prose, run_duckdb_query
from tests.support.compare import assert_same_table, collect_sorted_tuples

POSTING_LISTS = st.lists(
    st.dictionaries(st.integers(0, 30), st.integers(0, 4), min_size=1), min_size=1
)


def terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_search(
    docs: list[tuple], queries: list[tuple], k: int, k1: int = 8, b: int = 90
) -> list:
    term_counts = [
        (doc_id, doc_terms) for doc_id, text in docs if (doc_terms := terms(text))
    ]
    n_docs = len(term_counts)
    n_terms = sum(doc_terms.total() for _, doc_terms in term_counts)
    doc_freqs = Counter(term for _, doc_terms in term_counts for term in doc_terms)

    def compute_bm25(query_terms: Counter, doc_terms: Counter) -> int:
        length_norm = 100 - b + b * doc_terms.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * doc_terms[term] // (1000 * doc_terms[term] + k1 * length_norm))
            for term in query_terms.keys() & doc_terms.keys()
        )

    rows = []
    for item_id, text in dict.fromkeys(queries):
        query_terms = terms(text)
        hits = [
            (doc_id, score)
            for doc_id, doc_terms in term_counts
            if (score := compute_bm25(query_terms, doc_terms))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        rows += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1)]
    return rows


def make_impact_lists(posting_lists: list[dict[int, int]]) -> ImpactLists:
    docs, impacts = np.array(
        [entry for postings in posting_lists for entry in sorted(postings.items())]
    ).T
    return ImpactLists(counts_to_offsets(list(map(len, posting_lists))), docs, impacts)


def count_threshold_algorithm_docs(posting_lists: list[dict[int, int]], k: int) -> int:
    """Count documents scored by the Threshold Algorithm, whose bound uses the last depth read."""
    ranked_docs = [
        sorted(postings, key=lambda doc: (-postings[doc], doc))
        for postings in posting_lists
    ]
    scores = {}
    for depth in range(max(map(len, posting_lists))):
        frontier = [
            (docs[depth], postings)
            for docs, postings in zip(ranked_docs, posting_lists)
            if depth < len(docs)
        ]
        scores |= {
            doc: sum(postings.get(doc, 0) for postings in posting_lists)
            for doc, _ in frontier
        }
        if (
            len(scores) >= k
            and sum(postings[doc] for doc, postings in frontier)
            < sorted(scores.values())[-k]
        ):
            break
    return len(scores)


@settings(deadline=None, max_examples=300)
@given(
    POSTING_LISTS, st.integers(1, 6), st.integers(1, 8), st.sampled_from([1, 1.5, 4])
)
def test_top_k_with_ties_matches_exhaustive_scoring(
    posting_lists, k, min_score, growth
):
    scores = sum(map(Counter, posting_lists), Counter())
    expected = sorted(
        (-score, doc) for doc, score in scores.items() if score >= min_score
    )[:k]
    top_k = make_impact_lists(posting_lists).top(
        np.arange(len(posting_lists)), k, min_score, growth
    )
    assert list(zip(-top_k.scores, top_k.docs)) == expected


def test_search_continues_when_upper_bound_equals_kth_score():
    posting_lists = [{8: 9, 0: 5, 2: 5}, {9: 9, 1: 5, 2: 5, 8: 1}]
    assert make_impact_lists(posting_lists).top(
        np.arange(2), 1, growth=1
    ).docs.tolist() == [2]


def test_best_position_scores_fewer_documents_than_threshold_algorithm():
    rng = random.Random(1)
    best_position_count = threshold_algorithm_count = 0
    for _ in range(20):
        base_scores = [rng.paretovariate(1.5) for _ in range(2000)]
        posting_lists = [
            {
                doc: int(1000 * score * rng.uniform(0.2, 1))
                for doc, score in enumerate(base_scores)
            }
            for _ in range(8)
        ]
        best_position_count += (
            make_impact_lists(posting_lists).top(np.arange(8), 10, growth=1).scored
        )
        threshold_algorithm_count += count_threshold_algorithm_docs(posting_lists, 10)
    assert best_position_count < 0.95 * threshold_algorithm_count < 20 * 100


def test_sample_search_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(TOP_DOCUMENTS_SQL, sample_dir)
    assert_same_table(run_best_documents(spark, sample_dir).toArrow(), expected)


def test_search_across_segments_and_blocks_matches_exhaustive_scoring(
    spark, no_broadcast
):
    rng = random.Random(2)
    vocabulary = [f"t{i}" for i in range(300)]
    weights = [1 / i for i in range(1, 301)]

    def make_text(max_terms: int) -> str:
        return " ".join(
            ["all", *rng.choices(vocabulary, weights, k=rng.randint(0, max_terms))]
        )

    texts = [make_text(80) for _ in range(600)] + [make_text(30)] * 300
    rng.shuffle(texts)
    docs = list(zip(rng.sample(range(5000), len(texts)), texts))
    queries = list(
        enumerate([*(make_text(12) for _ in range(60)), max(texts, key=texts.count)])
    )
    index_df = materialize_as_table(
        build_index(documents(spark, docs), segment_postings=1000)
    )
    assert index_df.select("segment").distinct().count() > 25
    results_df = search_index(
        index_df, items(spark, queries), 4, Bm25Params(12, 75), block_terms=100
    )
    assert collect_sorted_tuples(results_df) == reference_search(
        docs, queries, 4, 12, 75
    )


def test_handles_edge_case_documents_and_queries(spark):
    rng = random.Random(3)
    long_text = make_prose(rng, 200_000)
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Ñu_ÑU\x7fñu\xa0x 😀"),
        (5, long_text + " last"),
    ]
    docs += [(None, "twin a"), (7, "twin a"), (7, "twin a"), (6, "TWIN-b")]
    queries = [
        (1, None),
        (2, "..."),
        (3, "unknown"),
        (4, "Ñu ñu"),
        (5, "last"),
        (6, long_text),
    ]
    queries += [(None, "twin twin"), (7, "😀"), (7, "😀"), (7, "b")]
    results = search(documents(spark, docs), items(spark, queries)).collect()
    assert Counter(map(tuple, results)) == Counter(reference_search(docs, queries, 10))
    tied_ids_by_rank = {row.rank: row.doc_id for row in results if row.item_id is None}
    assert tied_ids_by_rank == {1: 6, 2: 7, 3: 7, 4: None}


def test_supports_string_ids_and_custom_column_names(spark):
    docs_df = spark.createDataFrame(
        [("b", "one"), ("a", "one"), ("c", "two")], ["url", "body"]
    )
    results_df = search(
        docs_df, items(spark, [(1, "one")]), 1, id_column="url", text_column="body"
    )
    assert collect_sorted_tuples(results_df, "rank", "url") == [(1, "a")]


@pytest.mark.parametrize("docs, queries", [([], ["a"]), (["a"], []), ([""], ["a"])])
def test_empty_documents_or_queries_return_no_results(spark, docs, queries):
    assert search(
        documents(spark, enumerate(docs)), items(spark, enumerate(queries))
    ).isEmpty()
