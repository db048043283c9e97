"""Test that the PartEnum similarity join exactly matches a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftlens.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_by_hub,
    count_similar_documents,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from shiftlens.llm.partenum import (
    PartEnum,
    select_rarest_shared_signatures,
    build_signature_sets,
)
from shiftlens.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, run_near_duplicate_groups
from shiftlens.workspace import materialize_as_table
from tests.llm.all_pairs import (
    brute_force_similar_pairs,
    label_connected_components,
    shingles,
    make_near_duplicate_texts,
)
from tests.llm.corpus import (
    assert_columns_untouched,
    documents,
    make_prose,
    run_duckdb_query,
)
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_tuples,
)


def brute_force_groups(texts: dict[int, str]) -> list[dict]:
    labels = label_connected_components(texts, brute_force_similar_pairs(texts))
    sizes = Counter(labels.values())
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles(texts[doc_id])),
            "component_id": label,
            "group_size": sizes[label],
        }
        for doc_id, label in labels.items()
    ]


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return make_near_duplicate_texts()


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([30, 75, 100]),
    st.integers(2, 4),
)
def test_sets_at_similarity_threshold_share_a_signature(
    overlap, split_ratio, percent, cells
):
    scheme = PartEnum(percent=percent, cells_per_part=cells)
    union_size = overlap * 100 // percent
    values = np.random.default_rng(union_size).integers(0, 2**64, union_size, np.uint64)
    split_index = overlap + round(split_ratio * (union_size - overlap))
    sets = np.sort(values[:split_index]), np.sort(
        np.append(values[:overlap], values[split_index:])
    )
    bands_per_set = [list(scheme.signatures(hashes)) for hashes in sets]
    signature_counts = Counter(
        value for bands in bands_per_set for band in bands for value in band.values.flat
    )

    def select_signatures(bands) -> set:
        # Worst-case ordering: the shared signatures are the most frequent in the corpus.
        get_frequencies = np.vectorize(lambda value: 2 * signature_counts[value])
        return {
            value
            for band in bands
            for value in select_rarest_shared_signatures(
                band, get_frequencies(band.values)
            )
        }

    assert select_signatures(bands_per_set[0]) & select_signatures(bands_per_set[1])


def test_groups_match_brute_force(spark, texts):
    groups_df = find_near_duplicate_groups(
        documents(spark, texts.items()), block_shingles=5000
    )
    assert_same_rows(groups_df, brute_force_groups(texts))


def test_sample_groups_match_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
    assert_same_table(run_near_duplicate_groups(spark, sample_dir).toArrow(), expected)


def test_distinct_text_pairs_match_brute_force_with_custom_scheme(spark, texts):
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    expected = brute_force_similar_pairs(
        {doc_id: text for text, doc_id in min_id_by_text.items()}, 3, 80
    )
    docs_df = documents(spark, texts.items())
    assert (
        collect_sorted_tuples(
            find_similar_pairs(docs_df, PartEnum(3, 80, 4), block_shingles=5000)
        )
        == expected
    )


def test_similar_document_counts_match_brute_force_with_null_and_duplicate_ids(
    spark, texts
):
    degrees = Counter(
        node for src, dst, _ in brute_force_similar_pairs(texts) for node in (src, dst)
    )
    remapped_ids = {doc_id: doc_id % 100 or None for doc_id in texts}
    docs_df = documents(
        spark, ((remapped_ids[doc_id], text) for doc_id, text in texts.items())
    )
    actual = Counter(
        map(tuple, count_similar_documents(docs_df, block_shingles=5000).collect())
    )
    assert actual == Counter(
        (remapped_ids[doc_id], degrees[doc_id]) for doc_id in texts
    )


def test_shared_passage_produces_no_candidates(spark):
    rng = random.Random(2)
    passage = make_prose(rng, 60)
    docs_df = documents(
        spark, ((i, f"{make_prose(rng, 140)} {passage}") for i in range(200))
    )
    assert (
        build_signature_sets(docs_df, "text", PartEnum())
        .filter("signatures IS NOT NULL")
        .isEmpty()
    )


def test_reclusters_near_duplicates_assigned_to_wrong_hub(spark):
    rng = random.Random(4)
    shared_prefix = make_prose(rng, 168)
    majority_text, minority_text = (
        f"{shared_prefix} {make_prose(rng, 32)}" for _ in range(2)
    )
    docs_df = documents(
        spark,
        ((i, f"{majority_text if i % 3 else minority_text} {i}") for i in range(150)),
    )
    signature_sets_df = materialize_as_table(
        build_signature_sets(docs_df, "text", PartEnum())
    )

    def get_cluster_sizes(block_shingles: int) -> list[tuple]:
        clustered_df = cluster_by_hub(signature_sets_df, PartEnum(), block_shingles)
        return collect_sorted_tuples(
            clustered_df.groupBy("hub", "joined").count(), "joined", "count"
        )

    assert get_cluster_sizes(10**6) == [(False, 50), (True, 100)]
    assert get_cluster_sizes(5000) == [(True, 50), (True, 100)]


def test_keeps_one_row_per_group_without_merging_on_null_or_duplicate_ids(spark):
    rng = random.Random(3)
    text_a, text_b, text_c = (make_prose(rng, 80) for _ in range(3))
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (9, text_a + " more"),
        (7, text_b),
        (None, text_c),
    ]
    docs_df = documents(spark, [*rows, (4, None), (5, None)])
    assert collect_sorted_tuples(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id", "group_size"
    ) == [
        (None, None, 1),
        (None, 7, 4),
        (4, 4, 1),
        (5, 5, 1),
        (7, 7, 1),
        (7, 7, 4),
        (7, 7, 4),
        (9, 7, 4),
    ]
    deduplicated_rows = assert_columns_untouched(drop_near_duplicates(docs_df), docs_df)
    expected = [(7, text_a), (7, text_b), (None, text_c), (4, None), (5, None)]
    assert Counter((row.doc_id, row.text) for row in deduplicated_rows) == Counter(
        expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert count_similar_documents(documents(spark, [])).isEmpty()
