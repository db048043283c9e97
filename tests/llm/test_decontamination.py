"""Test detection and scoring of edited benchmark items against a Smith-Waterman reference."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftlens.llm.alignment import GAP, MATCH, MISMATCH, align
from shiftlens.llm.decontamination import drop_contaminated, detect_contamination
from tests.llm.corpus import (
    assert_columns_untouched,
    documents,
    apply_random_edits,
    make_prose,
    word,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(query: list, passage: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for query_token in query:
        row = [0]
        for i, passage_token in enumerate(passage):
            substitution_score = MATCH if query_token == passage_token else MISMATCH
            row.append(
                max(
                    0,
                    prev_row[i] + substitution_score,
                    prev_row[i + 1] + GAP,
                    row[i] + GAP,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def words_of(text: str | None) -> list[str]:
    return re.findall(r"\w+", (text or "").lower())


def make_items_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


@settings(deadline=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=4))
def test_alignment_score_and_span_match_reference(pairs):
    queries, passages = (
        pa.array(sequences, pa.list_(pa.int32())) for sequences in zip(*pairs)
    )
    for (query, passage), result in zip(pairs, align(queries, passages).to_pylist()):
        assert result["points"] == reference_alignment_score(query, passage)
        assert result["points"] == reference_alignment_score(
            query, passage[result["start"] : result["end"]]
        )


def test_detected_contamination_matches_brute_force_alignment(spark, no_broadcast):
    rng = random.Random(1)
    template = "Which of the following is true of"
    items = {i: f"{template} {make_prose(rng, rng.randint(12, 50))}" for i in range(30)}
    texts = [
        f"{make_prose(rng, 30)} {template} {make_prose(rng, 30)}" for _ in range(30)
    ]
    for item in list(items.values())[:20]:
        copy = apply_random_edits(rng, item, rng.randint(0, len(item.split()) // 2))
        texts.append(
            f"{make_prose(rng, rng.randint(1, 150))} {copy.upper()} {make_prose(rng, 20)}"
        )
    paraphrase = " ".join(
        w if i % 4 else word(rng) for i, w in enumerate(items[25].split())
    )
    texts += [f"{make_prose(rng, 5)} «{paraphrase}»" for _ in range(50)]

    results = detect_contamination(
        documents(spark, enumerate(texts)), make_items_df(spark, items.items())
    ).collect()
    assert (
        len(results) == len(texts)
        and 60 < sum(row.contaminated for row in results) < 70
    )
    for row in results:
        passage = words_of(texts[row.doc_id])
        score, item_id = max(
            (
                reference_alignment_score(words_of(item), passage)
                / MATCH
                / len(words_of(item)),
                item_id,
            )
            for item_id, item in items.items()
        )
        expected = (pytest.approx(score), item_id) if score >= 0.5 else (0, None)
        assert (row.score, row.item_id) == expected


def make_texts_with_shared_seeds(
    rng: random.Random, items: list[str], n_repeats: int
) -> list[str]:
    """Embed every 5-gram of each item in `n_repeats` random contexts, making all seeds frequent."""
    fillers = [word(rng) for _ in range(5000)]
    ngrams = [
        " ".join(w[i : i + 5]) for w in map(words_of, items) for i in range(len(w) - 4)
    ]
    return [
        f"{rng.choice(fillers)} {ngram} {rng.choice(fillers)}"
        for ngram in ngrams * n_repeats
    ]


@pytest.mark.parametrize("n_items, echoes", [(40, 25), (4, 1000)])
def test_detects_copies_when_all_seeds_are_frequent(spark, n_items, echoes):
    rng = random.Random(echoes)
    items = [make_prose(rng, 30) for _ in range(n_items)]
    sources = items * (200 // n_items)
    copies = [
        f"{make_prose(rng, 50)} {apply_random_edits(rng, item, rng.randint(2, 10))} end"
        for item in sources
    ]
    docs_df = documents(
        spark, enumerate(copies + make_texts_with_shared_seeds(rng, items, echoes))
    )
    contaminated_df = detect_contamination(
        docs_df, make_items_df(spark, enumerate(items))
    ).filter("contaminated")
    detected_ids = {row.doc_id for row in contaminated_df.collect()}
    scores = (
        reference_alignment_score(words_of(item), words_of(copy))
        for item, copy in zip(sources, copies)
    )
    expected_ids = {doc_id for doc_id, score in enumerate(scores) if score >= 30}
    assert (
        detected_ids <= expected_ids
        and len(detected_ids) >= 0.98 * len(expected_ids) > 180
    )


def test_detects_short_items_unspaced_scripts_and_copies_without_shared_trigrams(spark):
    rng = random.Random(3)
    words = make_prose(rng, 32).split()
    question = "下列哪一项是光合作用的主要产物？"
    items_df = make_items_df(
        spark, enumerate([" ".join(words), question, "Two words?", "Xyzzy"])
    )
    expected = {
        " ".join(word(rng) if i % 3 == 2 else w for i, w in enumerate(words)): 0,
        " ".join(f"{w} {word(rng)}" if i % 2 else w for i, w in enumerate(words)): 0,
        question: 1,
        f"问题：{question.replace('主要', '重要')}答案是氧气。": 1,
        "Just two words, then.": 2,
        "Say XYZZY.": 3,
        "Words two, and 光合作用。": None,
    }
    results = (
        detect_contamination(documents(spark, enumerate(expected)), items_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.item_id for row in results] == list(expected.values())


def test_handles_edge_case_documents_and_items(spark):
    rng = random.Random(2)
    item = make_prose(rng, 20)
    long_item = make_prose(rng, 1000)
    excerpt = " ".join(long_item.split()[500:600])
    edge_case_items = [
        (5, item),
        (3, item),
        (None, item),
        (8, long_item),
        (1, None),
        (2, "two words"),
    ]
    items_df = make_items_df(spark, edge_case_items)
    rows = [
        (1, None),
        (2, ""),
        (3, "two more words"),
        (None, item),
        (4, item),
        (4, item),
    ]
    docs_df = documents(
        spark, [*rows, (5, f"{make_prose(rng, 100_000)} {item} {excerpt}")]
    )

    results = detect_contamination(docs_df, items_df).orderBy("doc_id").collect()
    contaminated = (True, 1, 3, 1.0, 0, 20)
    clean = (False, 0, None, 0.0, None, None)
    assert list(map(tuple, results)) == [
        (None, *contaminated),
        *((doc_id, *clean) for doc_id in (1, 2, 3)),
        (4, *contaminated),
        (4, *contaminated),
        (5, True, 2, 3, 1.0, 100_000, 100_020),
    ]
    clean_rows = assert_columns_untouched(drop_contaminated(docs_df, items_df), docs_df)
    assert sorted(row.doc_id for row in clean_rows) == [1, 2, 3]


def test_empty_tables(spark):
    rows = [(1, "some words of a document")]
    assert (
        not detect_contamination(documents(spark, rows), make_items_df(spark, []))
        .first()
        .contaminated
    )
    assert detect_contamination(
        documents(spark, []), make_items_df(spark, rows)
    ).isEmpty()
