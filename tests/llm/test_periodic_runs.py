"""Tests that periodic runs match a brute-force search over every period and position."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftlens.llm.maximal_pairs import (
    build_suffix_array,
    find_adjacent_or_overlapping_pairs,
)
from shiftlens.llm.periodic_runs import collapse_runs, find_runs
from shiftlens.llm.queries import read_corpus_table, summarize_runs
from shiftlens.llm.texts import WORD_PATTERN
from shiftlens.llm.words import factorize
from tests.llm.corpus import assert_columns_untouched, documents, make_prose
from tests.support.compare import assert_same_rows

CODES = st.lists(st.integers(0, 2), max_size=60).map(
    lambda values: factorize(np.array(values, int))
)


def reference_runs(words: list[str], min_words: int = 12) -> list[tuple[int, int, int]]:
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        bounds = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=0, append=0)
        )
        starts = bounds[::2]
        lengths = bounds[1::2] - bounds[::2] + period
        is_run = lengths >= max(min_words, 2 * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def reference_kept_words(words: list[str], runs: list[tuple]) -> list[str]:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def reference_summary(doc_id: int, words: list[str]) -> dict:
    runs = reference_runs(words)
    start, length, period = max(runs, key=lambda run: run[1], default=(None,) * 3)
    serialized = "".join(",".join(map(str, run)) + "\n" for run in runs)
    return {
        "doc_id": doc_id,
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": length and 1000 * length // period,
        "runs_sha256": hashlib.sha256(serialized.encode()).hexdigest(),
        "collapsed_sha256": hashlib.sha256(
            " ".join(reference_kept_words(words, runs)).encode()
        ).hexdigest(),
    }


def make_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices(["a", "A", "b", "é😀"], k=rng.randint(1, 3))
    pattern = make_nested_repeats(rng, depth - 1) + make_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (pattern * 4)[: rng.randint(len(pattern), 3 * len(pattern))]


def fibonacci_words(count: int) -> list[str]:
    previous, current = ["b"], ["a"]
    while len(current) < count:
        previous, current = current, current + previous
    return current[:count]


@given(CODES)
def test_suffix_array_sorts_suffixes(codes):
    expected = sorted(range(len(codes)), key=lambda i: codes[i:].tolist())
    assert build_suffix_array(codes).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(CODES, st.integers(2, 9))
def test_pairs_are_maximal_and_match_run_spans(codes, min_span):
    text, spans = [*codes.tolist(), None], set()
    for first, distance, length in find_adjacent_or_overlapping_pairs(codes, min_span):
        second = first + distance
        assert text[first : first + length] == text[second : second + length]
        assert (
            text[first - 1] != text[second - 1]
            and text[first + length] != text[second + length]
        )
        spans.add((first, distance + length))
    assert spans == {run[:2] for run in reference_runs(codes.tolist(), min_span)}


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_runs_match_brute_force(spark, min_words):
    rng = random.Random(min_words)
    texts = [make_nested_repeats(rng, rng.randint(1, 5)) for _ in range(300)]
    texts += [fibonacci_words(2000), *map(list, product("ab", repeat=12))]
    actual = find_runs(
        documents(spark, enumerate(map(" ".join, texts))), min_words
    ).collect()
    for words, row in zip(texts, actual, strict=True):
        runs = reference_runs(words, min_words)
        kept_words = reference_kept_words(words, runs)
        assert row[1:] == (
            len(words),
            runs,
            len(words) - len(kept_words),
            " ".join(kept_words),
        )


def test_summaries_match_reference_for_sample_documents_and_tied_runs(
    spark, sample_dir
):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows += [
        (-1, "\tx" + " a b" * 6 + "\r\n\n" + "c\x0b" * 12),
        (-2, None),
        (-3, "\xa0 " * 11),
    ]
    expected = [
        reference_summary(doc_id, re.findall(WORD_PATTERN, text or ""))
        for doc_id, text in rows
    ]
    assert sum(row["n_runs"] for row in expected) > 2
    assert_same_rows(summarize_runs(documents(spark, rows)), expected)


def test_finds_all_runs_in_long_texts(spark):
    body = make_prose(random.Random(1), 100_000)
    many_runs_text = "".join(f"w{n} " + "ha " * 15 for n in range(10_000))
    texts = ["ha " * 200_000, f"{body} {body} end", many_runs_text]
    assert [
        row.runs for row in find_runs(documents(spark, enumerate(texts))).collect()
    ] == [
        [(0, 200_000, 1)],
        [(0, 200_000, 100_000)],
        [(16 * n + 1, 15, 1) for n in range(10_000)],
    ]


def test_collapse_runs_preserves_rows_columns_and_remaining_whitespace(spark):
    expected = {
        None: None,
        "": "",
        " \n": " \n",
        "no " * 6: "no " * 6,
        " Title\n\n" + "Buy it  now.\n" * 5 + "End\t": " Title\n\nBuy it  now.\nEnd\t",
    }
    docs = documents(spark, [(None, text) for text in expected for _ in range(2)])
    rows = assert_columns_untouched(collapse_runs(docs), docs)
    assert [row.text for row in rows] == [
        text for text in expected.values() for _ in range(2)
    ]


def test_summarize_runs_avoids_shuffle_and_handles_empty_input(spark, capsys):
    summary = summarize_runs(documents(spark, []))
    summary.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert summary.isEmpty()
