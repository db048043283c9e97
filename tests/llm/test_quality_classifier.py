"""Tests that the attention model learns from document labels and generalizes to held-out data."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from shiftlens.llm.attention import Weights, forward, gradients
from shiftlens.llm.quality_classifier import (
    PASSAGE_WORDS,
    encode_passages,
    fit_quality_model,
    score_quality,
)
from shiftlens.llm.queries import read_corpus_table, run_quality_scores
from tests.llm.corpus import documents, make_prose


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def make_text_with_spam(rng: random.Random, spam_index: int | None) -> str:
    """Generate five prose passages, turning the one at `spam_index`, if given, into spam."""
    passages = [make_prose(rng, PASSAGE_WORDS) for _ in range(5)]
    if spam_index is not None:
        passages[spam_index] = passages[spam_index].upper().replace(" ", "!! ")
    return "\n".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(n, make_text_with_spam(rng, None if n % 2 else n % 5)) for n in range(200)]
    docs = documents(spark, [*rows, rows[0], (None, "no id"), (900, None)])
    labels = make_labels_df(
        spark, [*((n, n % 2) for n in range(200)), (None, 1), (900, None), (1, 1)]
    )
    return fit_quality_model(docs, labels)


def test_passage_features_match_python_reference():
    rng = random.Random(4)
    words = rng.choices(["ab", "Ab", "7", "b.", "abc7"], k=150)
    features, offsets = encode_passages(pa.array(["other text", " ".join(words)]))
    char_classes = {"a": 0, "b": 0, "c": 0, "A": 1, "7": 2, " ": 3, ".": 5}
    ngrams = [tuple(words[i : i + 4]) for i in range(147)]
    repeated = {
        i + n for i in range(147) if ngrams.count(ngrams[i]) > 1 for n in range(4)
    }
    assert offsets.tolist() == [0, 1, 4]
    for start, row in zip((0, 50, 100), features[1:]):
        passage = words[start : start + 50]
        bigrams = Counter(
            12 * char_classes[a] + char_classes[b]
            for word in passage
            for a, b in pairwise(word + " ")
        )
        assert row[:144] ** 2 == pytest.approx(
            [bigrams[n] / bigrams.total() for n in range(144)]
        )
        assert sorted(row[144:-5] ** 2 * 50)[-5:] == pytest.approx(
            sorted(Counter(passage).values())
        )
        assert row[-5:] == pytest.approx(
            [
                math.log(51, PASSAGE_WORDS + 1),
                math.log1p(len("".join(passage)) / 50),
                len(set(passage)) / 50,
                sum(left == right for left, right in pairwise(passage)) / 50,
                len(repeated & set(range(start, start + 50))) / 50,
            ]
        )


def test_bag_scores_match_gated_attention_formula():
    rng = np.random.default_rng(1)
    shapes = [(4, 3), (3,), (3, 2), (3, 2), (2,), (3,), (1,)]
    w = Weights(*(rng.normal(size=shape) for shape in shapes))
    instances = rng.normal(size=(7, 4))
    offsets = np.array([0, 1, 4, 7])
    for (start, stop), actual in zip(
        pairwise(offsets), forward(w, instances, offsets).probability
    ):
        hidden = [
            np.tanh(row @ w.encoder + w.encoder_bias) for row in instances[start:stop]
        ]
        gated = [np.tanh(h @ w.content) / (1 + np.exp(-h @ w.gate)) for h in hidden]
        pooled = np.average(
            hidden, axis=0, weights=[math.exp(g @ w.attention) for g in gated]
        )
        assert actual == pytest.approx(
            1 / (1 + math.exp(-pooled @ w.output - w.output_bias[0]))
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [(4, 3), (3,), (3, 2), (3, 2), (2,), (3,), (1,)]
    weights = Weights(*(rng.normal(size=shape) for shape in shapes))
    instances = rng.normal(size=(7, 4))
    offsets = np.array([0, 1, 4, 7])
    labels = np.array([1, 0, 1])

    def loss() -> float:
        probability = forward(weights, instances, offsets).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for param, grad in zip(weights, gradients(weights, instances, offsets, labels)):
        for index in np.ndindex(param.shape):
            base_loss = loss()
            param[index] += 1e-6
            assert (loss() - base_loss) / 1e-6 == pytest.approx(grad[index], abs=1e-4)
            param[index] -= 1e-6


def test_attention_locates_spam_passage_in_unseen_documents(spark, model):
    rng = random.Random(2)
    docs = documents(
        spark, ((n, make_text_with_spam(rng, n if n < 5 else None)) for n in range(10))
    )
    for row in score_quality(docs, model).collect():
        assert row.n_passages == 5
        if row.doc_id < 5:
            assert row.score < 0.2 and row.top_passage == row.doc_id
        else:
            assert row.score > 0.8


def test_edge_case_scores_depend_only_on_text(spark, model):
    long_text = make_prose(random.Random(3), 200_000)
    rows = [(1, None), (2, ""), (None, "one"), (3, "one"), (3, "one"), (4, long_text)]
    scored = score_quality(documents(spark, rows), model).collect()
    assert [row.doc_id for row in scored] == [1, 2, None, 3, 3, 4]
    assert all(0 <= row.score <= 1 for row in scored)
    assert scored[0].score == pytest.approx(scored[1].score)
    assert scored[2].score == pytest.approx(scored[4].score)
    assert scored[5].n_passages == 200_000 // PASSAGE_WORDS
    assert score_quality(documents(spark, []), model).isEmpty()


def test_scores_one_half_when_no_training_text_fits_byte_limit(spark):
    docs = documents(spark, [(1, "some words")])
    untrained_model = fit_quality_model(
        docs, make_labels_df(spark, [(1, 1)]), max_text_bytes=5
    )
    assert score_quality(docs, untrained_model).first().score == 0.5


def test_untrained_model_scores_one_half_and_selects_first_tied_passage(spark):
    untrained_model = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    row = score_quality(
        documents(spark, [(1, "same " * 4 * PASSAGE_WORDS)]), untrained_model
    ).first()
    assert row[1:] == (0.5, 4, 0, 0.25)


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    scores = run_quality_scores(spark, sample_dir).filter("held_out")
    rows = scores.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )
