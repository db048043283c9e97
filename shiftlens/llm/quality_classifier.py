"""Document quality classifier using attention-based multiple-instance learning.

Each document is a bag of independently encoded passages. The model learns attention weights from
document-level labels and scores the weighted mean of the passages. Scores depend only on the text.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from shiftlens.llm.attention import AttentionModel, fit_attention
from shiftlens.llm.texts import map_texts, sanitize_text
from shiftlens.llm.words import (
    factorize,
    counts_to_offsets,
    positions_in_runs,
    split_words,
)
from shiftlens.operators.grouping import keep_first
from shiftlens.workspace import materialize_as_table

PASSAGE_WORDS = 64

# Byte classes for the bigram features. All unlisted bytes share one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "#$%&*",
    "|<>",
    "\"'()+-/=@[\\]^_`{}~",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES)
                if chr(byte) in chars
            ),
            _NUM_BYTE_CLASSES - 1,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_BUCKETS = 64
_NUM_FEATURES = _NUM_BYTE_CLASSES**2 + _WORD_BUCKETS + 5

_FEATURES_SCHEMA = pa.schema({"features": pa.list_(pa.float32())})
_SCORE_SCHEMA = pa.schema(
    {
        "score": pa.float64(),
        "n_passages": pa.int64(),
        "top_passage": pa.int64(),
        "top_attention": pa.float64(),
    }
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_documents: int = 6000,
    max_text_bytes: int = 24 * 2**20,
    seed: int = 0,
) -> AttentionModel:
    """Fit the model on a seeded sample of the documents labeled 0 or 1 in `labels`.

    The sample is capped at `max_documents` untruncated texts and `max_text_bytes` in total.
    Executors encode it, and only passage features are collected. Null ids and labels are skipped.
    A text with multiple labels, under one id or several, counts once with its mean label. With no
    documents or no labels, the model scores every text 0.5.
    """
    text = sanitize_text(text_column)
    sample_key = xxhash64(lit(seed), text)
    hashed_docs = docs.select(
        col(id_column).alias("id"), sample_key.alias("draw"), text.alias("text")
    )
    mean_labels = labels.groupBy(col(id_column).alias("id")).agg(
        avg(col(label_column).cast("double")).alias("label")
    )
    sample = materialize_as_table(
        hashed_docs.select("id", "draw", octet_length("text").alias("bytes"))
        .join(mean_labels.dropna(), "id")
        .groupBy("draw", "bytes")
        .agg(avg("label").alias("label"))
        .filter(col("bytes") <= max_text_bytes)
        .orderBy("draw")
        .limit(max_documents)
        .withColumn("bytes_so_far", F.sum("bytes").over(Window.orderBy("draw")))
        .filter(col("bytes_so_far") <= max_text_bytes)
    )
    bags = (
        keep_first(hashed_docs.join(broadcast(sample), "draw"), ["draw"], ["id"])
        .select(
            "draw",
            "label",
            map_texts(_encode, "text", _FEATURES_SCHEMA)["features"].alias("features"),
        )
        .toArrow()
        .sort_by("draw")
    )
    passages = pc.list_flatten(bags["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
    offsets = counts_to_offsets(
        pc.list_value_length(bags["features"]).to_numpy() // _NUM_FEATURES
    )
    return fit_attention(
        passages, offsets, bags["label"].to_numpy().astype(np.float32), seed
    )


def score_quality(
    docs: DataFrame,
    model: AttentionModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and `score`, the predicted probability of label 1.

    `top_passage` is the 0-based index, out of `n_passages`, of the first passage with the highest
    attention weight, and `top_attention` is that weight. Long texts are not truncated, and a null
    or empty text is scored as a single empty passage. The output has one row per input row,
    including duplicates and null ids. Other columns are ignored.
    """

    def score_batch(texts: pa.Array) -> dict:
        passages, offsets = encode_passages(texts)
        result = model.apply(passages, offsets)
        starts = offsets[:-1]
        passage_counts = np.diff(offsets)
        max_attention = np.maximum.reduceat(result.attention, starts)
        max_indices = np.flatnonzero(
            result.attention == max_attention.repeat(passage_counts)
        )
        return {
            "score": result.probability,
            "n_passages": passage_counts,
            "top_passage": max_indices[max_indices.searchsorted(starts)] - starts,
            "top_attention": max_attention,
        }

    scored = map_texts(score_batch, text_column, _SCORE_SCHEMA).alias("scored")
    return docs.select(struct(id_column).alias("row"), scored).select(
        "row.*", "scored.*"
    )


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages of up to `PASSAGE_WORDS` words and extract features.

    Returns a feature matrix with one row per passage, and each text's row offsets. The features are
    byte-class bigram frequencies, hashed word frequencies, then length and repetition statistics.
    """
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    passage_counts = np.maximum(-(-lengths // PASSAGE_WORDS), 1)
    offsets = counts_to_offsets(passage_counts)
    n_passages = offsets[-1]
    text_ids = words.owners
    passage_ids = (
        offsets[text_ids]
        + positions_in_runs(lengths) * passage_counts[text_ids] // lengths[text_ids]
    )
    n_words = np.bincount(passage_ids, minlength=n_passages)

    def sqrt_frequencies(
        rows: np.ndarray, columns: np.ndarray, width: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * width + columns, minlength=n_passages * width
        ).reshape(n_passages, width)
        return np.sqrt(
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
        )

    def mean_per_passage(values: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids, values, n_passages) / np.maximum(n_words, 1)

    # Each byte of a word forms a bigram with the following byte.
    byte_classes = _BYTE_TO_CLASS[words.data]
    positions = words.starts.repeat(words.sizes) + positions_in_runs(words.sizes)
    bigrams = (byte_classes[:-1] * _NUM_BYTE_CLASSES + byte_classes[1:])[positions]
    passage_word_ids = factorize(words.hashes + passage_ids.view(np.uint64))
    stats = [
        np.log1p(n_words) / np.log1p(PASSAGE_WORDS),
        np.log1p(mean_per_passage(words.sizes)),
        mean_per_passage(1 / np.bincount(passage_word_ids)[passage_word_ids]),
        mean_per_passage(np.diff(passage_word_ids, prepend=-1) == 0),
        mean_per_passage(words.repeated_ngrams(4)),
    ]
    features = [
        sqrt_frequencies(
            passage_ids.repeat(words.sizes), bigrams, _NUM_BYTE_CLASSES**2
        ),
        sqrt_frequencies(
            passage_ids, (words.hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS
        ),
        np.column_stack(stats),
    ]
    return np.hstack(features, dtype=np.float32), offsets


def _encode(texts: pa.Array) -> dict:
    passages, offsets = encode_passages(texts)
    return {
        "features": pa.ListArray.from_arrays(offsets * _NUM_FEATURES, passages.ravel())
    }
