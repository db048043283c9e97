"""Detect and collapse periodic runs (tandem repeats), common in generated and scraped text.

A run is a word sequence that repeats with some minimal period, is at least two periods long, and
cannot be extended with that period. Runs are exactly the maximal pairs whose occurrences are
adjacent or overlap, so `maximal_pairs` finds all of them. Texts are processed independently, with
no shuffle. Memory is linear in text length, and time is linear up to logarithmic factors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, col, struct, transform, when

from shiftlens.llm.maximal_pairs import find_adjacent_or_overlapping_pairs
from shiftlens.llm.texts import map_texts
from shiftlens.llm.words import (
    Words,
    factorize,
    strings_from_bytes,
    counts_to_offsets,
    split_words,
)

MIN_RUN_WORDS = 12

_RUN_SCHEMA = pa.schema(
    {"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "runs": pa.list_(pa.struct(_RUN_SCHEMA)),
        "n_dropped": pa.int64(),
        "collapsed_text": pa.string(),
    }
)


def find_runs(
    docs: DataFrame,
    min_words: int = MIN_RUN_WORDS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_words`, `runs` of at least `min_words` words, and collapsed text.

    Each run has a `start` (0-based word index), a `length` and a minimal `period`. Runs are sorted
    by start, then period, and may overlap. Word comparison is exact and case-sensitive.
    `collapsed_text` omits the `n_dropped` words that fall after the first period of any run, along
    with their preceding whitespace, and is otherwise unchanged.

    Null or empty texts have no words or runs and collapse to an empty string. Long texts are not
    truncated. The output has one row per input row, including duplicates and null ids. Other
    columns are ignored.
    """
    runs_df = docs.select(
        struct(id_column).alias("row"), _found(text_column, min_words)
    )
    return runs_df.select("row.*", "found.*")


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, *, text_column: str = "text"
) -> DataFrame:
    """Replace each text containing a run with its collapsed form, keeping all rows and columns."""
    runs_df = docs.select(struct("*").alias("row"), _found(text_column, min_words))
    collapsed = col("row").withField(text_column, col("found.collapsed_text"))
    row = when(col("found.n_dropped") > 0, collapsed).otherwise(col("row"))
    return runs_df.select(row.alias("row")).select("row.*")


def longest_run(runs: Column | str) -> Column:
    """Return the longest run in `runs`, or null if there are none. Ties go to the first run."""
    longest = array_min(
        transform(runs, lambda run: struct(-run["length"], run.alias("run")))
    )
    return longest["run"]


def _found(text_column: str, min_words: int) -> Column:
    if min_words < 2:
        raise ValueError("A run has at least two words")
    return map_texts(
        lambda texts: _find_runs_in_batch(texts, min_words), text_column, _RESULT_SCHEMA
    ).alias("found")


def _find_runs_in_batch(texts: pa.Array, min_words: int) -> dict:
    words = split_words(texts)
    starts, periods, lengths = _runs(words, min_words)
    drop_indices = np.flatnonzero(
        _build_range_mask(starts + periods, starts + lengths, len(words.hashes))
    )
    columns = [starts - words.offsets[words.owners[starts]], lengths, periods]
    runs = pa.record_batch(columns, schema=_RUN_SCHEMA).to_struct_array()
    return {
        "n_words": np.diff(words.offsets),
        "runs": pa.ListArray.from_arrays(starts.searchsorted(words.offsets), runs),
        "n_dropped": np.diff(drop_indices.searchsorted(words.offsets)),
        "collapsed_text": _remove_words(texts, words, drop_indices),
    }


def _runs(words: Words, min_words: int) -> np.ndarray:
    """Return the starts (indices into `words`), periods and lengths of all runs, in that order.

    Every word of a run belongs to an n-gram of half `min_words` that repeats within its text. Only
    segments of such words go into the suffix array, each with distinct codes so that no pair
    matches across segments.
    """
    positions = np.flatnonzero(words.repeated_ngrams((min_words + 1) // 2))
    segment_ids = np.cumsum(np.diff(positions + words.owners[positions], prepend=0) > 1)
    word_ids = words.spelled(positions).dictionary_encode().indices.to_numpy()
    codes = factorize(segment_ids * len(positions) + word_ids)
    periods: dict[tuple[int, int], int] = {}
    for start, distance, length in find_adjacent_or_overlapping_pairs(codes, min_words):
        span = start, distance + length
        periods[span] = min(distance, periods.get(span, distance))
    runs = sorted(
        (positions[start], period, length)
        for (start, length), period in periods.items()
    )
    return np.array(runs, np.int64).reshape(-1, 3).T.copy()


def _build_range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true within any `[start, end)` range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return deltas.cumsum(dtype=np.int32, out=deltas)[:-1] > 0


def _remove_words(texts: pa.Array, words: Words, drop_indices: np.ndarray) -> pa.Array:
    """Remove the given words and their preceding whitespace. None may be a text's first word."""
    if not len(drop_indices):
        return texts
    ends = words.starts + words.sizes
    sizes = pc.binary_length(texts).to_numpy()
    keep_mask = ~_build_range_mask(
        ends[drop_indices - 1], ends[drop_indices], len(words.data)
    )
    keep_mask[(sizes + 1).cumsum() - 1] = False
    removed_bytes = np.bincount(
        words.owners[drop_indices],
        ends[drop_indices] - ends[drop_indices - 1],
        len(texts),
    )
    return strings_from_bytes(
        words.data[keep_mask], counts_to_offsets(sizes - removed_bytes.astype(np.int64))
    )
