"""Vectorized Smith-Waterman local alignment for batches of short word sequence pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MATCH, MISMATCH, GAP = 2, -1, -1

ALIGNMENT_SCHEMA = pa.schema(
    {"points": pa.int32(), "start": pa.int32(), "end": pa.int32()}
)

# Each DP cell is packed as `score * MAX_PASSAGE_WORDS + start`. Taking the maximum of two cells
# therefore propagates the alignment's start position, so no traceback is needed.
MAX_PASSAGE_WORDS = 2**13

_PAIR_BATCH_SIZE = 256


def align(queries: pa.ListArray, passages: pa.ListArray) -> pa.StructArray:
    """Return each pair's best local alignment: score (`points`) and passage `start` and `end`.

    Words are non-negative integer ids, and passages must be shorter than `MAX_PASSAGE_WORDS`.
    `end` is exclusive. Ties are broken by latest start, then earliest end.
    """
    results = [np.empty((3, 0), np.int32)]
    for start in range(0, len(queries), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        results.append(
            _align_batch(
                _pad_sequences(queries[batch], -1), _pad_sequences(passages[batch], -2)
            )
        )
    return pa.record_batch(
        list(np.hstack(results)), schema=ALIGNMENT_SCHEMA
    ).to_struct_array()


def _align_batch(queries: np.ndarray, passages: np.ndarray) -> np.ndarray:
    match, mismatch, gap = (
        np.int32(score * MAX_PASSAGE_WORDS) for score in (MATCH, MISMATCH, GAP)
    )
    initial_row = np.arange(passages.shape[1] + 1, dtype=np.int32)
    gap_penalties = initial_row * gap
    row = np.tile(initial_row, (len(passages), 1))
    best = np.zeros_like(row)
    for word in queries.T:
        diagonal = row[:, :-1] + np.where(passages == word[:, None], match, mismatch)
        row = np.maximum(row + gap, initial_row)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        # The gap penalty is linear, so a cumulative maximum handles skipped passage words.
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, row, out=best)
    scores, starts = np.divmod(best.max(axis=1), MAX_PASSAGE_WORDS)
    return np.array([scores, starts, best.argmax(axis=1)], np.int32) * (scores > 0)


def _pad_sequences(sequences: pa.ListArray, pad_value: int) -> np.ndarray:
    lengths = sequences.value_lengths().to_numpy()
    padded = np.full((len(sequences), lengths.max()), pad_value, np.int32)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
        sequences.flatten().to_numpy()
    )
    return padded
