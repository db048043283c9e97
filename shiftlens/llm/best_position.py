"""Best Position Algorithm (Akbarinia, Pacitti and Valduriez, 2007) for top-k search in a segment.

Each term has a posting list sorted by descending impact. A document found in one list is looked up
in all others to compute its score and mark its positions as seen. A list's best position is the end
of its fully seen prefix. Sorted access resumes right after it, so no position is read twice, and
the sum of the impacts at the best positions is an upper bound on any unseen document's score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Lookups are batched to at most this many probes, regardless of query length.
_PROBE_BATCH_SIZE = 2**18


class TopKResult(NamedTuple):
    """A query's top documents in rank order, and the number of documents scored to find them."""

    docs: np.ndarray
    scores: np.ndarray
    scored: int


class ImpactLists:
    """Impact-ordered posting lists with sorted access by position and random access by document."""

    def __init__(self, offsets: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        """Build the index. List `i` is `docs[offsets[i]:offsets[i + 1]]`, in ascending order."""
        list_ids = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
        impact_order = np.lexsort((-impacts, list_ids))
        self._offsets = offsets
        self._docs = docs[impact_order]
        self._impacts = impacts[impact_order]
        # A sentinel larger than every key keeps `searchsorted` results in bounds.
        self._keys = np.append(list_ids << 32 | docs, np.iinfo(np.int64).max)
        self._positions = np.empty_like(impact_order)
        self._positions[impact_order] = np.arange(len(docs))

    def top(
        self, list_ids: np.ndarray, k: int, min_score: int = 1, growth: float = 1.5
    ) -> TopKResult:
        """Return the `k` documents with the highest total impact across the distinct `list_ids`.

        Scores below `min_score` are excluded, and ties go to the lower document id. An unseen
        document could win a tie, so the search stops only once the upper bound is strictly below
        the k-th score. The number of positions read grows by a factor of `growth` each iteration.
        """
        seen_buffer = bytearray(len(self._docs))
        seen = np.frombuffer(seen_buffer, bool)
        cursors = self._offsets[list_ids]
        ends = self._offsets[list_ids + 1]
        docs = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        num_scored = 0
        stride = 1.0
        while len(list_ids):
            positions = cursors[:, None] + np.arange(int(stride))
            positions = positions[positions < ends[:, None]]
            new_docs = np.unique(self._docs[positions[~seen[positions]]])
            batches = np.array_split(
                new_docs, len(new_docs) * len(list_ids) // _PROBE_BATCH_SIZE + 1
            )
            docs = np.append(docs, new_docs)
            scores = np.concatenate(
                [scores, *(self._look_up(batch, list_ids, seen) for batch in batches)]
            )
            docs = docs[scores >= min_score]
            scores = scores[scores >= min_score]
            top_k = np.lexsort((docs, -scores))[:k]
            docs = docs[top_k]
            scores = scores[top_k]
            num_scored = num_scored + len(new_docs)
            if len(top_k) == k:
                min_score = scores[-1]

            remaining_ranges = zip(cursors.tolist(), ends.tolist())
            cursors = np.array(
                [seen_buffer.find(0, start, end) for start, end in remaining_ranges]
            )
            list_ids, ends, cursors = (
                list_ids[cursors >= 0],
                ends[cursors >= 0],
                cursors[cursors >= 0],
            )
            if self._impacts[cursors - 1].sum() < min_score:
                break
            stride *= growth
        return TopKResult(docs, scores, num_scored)

    def _look_up(
        self, docs: np.ndarray, list_ids: np.ndarray, seen: np.ndarray
    ) -> np.ndarray:
        """Score new documents and mark their positions seen. Exhausted lists can't contain them."""
        probes = (list_ids[:, None] << 32 | docs).ravel()
        key_indices = self._keys.searchsorted(probes)
        hits = np.flatnonzero(self._keys[key_indices] == probes)
        positions = self._positions[key_indices[hits]]
        seen[positions] = True
        impacts = np.zeros(len(probes), np.int64)
        impacts[hits] = self._impacts[positions]
        return impacts.reshape(len(list_ids), len(docs)).sum(axis=0)
