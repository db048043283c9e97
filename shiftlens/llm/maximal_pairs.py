"""Find adjacent or overlapping maximal pairs by bottom-up traversal of the LCP interval tree.

Suffixes that share their first `depth` words form an interval of the suffix array, and those
intervals nest as a tree (Abouelhoda, Kurtz and Ohlebusch, 2004). Two suffixes from different
children of an interval differ immediately after `depth` words. If their left contexts (the
preceding words) also differ, they form a maximal pair. Each interval therefore groups its positions
by left context, and pairs are emitted while a child's lists are merged into its parent's.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np

# (position of the first occurrence, distance to the second, match length)
Pair = tuple[int, int, int]


def find_adjacent_or_overlapping_pairs(
    token_ids: np.ndarray, min_span: int
) -> Iterator[Pair]:
    """Yield maximal pairs that start at most their length apart and span at least `min_span`.

    Token ids must be less than `len(token_ids)`. A pair may be omitted if a third occurrence lies
    between its two, since a closer pair covers the same span.
    """
    left_ids = np.append(-1, token_ids[:-1])
    min_depth = (min_span + 1) // 2
    suffixes, same_interval_as_next = _find_left_diverse_suffixes(
        token_ids, left_ids, min_depth
    )
    lcp = _compute_lcp_array(token_ids, suffixes, same_interval_as_next)
    left_words = left_ids.tolist()
    # The stack can grow as long as the text, so leaves are stored as plain integer positions.
    depth_stack: list[int] = []
    subtree_stack: list[_LeftContextLists | int] = []
    for subtree, next_lcp in zip(suffixes.tolist(), lcp):
        while depth_stack and depth_stack[-1] >= next_lcp:
            depth = depth_stack.pop()
            smaller, subtree = sorted((subtree, subtree_stack.pop()), key=_size)
            subtree = (
                _LeftContextLists(subtree, left_words)
                if isinstance(subtree, int)
                else subtree
            )
            new_positions = (
                [smaller] if isinstance(smaller, int) else smaller.positions()
            )
            for first, second in subtree.absorb(new_positions, depth):
                if min_span - depth <= second - first <= depth:
                    yield first, second - first, depth
        if next_lcp:
            depth_stack.append(next_lcp)
            subtree_stack.append(subtree)


def build_suffix_array(token_ids: np.ndarray) -> np.ndarray:
    """Build the suffix array of `token_ids` by prefix doubling."""
    ranks = token_ids.astype(np.int64)
    prefix_length = 1
    while True:
        keys = ranks * (len(token_ids) + 1)
        keys[:-prefix_length] += ranks[prefix_length:] + 1
        order = keys.argsort()
        differs = np.diff(keys[order]) > 0
        if differs.all():
            return order
        ranks[order] = np.append(0, differs.cumsum())
        prefix_length *= 2


class _LeftContextLists:
    """Sorted position lists of an LCP interval, indexed by zone and then by left context.

    A zone is a range of text positions about as wide as the interval's depth. Occurrences that
    close together overlap, which allows only a few distinct left contexts, so pairing a position
    takes constant work no matter how many contexts the whole interval has. Merges are always
    small-to-large.
    """

    __slots__ = ("size", "_left_words", "_zone_bits", "_zones")

    def __init__(self, position: int, left_words: list[int]):
        self.size = 1
        self._left_words = left_words
        self._zone_bits = 0
        self._zones = {position: {left_words[position]: [position]}}

    def positions(self) -> list[int]:
        """Return all positions in ascending order."""
        return sorted(
            pos
            for zone in self._zones.values()
            for group in zone.values()
            for pos in group
        )

    def absorb(self, new_positions: list[int], depth: int) -> list[tuple[int, int]]:
        """Merge a sibling's positions and return the candidate pairs.

        Each new position is paired with its nearest neighbors in every other nearby left context.
        """
        if depth.bit_length() != self._zone_bits:
            self._narrow_zones(depth.bit_length())
        pairs = []
        for position in new_positions:
            zone = position >> self._zone_bits
            for by_left_word in filter(
                None, map(self._zones.get, (zone - 1, zone, zone + 1))
            ):
                for word, positions in by_left_word.items():
                    if word != self._left_words[position]:
                        i = bisect(positions, position)
                        pairs += [
                            (before, position)
                            for before in positions[max(i - 1, 0) : i]
                        ]
                        pairs += [(position, after) for after in positions[i : i + 1]]
        for position in new_positions:
            by_left_word = self._zones.setdefault(position >> self._zone_bits, {})
            insort(by_left_word.setdefault(self._left_words[position], []), position)
        self.size += len(new_positions)
        return pairs

    def _narrow_zones(self, bits: int) -> None:
        """Split the lists into zones of width `2 ** bits`.

        Interval depth decreases towards the root, so zones never need to be merged.
        """
        zones: dict[int, dict[int, list[int]]] = {}
        for by_left_word in self._zones.values():
            for word, positions in by_left_word.items():
                start = 0
                while start < len(positions):
                    zone = positions[start] >> bits
                    stop = bisect(positions, ((zone + 1) << bits) - 1, start)
                    zones.setdefault(zone, {})[word], start = (
                        positions[start:stop],
                        stop,
                    )
        self._zones, self._zone_bits = zones, bits


def _size(part: _LeftContextLists | int) -> int:
    return 1 if isinstance(part, int) else part.size


def _find_left_diverse_suffixes(
    token_ids: np.ndarray, left_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes of the intervals at `depth` that have multiple left contexts.

    Only these intervals can contain a maximal pair. Also returns a mask of the suffixes that are
    in the same interval as the next one.
    """
    order = build_suffix_array(token_ids)
    padded = np.append(token_ids, np.full(depth, -1))
    same_interval_as_next = np.arange(len(order)) < len(order) - 1
    for offset in range(depth):
        same_interval_as_next[:-1] &= np.diff(padded[order + offset]) == 0
    interval_ids = np.cumsum(~same_interval_as_next) - ~same_interval_as_next
    is_diverse = np.zeros(len(order), bool)
    is_diverse[
        interval_ids[:-1][same_interval_as_next[:-1] & (np.diff(left_ids[order]) != 0)]
    ] = True
    return (
        order[is_diverse[interval_ids]],
        same_interval_as_next[is_diverse[interval_ids]],
    )


def _compute_lcp_array(
    token_ids: np.ndarray, suffixes: np.ndarray, same_interval_as_next: np.ndarray
) -> list[int]:
    """Return each suffix's common prefix length with the next, or 0 at the end of its interval.

    In text order, the LCP decreases by at most the distance advanced (Kasai et al., 2001).
    """
    tokens = [*token_ids.tolist(), -1]
    starts = suffixes.tolist()
    lcp = [0] * len(suffixes)
    ranks = np.flatnonzero(same_interval_as_next)
    match_end = 0
    for rank in ranks[suffixes[ranks].argsort()].tolist():
        start = starts[rank]
        offset = starts[rank + 1] - starts[rank]
        match_end = max(match_end, start)
        while tokens[match_end] == tokens[match_end + offset]:
            match_end += 1
        lcp[rank] = match_end - start
    return lcp
