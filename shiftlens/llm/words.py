"""Tokenize a batch of texts into words and word n-grams, as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """A tokenized batch of texts, stored as flat arrays."""

    data: np.ndarray  # concatenated text bytes, with a space after each text
    starts: np.ndarray  # byte offset of each word in `data`
    sizes: np.ndarray  # length of each word in bytes
    hashes: np.ndarray
    offsets: np.ndarray  # text `i` spans word indices `offsets[i]:offsets[i + 1]`
    owners: np.ndarray  # index of the text that contains each word

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and hash of each n-gram. N-grams never span texts."""
        return self.spaced_ngrams(range(n))

    def spaced_ngrams(self, pattern: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Like `ngrams`, but for skip-grams at the ascending word offsets in `pattern`.

        Hashes depend only on the selected words, so they match across patterns of equal length.
        """
        count = max(len(self.hashes) - pattern[-1], 0)
        combined = np.zeros(count, np.uint64)
        for shift in pattern:
            combined *= _GOLDEN_GAMMA
            combined += self.hashes[shift : shift + count]
        start_indices = np.flatnonzero(
            self.owners[:count] == self.owners[pattern[-1] :]
        )
        return start_indices, mix64(combined[start_indices])

    def repeated_ngrams(self, n: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that repeats within the same text."""
        start_indices, hashes = self.ngrams(n)
        codes = factorize(hashes + self.owners[start_indices].view(np.uint64))
        repeated_starts = start_indices[np.bincount(codes)[codes] > 1]
        mask = np.zeros(len(self.hashes), bool)
        for shift in range(n):
            mask[repeated_starts + shift] = True
        return mask

    def spelled(self, selection: np.ndarray) -> pa.Array:
        """Return the selected words as an Arrow string array."""
        sizes = self.sizes[selection]
        data = self.data[
            self.starts[selection].repeat(sizes) + positions_in_runs(sizes)
        ]
        return strings_from_bytes(data, counts_to_offsets(sizes))


def split_words(texts: pa.Array) -> Words:
    """Tokenize `texts` on ASCII whitespace."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    byte_offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    data = np.frombuffer(padded.buffers()[2], np.uint8, byte_offsets[-1])
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
    starts = boundaries[0::2].copy()
    sizes = boundaries[1::2] - boundaries[0::2]
    offsets = np.searchsorted(starts, byte_offsets)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return Words(
        data, starts, sizes, _hash_words(data, starts, sizes), offsets, text_indices
    )


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct `n`-word shingle hashes of each ASCII-lowercased text.

    A text with fewer than `n` words forms a single shingle; a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    start_indices, hashes = words.ngrams(n)
    shingles_by_text = np.split(
        hashes, np.searchsorted(start_indices, words.offsets[1:-1])
    )
    for shingles, word_hashes in zip(
        shingles_by_text, np.split(words.hashes, words.offsets[1:-1])
    ):
        if 0 < len(word_hashes) < n:
            shingles = np.array(
                [xxhash.xxh3_64_intdigest(word_hashes.tobytes())], np.uint64
            )
        shingles.sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        yield shingles[is_first]


def strings_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from the bytes in `data`, delimited by `offsets`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return each item's zero-based index within its run: `[2, 3]` gives `[0, 1, 0, 1, 2]`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def _hash_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each word by mixing its 8-byte chunks with their positions and summing the results."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    chunk_counts = (sizes + 7) >> 3
    chunk_offsets = positions_in_runs(chunk_counts) << 3
    remaining_bytes = (np.repeat(sizes, chunk_counts) - chunk_offsets).view(np.uint64)
    excess_bits = (8 - np.minimum(remaining_bytes, 8)) << 3
    chunks = uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets] << excess_bits
    prefix_sums = mix64(chunks + remaining_bytes * _GOLDEN_GAMMA).cumsum()
    return np.diff(prefix_sums[chunk_counts.cumsum() - 1], prepend=np.uint64(0))
