"""A blocked Bloom filter over 64-bit hashes, built by an aggregation and probed in tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, shiftright

from shiftlens.llm.texts import map_batches
from shiftlens.operators.grouping import bit_set

MAX_FILTER_BYTES = 64 * 2**20

# A block is one cache line of eight 64-bit words. Each key sets one bit per word.
_BLOCK_WORDS = 8
_BLOCK_BYTES = 64


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter with no false negatives and a low false positive rate."""

    blocks: Broadcast

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        blocks = self.blocks.value
        hashes = hashes.view(np.int64)
        mask = np.zeros(len(hashes), bool)
        candidates = np.arange(len(hashes))
        block_ids = hashes % len(blocks)
        for word in range(_BLOCK_WORDS):
            bit = (hashes >> 6 * word) & 63
            hits = np.flatnonzero((blocks[block_ids, word] >> bit) & 1)
            candidates = candidates[hits]
            block_ids = block_ids[hits]
            hashes = hashes[hits]
        mask[candidates] = True
        return mask


def build_bloom_filter(
    keys: DataFrame,
    hash_col: Column,
    *,
    bits_per_key: int = 16,
    max_bytes: int = MAX_FILTER_BYTES,
) -> BloomFilter:
    """Build a Bloom filter over `keys` from `hash_col`, a column of non-null 64-bit hashes.

    Only the filter is collected to the driver, and it never exceeds `max_bytes`. Beyond that
    capacity, the false positive rate rises but there are still no false negatives.
    """
    num_bytes = min(keys.count() * bits_per_key // 8, max_bytes)
    # An odd block count keeps a key's block index independent of the bits it sets in that block.
    num_blocks = max(num_bytes // _BLOCK_BYTES - 1, 0) | 1
    word_aggs = [
        bit_set(shiftright(hash_col, 6 * word).bitwiseAND(63).cast("int")).alias(
            f"word_{word}"
        )
        for word in range(_BLOCK_WORDS)
    ]
    block_table = (
        keys.groupBy(pmod(hash_col, lit(num_blocks)).alias("block"))
        .agg(*word_aggs)
        .toArrow()
    )
    blocks = np.zeros((num_blocks, _BLOCK_WORDS), np.int64)
    for word, bits in enumerate(block_table.columns[1:]):
        blocks[block_table["block"].to_numpy(), word] = bits.to_numpy()
    return BloomFilter(keys.sparkSession.sparkContext.broadcast(blocks))


def might_contain(bloom: BloomFilter, hash_col: Column) -> Column:
    """True if the filter may contain the non-null 64-bit hash."""

    def probe(batches):
        return (pa.array(bloom.passes(hashes.to_numpy())) for hashes in batches)

    return map_batches(probe, hash_col, pa.bool_())
