"""MinHash signatures (Broder, 1997), with LSH banding and filtering derived from a threshold.

Under a random hash function, two sets have the same minimum with a probability equal to their
Jaccard similarity. A signature stores one byte of the minimum under each of many functions from the
multiply-shift family (Dietzfelbinger et al., 1997; Li and König, 2010).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, size, substring, xxhash64

from shiftlens.llm.words import counts_to_offsets, mix64


@dataclass(frozen=True)
class MinHash:
    """MinHash scheme for `shingle_words`-word shingles and a Jaccard threshold of `percent` / 100.

    Uses the longest bands and the strictest signature filter that each keep the false negative
    rate at or below `miss_rate` for a pair at the threshold. More similar pairs are less likely
    to be missed.
    """

    shingle_words: int = 5
    percent: int = 75
    hashes: int = 448
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                f"{self} needs a word, a percentage from 1 to 100 and a rate below 1"
            )
        if self.band_miss_rate(1) > self.miss_rate:
            raise ValueError(f"{self} has too few hashes for its miss rate")

    @property
    def band_length(self) -> int:
        """Number of MinHash values per LSH band."""
        lengths = range(1, self.hashes + 1)
        return max(
            length
            for length in lengths
            if self.band_miss_rate(length) <= self.miss_rate
        )

    @property
    def min_agreement(self) -> int:
        """Number of matching MinHash values required before two sets are compared exactly."""
        if self.percent == 100:
            return self.hashes
        n = self.hashes
        log_p = math.log(self.percent / 100)
        log_q = math.log1p(-self.percent / 100)
        log_pmf = (
            math.log(math.comb(n, k)) + k * log_p + (n - k) * log_q for k in range(n)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(map(math.exp, log_pmf)))

    def band_miss_rate(self, length: int) -> float:
        """Return the probability that a pair at the threshold matches in no band of this length."""
        return (1 - (self.percent / 100) ** length) ** (self.hashes // length)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature row of `hashes` bytes per non-empty set of shingle hashes."""
        seeds = np.arange(1, self.hashes + 1, dtype=np.uint64) + np.uint64(
            self.seed << 32
        )
        multipliers = mix64(seeds).astype(np.uint32) | 1
        values = np.concatenate([np.empty(0, np.uint64), *sets]).astype(np.uint32)
        starts = counts_to_offsets(list(map(len, sets)))[:-1]
        hashed = np.empty_like(values)
        min_hashes = np.empty((self.hashes, len(sets)), np.uint32)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=hashed), starts, out=row
            )
        return mix64(min_hashes.T.astype(np.uint64, order="C")).astype(np.uint8)

    def bucket(self, signature_column: str, band: Column) -> Column:
        """Hash one band of a signature to its LSH bucket key."""
        length = self.band_length
        return xxhash64(band, substring(signature_column, band * length + 1, length))

    def bands(self) -> Column:
        """Return an array column of all band indices."""
        return sequence(lit(0), lit(self.hashes // self.band_length - 1))

    def agree(self, left: str, right: str) -> Column:
        """Check whether two signature columns match in at least `min_agreement` positions."""
        positions = sequence(lit(1), lit(self.hashes))
        matches = F.filter(
            positions, lambda i: substring(left, i, 1) == substring(right, i, 1)
        )
        return size(matches) >= self.min_agreement
