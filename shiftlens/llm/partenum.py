"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for the shingle sets of a corpus.

Similar sets have a small Hamming distance. For each band of set sizes, the shingle hash space is
split into enough parts that some part contains at most one differing shingle. Each part is split
into cells, and every leave-one-out subset of its cells yields a signature: a hash of the set's
shingles in those cells. The subset that excludes the difference is identical for both sets.

Signatures of empty cells or boilerplate are shared by very many sets. To avoid them, the scheme
uses more parts than the guarantee requires, counts signature frequencies across the corpus, and
applies prefix filtering: each set keeps only its rarest signatures, one more than its differences
from a similar set could invalidate. Two similar sets thus both keep their rarest shared signature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shiftlens.llm.texts import (
    iter_text_chunks,
    limit_arrow_batches,
    text_key,
    sanitize_text,
)
from shiftlens.llm.words import counts_to_offsets, mix64, shingle_sets

# Distinct texts are hash-partitioned into batches of this size, identified by the `lot` column.
# A task holds one batch in memory at a time.
_BATCH_BYTES = 8 * 2**20
_ROW_BYTES = 256

# Extra parts beyond what the guarantee requires, so a set can drop its most frequent signatures.
_EXTRA_PARTS_RATIO = 0.1
_EXTRA_PARTS = 12

# Sentinel count for signatures of empty cells, which are too frequent to be worth counting.
_MAX_COUNT = 2**31 - 1

# A bitmap over these low bits of the shared signatures rejects most texts before any count lookup.
_PREFILTER_MASK = 2**21 - 1

# Signatures are shuffled as one row per (batch, bucket), each truncated to a 32-bit tag.
_SIGNATURE_COUNTS_SCHEMA = pa.schema(
    {
        "lot": pa.int64(),
        "bucket": pa.int64(),
        "tags": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
    }
)
_SIGNATURE_SET_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "node": pa.int64(),
        "n_shingles": pa.int64(),
        "shingles": pa.list_(pa.int64()),
        "signatures": pa.list_(pa.int64()),
    }
)


class BandSignatures(NamedTuple):
    """A set's signatures in one size band, with a row per part and a column per subset of cells."""

    values: np.ndarray
    filled: np.ndarray  # whether the signature's cells contain any shingle
    max_distance: int  # maximum Hamming distance to a similar set in this band


@dataclass(frozen=True)
class PartEnum:
    """PartEnum scheme for `shingle_words`-word shingles and Jaccard threshold `percent` / 100."""

    shingle_words: int = 5
    percent: int = 75
    cells_per_part: int = 3
    _layouts: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.cells_per_part < 2
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"{self} needs a word, two cells and a percentage from 1 to 100"
            )

    def shingle_sets(self, texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        for chunk in iter_text_chunks(texts.chunks):
            yield from shingle_sets(chunk, self.shingle_words)

    def signatures(self, shingles: np.ndarray) -> Iterator[BandSignatures]:
        """Yield a set's signatures for every size band in which it could match a similar set.

        Band `b` covers sizes in `(2 ** (b - 1), 2 ** b]`, and two sets are compared in the band
        of the larger one.
        """
        size = len(shingles)
        if not size:
            return
        max_match_size = size * 100 // self.percent
        prefix_sums = np.zeros(size + 1, np.uint64)
        shingles.cumsum(out=prefix_sums[1:])
        for band in range(
            (size - 1).bit_length(), (max_match_size - 1).bit_length() + 1
        ):
            cell_ends, subsets, salts = self._layout(band)
            cell_sums = prefix_sums[shingles.searchsorted(cell_ends, side="right")]
            cell_sums[1:] -= cell_sums[:-1].copy()
            subset_sums = cell_sums.reshape(-1, self.cells_per_part) @ subsets
            max_distance = self._max_distance(size, min(max_match_size, 2**band))
            yield BandSignatures(
                mix64(subset_sums + salts), subset_sums != 0, max_distance
            )

    def _max_distance(self, size: int, other_size: int) -> int:
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _layout(self, band: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a band's inclusive cell upper bounds, cell-subset matrix and signature salts."""
        if band not in self._layouts:
            min_parts = self._max_distance(2**band, 2**band) // 2 + 1
            n_parts = min_parts + int(min_parts * _EXTRA_PARTS_RATIO) + _EXTRA_PARTS
            n_cells = n_parts * self.cells_per_part
            cell_ids = np.arange(1, n_cells + 1, dtype=np.uint64)
            cell_ends = cell_ids * np.uint64((2**64 - 1) // n_cells)
            cell_ends[-1] = 2**64 - 1
            cells = range(self.cells_per_part)
            combos = list(combinations(cells, self.cells_per_part - 1))
            subsets = np.array(
                [[cell in subset for subset in combos] for cell in cells], np.uint64
            )
            salts = mix64(cell_ids + np.uint64(band << 48)).reshape(n_parts, -1)
            self._layouts[band] = cell_ends, subsets, salts
        return self._layouts[band]


def build_signature_sets(
    docs: DataFrame, text_column: str, scheme: PartEnum
) -> DataFrame:
    """Return one row per distinct text, with its `key`, `node` id and `n_shingles`.

    Near-duplicate candidates also have their `shingles` and rarest shared `signatures`; both are
    null for all other texts. Texts with more frequent signatures get lower node ids, so the lowest
    id in a cluster of edited copies is the one closest to the original.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(sanitize_text(text_column).alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_batches = max(n_partitions, total_bytes // _BATCH_BYTES + 1)
    # Exact duplicates are removed map-side, before the shuffle, so they cannot skew a batch.
    batches = (
        texts.groupBy(pmod(xxhash64("text"), lit(n_batches)).alias("lot"))
        .agg(explode(collect_set("text")).alias("text"))
        .withColumn("key", text_key("text"))
        .groupBy("lot")
    )

    def count_signatures(batch: pa.Table) -> pa.Table:
        return _count_batch_signatures(batch, scheme, n_batches)

    def compute_signatures(batch: pa.Table, shared_counts: pa.Table) -> pa.Table:
        return _compute_batch_signatures(batch, shared_counts, scheme, n_batches)

    totals = (
        batches.applyInArrow(
            count_signatures, from_arrow_schema(_SIGNATURE_COUNTS_SCHEMA)
        )
        .groupBy("bucket")
        .applyInArrow(
            _aggregate_shared_counts, from_arrow_schema(_SIGNATURE_COUNTS_SCHEMA)
        )
    )
    return batches.cogroup(totals.groupBy("lot")).applyInArrow(
        compute_signatures, from_arrow_schema(_SIGNATURE_SET_SCHEMA)
    )


def select_rarest_shared_signatures(
    band: BandSignatures, counts: np.ndarray
) -> np.ndarray:
    """Select the rarest signatures by document frequency, excluding those unique to one text.

    One differing shingle invalidates all but one of a part's signatures, and it takes two to
    invalidate them all.
    """
    is_unique = counts == 1
    if _is_isolated(band, is_unique):
        return np.empty(0, np.uint64)
    ranks = (
        np.lexsort((band.values.ravel(), counts.ravel()))
        .argsort()
        .reshape(counts.shape)
    )
    rank_cutoffs = np.sort(np.concatenate([ranks.min(axis=1), ranks.max(axis=1)]))
    return band.values[(ranks <= rank_cutoffs[band.max_distance]) & ~is_unique]


def _is_isolated(band: BandSignatures, is_unique: np.ndarray) -> bool:
    """Check whether a set's unique signatures put it beyond `max_distance` of every other set."""
    unique_per_part = is_unique @ np.ones(is_unique.shape[1], np.uint8)
    n_any_unique = np.count_nonzero(unique_per_part)
    n_all_unique = np.count_nonzero(unique_per_part == is_unique.shape[1])
    return n_any_unique + n_all_unique > band.max_distance


def _compute_counter_keys(signatures: np.ndarray, n_buckets: int) -> np.ndarray:
    """Reduce each signature to a counter key made of a bucket id and a 32-bit tag.

    Keys may collide. That only affects which signatures are considered rare, and it does so
    consistently for all sets.
    """
    return (signatures % np.uint64(n_buckets << 32)).view(np.int64)


def _count_batch_signatures(
    batch: pa.Table, scheme: PartEnum, n_buckets: int
) -> pa.Table:
    """Pre-aggregate a batch's signature counts, so even a hot key is shuffled once per batch."""
    signatures = [
        band.values[band.filled]
        for shingles in scheme.shingle_sets(batch["text"])
        for band in scheme.signatures(shingles)
    ]
    if not signatures:
        return _SIGNATURE_COUNTS_SCHEMA.empty_table()
    counter_keys, counts = np.unique(
        _compute_counter_keys(np.concatenate(signatures), n_buckets), return_counts=True
    )
    starts = np.flatnonzero(np.diff(counter_keys >> 32, prepend=-1))
    offsets = np.append(starts, len(counter_keys))
    columns = [
        np.full(len(starts), batch["lot"][0].as_py()),
        counter_keys[starts] >> 32,
        pa.ListArray.from_arrays(offsets, counter_keys.astype(np.int32)),
        pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    ]
    return pa.table(columns, schema=_SIGNATURE_COUNTS_SCHEMA)


def _aggregate_shared_counts(bucket: pa.Table) -> pa.Table:
    """Replace each batch's partial counts with corpus-wide totals, keeping only those above one."""
    tags, counts = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("tags", "counts")
    )
    # Most tags occur once, so sorting finds the duplicates faster than a hash table of all tags.
    sorted_tags = np.sort(tags)
    duplicate_tags = np.concatenate(
        [sorted_tags[1:][sorted_tags[1:] == sorted_tags[:-1]], tags[counts > 1]]
    )
    matches = pc.index_in(tags, pa.array(duplicate_tags))
    is_shared = matches.is_valid().to_numpy(False)
    tag_indices = matches.drop_null().to_numpy()
    totals = np.minimum(np.bincount(tag_indices, counts[is_shared]), _MAX_COUNT).astype(
        np.int32
    )[tag_indices]
    offsets = counts_to_offsets(is_shared)[
        counts_to_offsets(pc.list_value_length(bucket["tags"]).to_numpy())
    ]
    list_columns = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (tags[is_shared], totals)
    )
    shared_counts = pa.table(
        [bucket["lot"], bucket["bucket"], *list_columns],
        schema=_SIGNATURE_COUNTS_SCHEMA,
    )
    return shared_counts.filter(np.diff(offsets) > 0)


def _compute_batch_signatures(
    batch: pa.Table, shared_counts: pa.Table, scheme: PartEnum, n_buckets: int
) -> pa.Table:
    shared_counts = shared_counts.sort_by("bucket")
    tags, totals = (
        pc.list_flatten(shared_counts[name]).to_numpy() for name in ("tags", "counts")
    )
    bucket_ids = np.repeat(
        shared_counts["bucket"].to_numpy(),
        pc.list_value_length(shared_counts["tags"]).to_numpy(),
    )
    # Append a sentinel larger than any counter key to keep binary search results in bounds.
    shared_keys = np.append(bucket_ids << 32 | tags.view(np.uint32), n_buckets << 32)
    totals = np.append(totals, 1)
    may_be_shared = np.zeros(_PREFILTER_MASK + 1, bool)
    may_be_shared[tags & _PREFILTER_MASK] = True

    def lookup_counts(band: BandSignatures) -> np.ndarray:
        counter_keys = _compute_counter_keys(band.values, n_buckets)
        indices = shared_keys.searchsorted(counter_keys)
        counts = np.where(shared_keys[indices] == counter_keys, totals[indices], 1)
        return np.where(band.filled, counts, _MAX_COUNT)

    first_text_id = batch["lot"][0].as_py() << 24
    rows = []
    for text_id, shingles in enumerate(
        scheme.shingle_sets(batch["text"]), first_text_id
    ):
        band_counts = [
            (band, lookup_counts(band))
            for band in scheme.signatures(shingles)
            if not _is_isolated(
                band, band.filled & ~may_be_shared[band.values & _PREFILTER_MASK]
            )
        ]
        selected_signatures = [
            select_rarest_shared_signatures(band, counts)
            for band, counts in band_counts
        ]
        if any(map(len, selected_signatures)):
            band, counts = band_counts[0]
            rarity = 1023 - int(32 * np.log2(counts[band.filled]).mean())
            arrays = shingles.view(np.int64), np.concatenate(selected_signatures).view(
                np.int64
            )
            rows.append((rarity << 53 | text_id, len(shingles), *arrays))
        else:
            rows.append((text_id, len(shingles), None, None))
    return pa.table(
        [batch["key"], *map(list, zip(*rows))], schema=_SIGNATURE_SET_SCHEMA
    )
