"""Detect exact and near-duplicate test items in training documents with seed-and-extend matching.

A seed is a short word n-gram from a test item. Corpus passages are joined to items on their seeds,
and each candidate pair is scored with Smith-Waterman alignment. One rare seed is enough to form a
candidate. Common seeds must jointly cover part of the item, which holds for a copy but not for a
stock phrase, so no copies are missed as the corpus grows and more seeds become common.

Matching ignores case and punctuation. Only passages with seeds are shuffled, and the items need not
fit in memory: tasks get size-bounded Bloom filters of the seeds, and joins do the exact matching.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shiftlens.llm.alignment import ALIGNMENT_SCHEMA, MATCH, align
from shiftlens.llm.bloom import BloomFilter, build_bloom_filter
from shiftlens.llm.texts import map_batches, map_texts, text_key
from shiftlens.llm.words import (
    Words,
    counts_to_offsets,
    positions_in_runs,
    mix64,
    split_words,
)
from shiftlens.operators.grouping import keep_first
from shiftlens.operators.joins import lookup
from shiftlens.workspace import materialize_as_table

_NON_WORD_PATTERN = r"[^\pL\pN\pM \n]+"

# In scripts that are written without spaces, each character counts as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)

# Number of context words on each side of a seed.
_CONTEXT_WORDS = 2

# How far a passage extends beyond its seeds, in chunk lengths; enough to fit any good alignment.
_WINDOW_RADIUS = 2

# Seed coverage of a chunk is stored in a 64-bit mask, one bit per word.
_MAX_CHUNK_WORDS = 64

SeedShapes = list[tuple[int, ...]]


@dataclass(frozen=True)
class MatchConfig:
    """Seed selection settings and match thresholds.

    A seed's spread is the number of item chunks containing it, plus its corpus frequency divided by
    its frequency in its most common context. Stock phrases and question templates have high spread.
    A leaked item has low spread however often it is duplicated, since the copies share a context.
    """

    seed_words: int = 3
    # Maximum spread of a rare seed.
    max_spread: float = 20
    # Common seeds in a passage must jointly cover both this count and this share of chunk words.
    min_covered_words: int = 6
    min_covered_share: float = 0.2
    # Longer items are split into chunks of this length with 50% overlap.
    piece_words: int = 64
    # A match needs this fraction of an exact match's alignment score, and at least the score of
    # `min_words` matching words (or of all its words, for a shorter item).
    min_score: float = 0.5
    min_words: int = 8

    def __post_init__(self):
        if not 0 < self.seed_words < self.piece_words <= _MAX_CHUNK_WORDS:
            raise ValueError(
                f"{self} needs pieces longer than a seed, up to {_MAX_CHUNK_WORDS}"
            )

    def shapes(self) -> SeedShapes:
        """Return the word offsets of each seed shape: n-gram, (n+1)-gram and gapped (n+1)-gram.

        The last two match each other, so they tolerate a one-word substitution, insertion or
        deletion in the middle.
        """
        offsets = tuple(range(self.seed_words + 1))
        gap = (self.seed_words + 1) // 2
        return [
            offsets[:-1],
            offsets,
            tuple(offset + (offset >= gap) for offset in offsets),
        ]


def detect_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag whether each row of `docs` is `contaminated` by `items` (`item_id`, `text`).

    `n_items` is the number of matching items. The best match is reported with its `item_id`, its
    `score` (up to 1 for an exact copy), and its span from `start_word` to `end_word` (exclusive).
    Ties are broken by smallest item id, then earliest position. Duplicate items count once, under
    the smallest id. Clean rows have 0 items, a score of 0 and nulls in the other match columns.

    Null and empty texts are clean, and null and empty items match nothing. Items with `min_words`
    words or fewer, including single words, require an exact match. In scripts without spaces, each
    character is a word. Long texts are not truncated. Duplicate rows and rows with null ids each
    produce an output row. If `items` is empty, all rows are clean; if `docs` is empty, so is the
    result. Extra columns are ignored.
    """
    keyed_docs = docs.select(
        struct(id_column).alias("row"), text_key(text_column).alias("key")
    )
    matches = _find_contamination_by_text(docs, items, config, text_column)
    return lookup(keyed_docs, matches, ["key"], spread_by=["row"]).select(
        "row.*",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        zeroifnull("best.score").alias("score"),
        "best.start_word",
        "best.end_word",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `detect_contamination` considers clean, keeping all columns."""
    keyed_docs = docs.select(
        struct("*").alias("row"), text_key(text_column).alias("key")
    )
    matches = _find_contamination_by_text(docs, items, config, text_column).select(
        "key"
    )
    return lookup(
        keyed_docs, matches, ["key"], "anti", spread_by=[f"row.{id_column}"]
    ).select("row.*")


def _find_contamination_by_text(
    docs: DataFrame, items: DataFrame, config: MatchConfig, text_column: str
) -> DataFrame:
    """Return `n_items` and the `best` match for each contaminated text `key`."""
    chunks = materialize_as_table(_chunk_items(items, config))
    short_lengths = chunks.select(size("words").alias("n")).filter(
        col("n") < config.seed_words
    )
    shapes = config.shapes() + [
        tuple(range(row.n)) for row in short_lengths.distinct().collect()
    ]
    seeds = materialize_as_table(
        _compute_seed_weights(docs, chunks, config, shapes, text_column)
    )
    passages = materialize_as_table(
        _find_candidate_passages(docs, seeds, config, shapes, text_column)
    )

    passage_keys = ["key", "stretch"]
    passage_seeds = passages.select(*passage_keys, explode("seeds").alias("seed"))
    is_covered = bit_count(bit_or("mask")) >= F.min("needed")
    pairs = (
        lookup(passage_seeds, seeds, ["seed"], "inner", spread_by=passage_keys)
        .groupBy(*passage_keys, "piece")
        .agg(is_covered.alias("is_covered"))
        .filter("is_covered")
    )
    chunk_words = chunks.select("piece", "item_id", col("words").alias("piece_words"))
    pairs = materialize_as_table(
        lookup(pairs, chunk_words, ["piece"], spread_by=passage_keys)
    )
    aligned = pairs.join(passages, passage_keys).withColumn(
        "found", _align_columns("piece_words", "words")
    )

    raw_score = col("found.points")
    chunk_length = size("piece_words")
    score = raw_score / (MATCH * chunk_length)
    is_long_enough = raw_score >= MATCH * least(chunk_length, lit(config.min_words))
    match = struct(
        (1 - score).alias("shortfall"),
        "item_id",
        (col("first_word") + col("found.start")).alias("start_word"),
        (col("first_word") + col("found.end")).alias("end_word"),
        score.alias("score"),
    )
    return materialize_as_table(
        aligned.filter((score >= config.min_score) & is_long_enough)
        .groupBy("key", "item_id")
        .agg(F.min(match).alias("best"))
        .groupBy("key")
        .agg(count("*").alias("n_items"), F.min("best").alias("best"))
    )


def _chunk_items(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Split items into deduplicated chunks, keyed by `piece`.

    Each row has the chunk's `item_id`, `words`, `seeds` and seed coverage `masks`. A chunk shorter
    than a seed is used whole as its only seed.
    """
    shapes = config.shapes() + [tuple(range(n)) for n in range(1, config.seed_words)]

    def split_into_chunks(words: Words) -> tuple[np.ndarray, list]:
        lengths = np.diff(words.offsets)
        stride = config.piece_words // 2
        last_starts = np.maximum(lengths - config.piece_words, 0)
        chunk_counts = np.where(lengths > 0, -(-last_starts // stride) + 1, 0)
        text_ids = np.arange(len(lengths)).repeat(chunk_counts)
        local_starts = np.minimum(
            positions_in_runs(chunk_counts) * stride, last_starts[text_ids]
        )
        starts = words.offsets[text_ids] + local_starts
        sizes = np.minimum(lengths[text_ids], config.piece_words)
        chunks = words._replace(
            hashes=_runs(words.hashes, starts, sizes).values.to_numpy(),
            offsets=counts_to_offsets(sizes),
            owners=np.arange(len(sizes)).repeat(sizes),
        )
        seed_starts, seeds, masks = _extract_seeds(chunks, shapes)
        chunk_ids = chunks.owners[seed_starts]
        is_valid = np.bitwise_count(masks) >= np.minimum(
            sizes[chunk_ids], config.seed_words
        )
        masks <<= seed_starts - chunks.offsets[chunk_ids]
        offsets = seed_starts[is_valid].searchsorted(chunks.offsets)
        columns = (
            pa.ListArray.from_arrays(offsets, values[is_valid])
            for values in (seeds, masks)
        )
        return text_ids, [_encode_word_spans(words, starts, sizes), *columns]

    int64_list = pa.list_(pa.int64())
    fields = {"words": pa.list_(pa.int32()), "seeds": int64_list, "masks": int64_list}
    chunks = items.select(
        "item_id", _explode_from_words(split_into_chunks, "text", fields)
    )
    keyed_chunks = chunks.withColumn("piece", xxhash64("seeds"))
    return keep_first(keyed_chunks, ["piece"], [asc_nulls_last("item_id")])


def _compute_seed_weights(
    docs: DataFrame,
    chunks: DataFrame,
    config: MatchConfig,
    shapes: SeedShapes,
    text_column: str,
) -> DataFrame:
    """Return each `seed` with its chunk (`piece`), `mask` and minimum word coverage (`needed`).

    Rare seeds have no coverage requirement. Seeds from a template shared by many items would fan
    out the join to all those items, so they are dropped if the other seeds cover half the chunk.
    """
    chunk_seeds = chunks.select(
        "piece",
        size("words").alias("length"),
        inline(arrays_zip("seeds", "masks")).alias("seed", "mask"),
    )
    bloom = _build_seed_filter(chunk_seeds)

    def hash_seed_contexts(words: Words) -> tuple[np.ndarray, list]:
        seed_starts, seeds, _ = _extract_seeds(words, shapes, bloom)
        text_ids = words.owners[seed_starts]
        context_hashes = np.zeros(len(seed_starts), np.uint64)
        for shift in range(-_CONTEXT_WORDS, max(map(max, shapes)) + 1 + _CONTEXT_WORDS):
            positions = np.clip(
                seed_starts + shift,
                words.offsets[text_ids],
                words.offsets[text_ids + 1] - 1,
            )
            context_hashes = mix64(context_hashes + words.hashes[positions])
        return text_ids, [seeds, context_hashes.view(np.int64)]

    fields = {"seed": pa.int64(), "context": pa.int64()}
    corpus_stats = (
        docs.select(_explode_from_words(hash_seed_contexts, text_column, fields))
        .groupBy("seed", "context")
        .count()
        .groupBy("seed")
        .agg((F.sum("count") / F.max("count")).alias("spread"), lit(0).alias("holders"))
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("spread", "holders"))
    item_stats = chunk_seeds.select("seed", lit(1.0), lit(1))
    seed_stats = materialize_as_table(
        corpus_stats.union(item_stats).groupBy("seed").agg(*sum_exprs)
    )

    def count_covered_words(masks: Column) -> Column:
        return zeroifnull(bit_count(bit_or(masks).over(Window.partitionBy("piece"))))

    is_selective = col("holders") <= config.max_spread
    coverage = col("reach")
    is_sufficient = (col("spread") <= config.max_spread) | (
        coverage <= config.min_covered_words
    )
    share_threshold = ceil(coverage * config.min_covered_share)
    min_coverage = greatest(share_threshold, lit(config.min_covered_words))
    return (
        lookup(chunk_seeds, seed_stats, ["seed"], spread_by=["piece"])
        .withColumn("own_words", count_covered_words(when(is_selective, col("mask"))))
        .filter(is_selective | (2 * col("own_words") < col("length")))
        .withColumn("reach", count_covered_words(col("mask")))
        .select(
            "seed",
            "piece",
            "mask",
            when(is_sufficient, 0).otherwise(min_coverage).alias("needed"),
        )
    )


def _find_candidate_passages(
    docs: DataFrame,
    seeds: DataFrame,
    config: MatchConfig,
    shapes: SeedShapes,
    text_column: str,
) -> DataFrame:
    """Return a candidate passage for each text segment (`stretch`) where a match may start.

    `words` holds the segment and its surroundings, starting at `first_word`. A segment is one chunk
    long, and `seeds` lists the seeds starting in it or the next segment. It is skipped if none are
    rare and they cover too few words. Passages from identical texts are deduplicated.
    """
    bloom = _build_seed_filter(seeds)
    rare_bloom = _build_seed_filter(seeds.filter("needed = 0"))
    radius = _WINDOW_RADIUS * config.piece_words

    def extract_passages(words: Words) -> tuple[np.ndarray, list]:
        seed_starts, hashes, masks = _extract_seeds(words, shapes, bloom)
        local_starts = (
            seed_starts - words.offsets[words.owners[seed_starts]]
        ) % config.piece_words
        (
            segment_starts,
            lo,
        ) = np.unique(seed_starts - local_starts, return_index=True)
        text_ends = words.offsets[words.owners[segment_starts] + 1]
        hi = seed_starts.searchsorted(
            np.minimum(segment_starts + 2 * config.piece_words, text_ends)
        )
        weights = np.where(
            rare_bloom.passes(hashes), config.min_covered_words, np.bitwise_count(masks)
        )
        weights = counts_to_offsets(weights)
        is_candidate = weights[hi] - weights[lo] >= config.min_covered_words
        segment_starts = segment_starts[is_candidate]
        lo = lo[is_candidate]
        hi = hi[is_candidate]

        text_ids = words.owners[segment_starts]
        text_starts = words.offsets[text_ids]
        starts = np.maximum(segment_starts - radius, text_starts)
        ends = np.minimum(
            segment_starts + config.piece_words + radius, words.offsets[text_ids + 1]
        )
        return text_ids, [
            segment_starts - text_starts,
            starts - text_starts,
            _encode_word_spans(words, starts, ends - starts),
            _runs(hashes, lo, hi - lo),
        ]

    fields = {
        "stretch": pa.int64(),
        "first_word": pa.int64(),
        "words": pa.list_(pa.int32()),
        "seeds": pa.list_(pa.int64()),
    }
    keyed_docs = docs.select(
        text_key(text_column).alias("key"), col(text_column).alias("text")
    )
    passages = keyed_docs.select(
        "key", _explode_from_words(extract_passages, "text", fields)
    )
    return keep_first(passages, ["key", "stretch"], ["first_word"])


def _align_columns(query_column: str, passage_column: str) -> Column:
    def align_batches(batches):
        return (
            align(batch.field(query_column), batch.field(passage_column))
            for batch in batches
        )

    return map_batches(
        align_batches, struct(query_column, passage_column), pa.struct(ALIGNMENT_SCHEMA)
    )


def _explode_from_words(
    func, text_column: str, fields: dict[str, pa.DataType]
) -> Column:
    """Explode each text into rows with the given `fields`.

    `func` receives a batch's words, lowercased and stripped of punctuation. It returns the source
    text index of each output row, in ascending order, and the output columns.
    """

    def process_batch(texts: pa.Array) -> dict:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_WORD_PATTERN, " "
        )
        spaced = pc.replace_substring_regex(
            normalized, _UNSPACED_SCRIPT_PATTERN, r" \1 "
        )
        text_ids, columns = func(split_words(spaced))
        rows = pa.record_batch(columns, schema=pa.schema(fields)).to_struct_array()
        offsets = text_ids.searchsorted(np.arange(len(texts) + 1))
        return {"rows": pa.ListArray.from_arrays(offsets, rows)}

    schema = pa.schema({"rows": pa.list_(pa.struct(fields))})
    return inline(map_texts(process_batch, text_column, schema)["rows"])


def _build_seed_filter(seeds: DataFrame) -> BloomFilter:
    """Build a Bloom filter of seeds, with many bits per key since every corpus n-gram is probed."""
    return build_bloom_filter(seeds, col("seed"), bits_per_key=64)


def _extract_seeds(
    words: Words, shapes: SeedShapes, bloom: BloomFilter | None = None
) -> np.ndarray:
    """Return the start index, hash and shape bitmask of seeds that pass `bloom`, in text order."""
    seeds_by_shape = []
    for shape in shapes:
        starts, hashes = words.spaced_ngrams(shape)
        selected = bloom.passes(hashes) if bloom else slice(None)
        masks = np.full(len(starts[selected]), sum(1 << offset for offset in shape))
        seeds_by_shape.append(
            [starts[selected], hashes[selected].view(np.int64), masks]
        )
    seeds = np.hstack(seeds_by_shape)
    return np.ascontiguousarray(seeds[:, seeds[0].argsort(kind="stable")])


def _encode_word_spans(
    words: Words, starts: np.ndarray, sizes: np.ndarray
) -> pa.ListArray:
    """Encode each span's words as 31-bit hashes; collisions within an alignment are negligible."""
    return _runs((words.hashes >> 33).astype(np.int32), starts, sizes)


def _runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    selected = values[starts.repeat(sizes) + positions_in_runs(sizes)]
    return pa.ListArray.from_arrays(counts_to_offsets(sizes), selected)
