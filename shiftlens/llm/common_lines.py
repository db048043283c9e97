"""Detect boilerplate lines shared by many unrelated texts, such as notices, signatures and ads.

Duplicate texts also share lines, which must not be flagged as boilerplate. Exact duplicates are
therefore counted once, and each occurrence gets a context: the minimum shingle hash of the text's
other lines, which near-duplicates usually share. A line's spread is the number of texts containing
it divided by the number in its most frequent context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, lit, xxhash64

from shiftlens.llm.texts import map_texts
from shiftlens.llm.words import positions_in_runs, mix64, split_words
from shiftlens.operators.joins import fits_broadcast, lookup
from shiftlens.workspace import materialize_as_table

_CONTEXT_SHINGLE_WORDS = 3

_OCCURRENCE_SCHEMA = pa.schema({"line": pa.int64(), "context": pa.int64()})


@dataclass(frozen=True)
class LineCountConfig:
    """Thresholds that decide which lines are counted and which are considered common."""

    min_words: int = 3
    max_length: int = 200
    # A common line needs both this spread and this ratio of distinct texts containing it to rows.
    min_spread: float = 20
    min_share: float = 0.001


def with_common_lines(
    df: DataFrame, config: LineCountConfig
) -> tuple[DataFrame, Broadcast]:
    """Find the common lines in `df` (`row`, `text`) and make their hashes available to tasks.

    If the hashes fit in a broadcast, they are broadcast in ascending order and `common_lines` is
    null. Otherwise the broadcast is empty, and a join adds each row's hashes as `common_lines`.
    """
    texts_df = df.select(xxhash64("text").alias("key"), "text")
    schema = pa.schema({"found": pa.list_(pa.struct(_OCCURRENCE_SCHEMA))})
    extracted = map_texts(
        lambda batch: {"found": _extract_line_occurrences(batch, config)},
        "text",
        schema,
    )
    lines_df = texts_df.select("key", inline(extracted["found"])).distinct()
    spread = F.sum("count") / F.max("count")
    min_count = config.min_share * df.count()
    is_common = (spread >= config.min_spread) & (F.sum("count") >= min_count)
    flags_df = (
        lines_df.groupBy("line", "context")
        .count()
        .groupBy("line")
        .agg(is_common.alias("common"))
    )
    common_df = materialize_as_table(flags_df.filter("common").select("line"))

    broadcast = df.sparkSession.sparkContext.broadcast
    if fits_broadcast(common_df):
        result_df = df.withColumn("common_lines", lit(None).cast("array<bigint>"))
        return result_df, broadcast(np.sort(common_df.toArrow()["line"].to_numpy()))
    matched_df = lookup(
        materialize_as_table(lines_df), common_df, ["line"], "semi", spread_by=["key"]
    )
    matched_df = materialize_as_table(
        matched_df.groupBy("key").agg(collect_set("line").alias("common_lines"))
    )
    keyed_df = df.withColumns(
        {"key": xxhash64("text"), "mark": col("row").cast("string")}
    )
    return lookup(keyed_df, matched_df, ["key"], spread_by=["mark"]), broadcast(
        np.empty(0, np.int64)
    )


def hash_lines(
    lines: pa.Array, config: LineCountConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and whitespace-insensitive hashes of the eligible trimmed `lines`."""
    indices = np.flatnonzero(pc.utf8_length(lines).to_numpy() <= config.max_length)
    words = split_words(lines.take(indices))
    sizes = np.diff(words.offsets)
    hashes = np.zeros(len(indices), np.uint64)
    np.add.at(
        hashes,
        words.owners,
        mix64(words.hashes + positions_in_runs(sizes).view(np.uint64)),
    )
    return indices[sizes >= config.min_words], hashes[sizes >= config.min_words].view(
        np.int64
    )


def _extract_line_occurrences(texts: pa.Array, config: LineCountConfig) -> pa.ListArray:
    def min_by_group(
        group_ids: np.ndarray, values: np.ndarray, num_groups: int
    ) -> np.ndarray:
        minima = np.full(num_groups, np.iinfo(np.int64).max)
        np.minimum.at(minima, group_ids, values)
        return minima

    lines_by_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
    text_ids = pc.list_parent_indices(lines_by_text).to_numpy()
    words = split_words(lines)
    shingle_starts, shingles = words.ngrams(_CONTEXT_SHINGLE_WORDS)
    line_min = min_by_group(
        words.owners[shingle_starts], shingles.view(np.int64), len(lines)
    )
    text_min = min_by_group(text_ids, line_min, len(texts))[text_ids]
    second_min = min_by_group(
        text_ids[line_min > text_min], line_min[line_min > text_min], len(texts)
    )[text_ids]

    line_ids, hashes = hash_lines(lines, config)
    contexts = np.where(line_min > text_min, text_min, second_min)[line_ids]
    occurrences = pa.record_batch(
        [hashes, contexts], schema=_OCCURRENCE_SCHEMA
    ).to_struct_array()
    return pa.ListArray.from_arrays(
        text_ids[line_ids].searchsorted(np.arange(len(texts) + 1)), occurrences
    )
