"""Exact top-k BM25 search, using integer arithmetic so ranks do not depend on summation order.

The index is partitioned by document: each task splits its input into size-bounded segments without
a shuffle, so no posting list is longer than a segment, even for a term found in every document. A
search joins query terms to their posting lists, runs the Best Position Algorithm for each query
block in each segment, and merges the per-segment top-k results. No queries, terms or scores are
collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from shiftlens.llm.best_position import ImpactLists
from shiftlens.llm.bloom import BloomFilter, build_bloom_filter
from shiftlens.llm.texts import (
    limit_arrow_batches,
    map_texts,
    iter_chunk_slices,
    sanitize_text,
)
from shiftlens.llm.words import strings_from_bytes, counts_to_offsets, split_words
from shiftlens.operators.grouping import top_per_group
from shiftlens.operators.joins import lookup
from shiftlens.workspace import materialize_as_table

# Flush a segment at this many postings. Each document adds a fixed overhead to the count.
SEGMENT_POSTINGS = 2**20
_DOCUMENT_OVERHEAD = 16

# Approximate total number of terms per query block.
BLOCK_TERMS = 2**16

# Up to this many segments, a two-phase search is no faster than a single pass.
_SMALL_SEGMENT_COUNT = 16

# Terms consist of ASCII letters, digits and non-ASCII characters; all other bytes map to spaces.
_TERM_BYTE_MAP = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


class IndexStats(NamedTuple):
    """Index-wide counts of documents with at least one term, term occurrences and segments."""

    documents: int
    terms: int
    segments: int


@dataclass(frozen=True)
class Bm25Params:
    """The standard BM25 parameters: `k1` in tenths and `b` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"{self} needs a k1 from 0 and a b from 0 to 100 percent")

    def weight(self, doc_freq: Column, totals: IndexStats) -> Column:
        """Return a term's inverse document frequency (IDF), in thousandths."""
        return floor(1000 * ln(lit(2.0 * totals.documents + 2) / (2 * doc_freq + 1)))

    def length_norms(self, doc_lengths: list[int], totals: IndexStats) -> np.ndarray:
        """Return each document's length normalization factor for `k1`, in percent."""
        scale = self.b_percent * totals.documents
        return (
            100
            - self.b_percent
            + np.array([scale * n // totals.terms for n in doc_lengths])
        )

    def impacts(
        self, weights: np.ndarray, term_freqs: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        """Return each posting's contribution to its document's score."""
        return weights * (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25Params = Bm25Params(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the `rank`, id and `score` of the top `k` documents per query (`item_id`, `text`).

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Repeated query terms count once. Only positive scores are returned. Ties are broken by
    ascending id, nulls last.

    Null and empty texts have no terms, so they match nothing and do not count as documents. Long
    documents and queries are not truncated. Duplicate rows in `docs` are separate documents, while
    queries are deduplicated on id and text. The result is empty if either input is empty, and other
    columns are ignored.

    The corpus is scanned once, and only query terms are indexed. For repeated searches, persist the
    result of `build_index` and use `search_index`.
    """
    query_terms = _extract_query_terms(queries)
    term_filter = build_bloom_filter(query_terms, col("hash"), bits_per_key=32)
    index = build_index(
        docs, id_column=id_column, text_column=text_column, only=term_filter
    )
    hits = _execute_queries(
        materialize_as_table(index), query_terms, k, scoring, BLOCK_TERMS
    )
    return hits.withColumnRenamed("doc_id", id_column)


def build_index(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    only: BloomFilter | None = None,
    segment_postings: int = SEGMENT_POSTINGS,
) -> DataFrame:
    """Build an inverted index with one row per `segment` and `term`.

    `docs` holds ascending document ordinals and `counts` their term frequencies. Each segment also
    has a header row with a null term, the sorted document `ids`, and their lengths in `counts`.
    `only` restricts the index to terms that pass a Bloom filter. Segment ids depend on the task's
    partition, so write the index to a table before searching it.
    """
    rows = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    index_schema = pa.schema(
        {
            "segment": pa.int64(),
            "term": pa.string(),
            "holders": pa.int64(),
            "docs": pa.list_(pa.int32()),
            "counts": pa.list_(pa.int32()),
            "ids": pa.list_(to_arrow_type(rows.schema["id"].dataType)),
        }
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 24
        for segment_id, chunks in enumerate(
            _iter_segments(batches, only, segment_postings), first_segment_id
        ):
            yield from _build_segment_batches(segment_id, chunks, index_schema)
        pa.default_memory_pool().release_unused()

    limit_arrow_batches(docs.sparkSession)
    return rows.mapInArrow(index_partition, from_arrow_schema(index_schema))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25Params = Bm25Params(),
    *,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Like `search`, but query a persisted `build_index` result. The id column is `doc_id`."""
    return _execute_queries(
        index, _extract_query_terms(queries), k, scoring, block_terms
    )


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    """Return the `query` id, `item_id`, `term` and `hash` for each distinct term of each query."""
    term_schema = pa.schema({"term": pa.string(), "hash": pa.int64()})

    def extract_terms(texts: pa.Array) -> dict:
        postings = _build_postings(texts, None)[0].sort_by("doc")
        terms = postings["term"].combine_chunks()
        hashed_terms = pa.record_batch(
            [terms, split_words(terms).hashes.view(np.int64)], schema=term_schema
        )
        offsets = postings["doc"].to_numpy().searchsorted(np.arange(len(texts) + 1))
        return {
            "terms": pa.ListArray.from_arrays(offsets, hashed_terms.to_struct_array())
        }

    terms = map_texts(
        extract_terms, "text", pa.schema({"terms": pa.list_(pa.struct(term_schema))})
    )["terms"]
    unique_queries = queries.select("item_id", "text").distinct()
    unique_queries = unique_queries.withColumn("query", monotonically_increasing_id())
    return materialize_as_table(
        unique_queries.select("query", "item_id", inline(terms))
    )


def _execute_queries(
    index: DataFrame, asked: DataFrame, k: int, scoring: Bm25Params, block_terms: int
) -> DataFrame:
    """Return the top `k` hits per query, given the query terms in `asked`.

    For large indexes, a subset of segments is searched first. Each query's k-th score from that
    subset is the threshold for early termination in the remaining segments.
    """
    if k < 1:
        raise ValueError("A search needs a k of at least 1")
    headers = index.where(col("term").isNull())
    segment_length = aggregate(
        "counts", lit(0).cast("long"), lambda total, count: total + count
    )
    sums = headers.agg(F.sum("holders"), F.sum(segment_length), F.count("*")).first()
    totals = IndexStats(*(value or 0 for value in sums))
    doc_freqs = index.groupBy("term").agg(F.sum("holders").alias("holders"))
    weights = doc_freqs.select(
        "term", scoring.weight(col("holders"), totals).alias("weight")
    )
    block = pmod(xxhash64("query"), lit(asked.count() // block_terms + 1))
    query_terms = asked.select(
        "query", "term", block.alias("block"), lit(1).alias("floor")
    )
    search_segments = partial(
        _top_k_per_segment, weights=weights, k=k, scoring=scoring, totals=totals
    )

    if totals.segments <= _SMALL_SEGMENT_COUNT:
        hits = search_segments(index, query_terms)
    else:
        initial_segments = (
            headers.select("segment")
            .orderBy("segment")
            .limit(math.isqrt(totals.segments))
        )
        is_initial = col("segment") <= initial_segments.agg(F.max("segment")).first()[0]
        hits = materialize_as_table(
            _top_k_per_query(search_segments(index.where(is_initial), query_terms), k)
        )
        thresholds = hits.where(col("position") == k).select("query", "score")
        terms_with_thresholds = query_terms.join(thresholds, "query", "left")
        terms_with_thresholds = terms_with_thresholds.withColumn(
            "floor", greatest("floor", "score")
        )
        hits = hits.drop("position").union(
            search_segments(index.where(~is_initial), terms_with_thresholds)
        )
    item_ids = asked.select("query", "item_id").distinct()
    ranked = _top_k_per_query(hits, k).join(item_ids.hint("merge"), "query")
    return ranked.select("item_id", col("position").alias("rank"), "doc_id", "score")


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    return top_per_group(hits, ["query"], [desc("score"), asc_nulls_last("doc_id")], k)


def _top_k_per_segment(
    index: DataFrame,
    asked: DataFrame,
    weights: DataFrame,
    k: int,
    scoring: Bm25Params,
    totals: IndexStats,
) -> DataFrame:
    """Return the top `k` `doc_id`s per `query` and segment with a `score` of at least `floor`."""
    queries_agg = collect_list(struct("query", "floor")).alias("askers")
    terms = asked.groupBy("term", "block").agg(queries_agg)
    terms = materialize_as_table(
        terms.join(weights.where("weight > 0").hint("merge"), "term")
    )
    posting_lists = index.where(col("term").isNotNull()).drop("ids")
    blocks = terms.agg(collect_set("block")).scalar()
    headers = index.where(col("term").isNull()).withColumn("blocks", blocks)
    rows = lookup(
        posting_lists, terms, ["term"], "inner", spread_by=["segment"]
    ).unionByName(
        headers.withColumn("block", explode("blocks")).drop("blocks"),
        allowMissingColumns=True,
    )
    id_type = to_arrow_type(index.schema["ids"].dataType.elementType)
    output_schema = pa.schema(
        {"query": pa.int64(), "doc_id": id_type, "score": pa.int64()}
    )

    def search_segment(segment: pa.Table) -> pa.Table:
        return _search_segment(segment, k, scoring, totals, output_schema)

    limit_arrow_batches(index.sparkSession)
    # Repartition explicitly: posting lists compress so well that Spark would overload a single task.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = (
        rows.drop("term")
        .repartition(num_partitions, "segment", "block")
        .groupBy("segment", "block")
    )
    return grouped.applyInArrow(search_segment, from_arrow_schema(output_schema))


def _search_segment(
    segment: pa.Table,
    k: int,
    scoring: Bm25Params,
    totals: IndexStats,
    output_schema: pa.Schema,
) -> pa.Table:
    is_header = segment["ids"].is_valid()
    header = segment.filter(is_header)
    terms = segment.filter(pc.invert(is_header))
    if not len(terms):
        return output_schema.empty_table()
    doc_freqs = terms["holders"].to_numpy()
    docs, term_freqs = (
        pc.list_flatten(terms[name]).to_numpy() for name in ("docs", "counts")
    )
    norms = scoring.length_norms(header["counts"][0].as_py(), totals)
    weights = terms["weight"].to_numpy().repeat(doc_freqs)
    impacts = scoring.impacts(weights, term_freqs.astype(np.int64), norms[docs])
    impact_lists = ImpactLists(counts_to_offsets(doc_freqs), docs, impacts)

    queries_by_term = terms["askers"].combine_chunks()
    query_terms = pa.Table.from_struct_array(queries_by_term.flatten())
    query_terms = query_terms.append_column(
        "list", pc.list_parent_indices(queries_by_term)
    )
    queries = query_terms.group_by(["query", "floor"], use_threads=False).aggregate(
        [("list", "list")]
    )
    results = [
        impact_lists.top(list_indices.values.to_numpy(), k, min_score)
        for list_indices, min_score in zip(
            queries["list_list"], queries["floor"].to_pylist()
        )
    ]
    columns = [
        queries["query"].to_numpy().repeat([len(result.docs) for result in results]),
        header["ids"][0].values.take(
            np.concatenate([result.docs for result in results])
        ),
        np.concatenate([result.scores for result in results]),
    ]
    return pa.table(columns, schema=output_schema)


def _build_postings(
    texts: pa.Array, only: BloomFilter | None
) -> tuple[pa.Table, np.ndarray]:
    """Return a chunk's postings (`term`, `doc`, `count`) and each text's length in terms."""
    lowercased = pc.ascii_lower(texts.cast(pa.string()))
    offsets = np.frombuffer(lowercased.buffers()[1], np.int32, len(texts) + 1)
    data = _TERM_BYTE_MAP[np.frombuffer(lowercased.buffers()[2], np.uint8, offsets[-1])]
    tokens = pc.ascii_split_whitespace(strings_from_bytes(data, offsets))
    encoded = tokens.flatten().dictionary_encode()
    doc_indices = pc.list_parent_indices(tokens).to_numpy()
    terms = encoded.dictionary
    term_ids = encoded.indices.to_numpy()
    term_mask = pc.binary_length(terms).to_numpy() > 0
    doc_lengths = np.bincount(doc_indices[term_mask[term_ids]], minlength=len(texts))
    if only:
        term_mask[term_mask] = only.passes(split_words(terms).hashes)
    token_indices = np.flatnonzero(term_mask[term_ids])
    pairs, term_freqs = np.unique(
        term_ids[token_indices].astype(np.int64) << 32 | doc_indices[token_indices],
        return_counts=True,
    )
    columns = {
        "term": terms.take(pairs >> 32),
        "doc": pairs.astype(np.int32),
        "count": term_freqs,
    }
    return pa.table(columns), doc_lengths


def _iter_segments(
    batches: Iterator[pa.RecordBatch], only: BloomFilter | None, limit: int
) -> Iterator[list[tuple[pa.Array, pa.Table, np.ndarray]]]:
    """Buffer the ids, postings and lengths of document chunks, yielding one segment at a time."""
    chunks, size = [], 0
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], limit):
            postings, doc_lengths = _build_postings(batch["text"][chunk_slice], only)
            chunks.append((batch["id"][chunk_slice], postings, doc_lengths))
            size += len(postings) + _DOCUMENT_OVERHEAD * len(doc_lengths)
            if size >= limit:
                yield chunks
                chunks, size = [], 0
    if chunks:
        yield chunks


def _build_segment_batches(
    segment_id: int, chunks: list[tuple], index_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield a segment's header batch, followed by its posting lists.

    Document ordinals are assigned in id order, so ordinals and ids break ties the same way.
    """

    def build_batch(**columns) -> pa.RecordBatch:
        num_rows = len(columns["holders"])
        null_columns = {
            field.name: pa.nulls(num_rows, field.type) for field in index_schema
        }
        return pa.record_batch(
            null_columns | {"segment": np.full(num_rows, segment_id), **columns},
            index_schema,
        )

    ids, postings, doc_lengths = zip(*chunks)
    chunk_offsets = counts_to_offsets(list(map(len, ids)))[:-1].repeat(
        list(map(len, postings))
    )
    ids = pa.concat_arrays(ids)
    postings = pa.concat_tables(postings)
    doc_lengths = np.hstack(doc_lengths)
    id_order = pc.sort_indices(ids).to_numpy()
    id_order = id_order[doc_lengths[id_order] > 0]
    ordinals = np.zeros(len(ids), np.int32)
    ordinals[id_order] = np.arange(len(id_order))
    to_single_list = partial(pa.ListArray.from_arrays, [0, len(id_order)])
    yield build_batch(
        holders=[len(id_order)],
        counts=to_single_list(doc_lengths[id_order]),
        ids=to_single_list(ids.take(id_order)),
    )

    encoded = postings["term"].combine_chunks().dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    docs = ordinals[chunk_offsets + postings["doc"].to_numpy()]
    order = np.argsort(term_ids.astype(np.int64) << 32 | docs)
    doc_freqs = np.bincount(term_ids)
    split_by_term = partial(pa.ListArray.from_arrays, counts_to_offsets(doc_freqs))
    term_freqs = split_by_term(postings["count"].to_numpy()[order])
    yield build_batch(
        term=encoded.dictionary,
        holders=doc_freqs,
        docs=split_by_term(docs[order]),
        counts=term_freqs,
    )
