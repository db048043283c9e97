"""Queries that run each operator on a full table and return compact results for comparison.

The data directory contains `documents` (`doc_id`, `text`), `labels` (`doc_id`, `quality`),
`benchmark` (`item_id`, `text`), `pages` (`page_id`, `url`, `html`) and, optionally, `blocked_urls`
(`url`), each stored as `<table>.parquet`.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from shiftlens.llm.byte_pairs import Tokenizer, load_tokenizer
from shiftlens.llm.decontamination import detect_contamination
from shiftlens.llm.jaccard_join import find_near_duplicate_groups
from shiftlens.llm.lexical_search import search
from shiftlens.llm.line_rules import evaluate_quality
from shiftlens.llm.main_text import extract_main_text
from shiftlens.llm.minhash import MinHash
from shiftlens.llm.minhash_dedup import find_near_duplicate_components
from shiftlens.llm.periodic_runs import find_runs, longest_run
from shiftlens.llm.quality_classifier import fit_quality_model, score_quality
from shiftlens.llm.secret_scan import KNOWN_SECRET_PATTERNS, find_secrets
from shiftlens.llm.sharding import write_shards
from shiftlens.llm.texts import map_batches, sanitize_text
from shiftlens.llm.url_filter import classify_urls
from shiftlens.llm.warc import archive_pages, index_records, read_chunks
from shiftlens.sources import storage
from shiftlens.sources.tables import table_path
from shiftlens.workspace import resolve_output_folder

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Allow and block rules by host and path, used by `run_url_verdicts`.
URL_RULES_SQL = """
SELECT * FROM (VALUES
    ('allow', 'com', '/'),
    ('block', 'example.com', '/en/'),
    ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'),
    ('block', 'net', '/fr/')
) AS rules(verdict, host, path)
"""

# Hostname keywords that indicate gambling, pharmacy spam or tracking sites.
SPAM_HOST_PATTERN = r"(?i)://[^/?#]*(casino|bets|pills|ads-track)"

# DuckDB query for each page's host, path, longest matching rule and that rule's verdict.
URL_RULE_MATCHES_SQL = f"""
WITH parts AS (
    SELECT
        page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT
    page_id, p.host, p.path,
    arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
    arg_max(r.verdict, length(r.host || r.path)) AS verdict
FROM parts AS p
LEFT JOIN ({URL_RULES_SQL}) AS r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
GROUP BY ALL
"""

# DuckDB query for each document's connected component, by all-pairs comparison of shingle sets.
_SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + {words} - 1], ' ') AS shingle
    FROM (
        SELECT *, unnest(generate_series(1, greatest(len(words) - {words} + 1, 1))) AS start
        FROM split
    )
    WHERE len(words) > 0
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= {percent} * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id,
    {last_column}
FROM reached
GROUP BY doc_id
"""

# Reference queries for `run_near_duplicate_groups` and `run_minhash_components`.
NEAR_DUPLICATE_GROUPS_SQL = _SHINGLE_COMPONENTS_SQL.format(
    words=5, percent=75, last_column="count(*) AS group_size"
)
WORD_PAIR_COMPONENTS_SQL = _SHINGLE_COMPONENTS_SQL.format(
    words=2, percent=80, last_column="doc_id = min(other) AS kept"
)

# DuckDB reference query for `run_best_documents` that scores every document.
TOP_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
),
counts AS (
    SELECT doc_id, item_id, term, count(*) AS tf
    FROM (
        SELECT doc_id, item_id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
),
postings AS (
    SELECT
        doc_id, term, tf,
        sum(tf) OVER (PARTITION BY doc_id) AS n,
        count(*) OVER (PARTITION BY term) AS df,
        count(DISTINCT doc_id) OVER () AS n_docs,
        sum(tf) OVER () AS n_terms
    FROM counts
    WHERE doc_id IS NOT NULL
),
scores AS (
    SELECT asked.item_id, p.doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * p.tf // (1000 * p.tf + 8 * (10 + 90 * n * n_docs // n_terms)))
    )::BIGINT AS score
    FROM counts AS asked JOIN postings AS p USING (term)
    WHERE asked.doc_id IS NULL
    GROUP BY ALL
)
SELECT
    item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
    doc_id,
    score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named table in `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the multilingual tokenizer from `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return load_tokenizer(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANKS_FILE
    )


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def run_quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train the quality model with a 20% holdout, then score all documents."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        "n_passages",
        "top_passage",
    )


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching item."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, items)


def run_url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL by the URL rules, falling back to a blocklist if none matches.

    `blocklist` defaults to the `blocked_urls` table. If neither is available, as on a first crawl,
    it is bootstrapped from the crawl's own URLs on spam hosts. Page content is never read.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    if blocklist is None and storage.exists(
        spark, table_path(data_dir, "blocked_urls")
    ):
        blocklist = read_corpus_table(spark, data_dir, "blocked_urls")
    elif blocklist is None:
        blocklist = pages.filter(col("url").rlike(SPAM_HOST_PATTERN))
    return classify_urls(pages, blocklist, spark.sql(URL_RULES_SQL))


def run_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode all documents, returning token counts and digests of both outputs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_with_digests(docs, load_default_tokenizer(spark, tokenizer_dir)).drop(
        "token_ids"
    )


def run_archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each record's metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = resolve_output_folder(spark, output_dir, "archives")
    id_type = pages.schema["page_id"].dataType
    return index_records(
        read_chunks(archive_pages(pages, archive_dir), archive_dir)
    ).select(
        col("source_id").cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").cast(id_type).alias("refers_to"),
        "digest_ok",
    )


def run_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after line-level cleaning."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents")).drop(
        "cleaned_text"
    )


def run_shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = 16,
    output_dir: str | None = None,
) -> DataFrame:
    """Shuffle all documents into shards of equal row count and return each document's location.

    `grown_shard` is always null, since adding a shard would rebalance rows across all shards.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    text = sanitize_text("record.text").cast("binary")
    return write_shards(
        docs, resolve_output_folder(spark, output_dir, "shards"), n_shards
    ).select(
        "record.doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def run_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets per known pattern and list the spans of all its secrets.

    Spans for known patterns cover the full match, so an assignment's span starts at the key name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(formatted, ",")

    known_kinds = [pattern.kind for pattern in KNOWN_SECRET_PATTERNS]
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_secrets(docs, whole_matches=True).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def run_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def run_minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a word-bigram Jaccard similarity of at least 0.8, using MinHash."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_components(docs, MinHash(shingle_words=2, percent=80))


def run_best_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` documents for each benchmark item."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search(docs, items, k)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return `n_runs`, the longest run and SHA-256 verification digests for each `doc_id`.

    `exponent_milli` is `1000 * length // period` for the longest run. `runs_sha256` hashes one
    `start,length,period` line per run, and `collapsed_sha256` hashes the remaining words joined by
    single spaces.
    """

    def format_run(run: Column) -> Column:
        return format_string("%s,%s,%s\n", run["start"], run["length"], run["period"])

    normalized_text = trim(
        regexp_replace("collapsed_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return (
        find_runs(docs)
        .withColumn("longest", longest_run("runs"))
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            sha2(array_join(transform("runs", format_run), ""), 256).alias(
                "runs_sha256"
            ),
            sha2(normalized_text, 256).alias("collapsed_sha256"),
        )
    )


def encode_with_digests(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return `n_tokens`, `token_ids` and SHA-256 verification digests for each `doc_id`.

    `ids_sha256` hashes the token ids as little-endian 32-bit integers, and `decoded_sha256` hashes
    the decoded bytes.
    """
    schema = pa.schema(
        {
            "n_tokens": pa.int64(),
            "ids_sha256": pa.string(),
            "decoded_sha256": pa.string(),
            "token_ids": pa.list_(pa.int32()),
        }
    )

    def add_digests(batches):
        for batch in batches:
            ids, decoded = batch.field("token_ids"), batch.field("decoded")
            columns = [
                ids.value_lengths().cast(pa.int64()),
                [
                    hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                    for row in ids
                ],
                [hashlib.sha256(row).hexdigest() for row in decoded.to_pylist()],
                ids,
            ]
            yield pa.record_batch(columns, schema=schema).to_struct_array()

    encoded = map_batches(add_digests, tokenizer.round_trip("text"), pa.struct(schema))
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")
