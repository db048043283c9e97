"""From raw documents to training tokens: clean, deduplicate, decontaminate, redact and encode.

Each stage takes the SparkSession, the previous stage's output and the data directory. All but the
last preserve the input columns. See each operator's docstring for how it handles nulls, duplicate
rows and empty tables. No stage truncates long texts. An integer `n_chars` column is assumed to
hold the text length and is kept up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shiftlens.llm.decontamination import drop_contaminated
from shiftlens.llm.jaccard_join import drop_near_duplicates
from shiftlens.llm.line_rules import clean_documents
from shiftlens.llm.queries import (
    load_default_tokenizer,
    encode_with_digests,
    read_corpus_table,
)
from shiftlens.llm.secret_scan import redact_secrets
from shiftlens.workspace import materialize_as_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules."""
    return _update_char_count(clean_documents(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker without dropping the document."""
    return _update_char_count(redact_secrets(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return encode_with_digests(docs, load_default_tokenizer(spark))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text` if the column exists and is an int or bigint."""
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
