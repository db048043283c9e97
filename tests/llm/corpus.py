"""Helpers for building small test corpora. All texts, keys and addresses are synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shiftlens.sources.tables import table_path

# Column names that collide with the operators' internal columns or need quoting.
CLASHING_COLUMNS = (
    "row key id node seed lot score kept verdict spans rule host slot shard bucket record draw "
    "chunk content label found runs digest term query rank _salt _pieces a.b".split()
)

_SYLLABLES = "ba ke di mo lu sa te ri no fu ga pe li zo vu an er in ol um".split()


def word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))


def make_prose(rng: random.Random, n_words: int) -> str:
    """Generate random text with ten words per sentence and five sentences per line."""
    separators = (
        ".\n" if i % 50 == 0 else ". " if i % 10 == 0 else " "
        for i in range(1, n_words)
    )
    return "".join(word(rng) + separator for separator in separators) + word(rng) + "."


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, insertions or deletions to `text`."""
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[word(rng)], [word(rng), words[i]], []])
    return " ".join(words)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def pages(spark: SparkSession, rows) -> DataFrame:
    df = spark.createDataFrame(list(rows), "page_id long, url string, html string")
    return with_clashing_columns(df)


def items(spark: SparkSession, rows) -> DataFrame:
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "item_id long, text string")
    )


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the corpus tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages"):
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(query).to_arrow_table()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(f"my {name}").alias(name) for name in CLASHING_COLUMNS))


def assert_columns_untouched(result_df: DataFrame, source_df: DataFrame) -> list:
    """Assert that a filter preserved the schema and pass-through values, and return its rows."""
    assert result_df.dtypes == source_df.dtypes
    rows = result_df.collect()
    assert all(row[name] == f"my {name}" for row in rows for name in CLASHING_COLUMNS)
    return rows
