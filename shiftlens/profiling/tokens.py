"""Word and character frequency profiling for text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    explode,
    lit,
    regexp_extract_all,
    when,
)

from shiftlens.operators.reshape import stack_cases
from shiftlens.workspace import materialize_as_table

# A character is any code point; a word is a sequence of code points other than Unicode whitespace.
TOKEN_PATTERNS = {"character": r"(?s).", "word": r"\P{IsWhite_Space}+"}


def profile_tokens(frequencies: DataFrame) -> DataFrame:
    """Compute each token's `frequency`, `row_count` and `share` per scope, column and `kind`.

    The input is a value frequency table, so each distinct string is tokenized only once.
    """
    group_cols = ["scope", "column_name", "kind"]
    tokens_by_kind = {
        kind: {"tokens": regexp_extract_all("value_text", lit(pattern), 0)}
        for kind, pattern in TOKEN_PATTERNS.items()
    }
    dedup_cases = {
        True: {"listed": array_distinct("tokens")},
        False: {"listed": col("tokens")},
    }
    frequency = col("frequency")
    is_deduplicated = col("once")
    token_counts = materialize_as_table(
        frequencies.select(
            "scope", "column_name", "frequency", stack_cases("kind", tokens_by_kind)
        )
        .select(*group_cols, "frequency", stack_cases("once", dedup_cases))
        .select(*group_cols, "frequency", "once", explode("listed").alias("token"))
        .groupBy(*group_cols, "token")
        .agg(
            F.sum(when(~is_deduplicated, frequency)).alias("frequency"),
            F.sum(when(is_deduplicated, frequency)).alias("row_count"),
        )
    )
    # Safe to broadcast: two rows per scope and column.
    totals = broadcast(
        token_counts.groupBy(*group_cols).agg(F.sum("frequency").alias("total"))
    )
    return (
        token_counts.join(totals, group_cols)
        .withColumn("share", frequency / col("total"))
        .drop("total")
    )
