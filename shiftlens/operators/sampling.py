"""Deterministic sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, shiftright, xxhash64

from shiftlens.operators.joins import lookup
from shiftlens.operators.ordering import running_totals
from shiftlens.workspace import materialize

_BUCKET_BITS = 10


def stratified_sample(
    df: DataFrame, strata: Sequence[str], row_key: str, one_in_n: int, seed: int = 0
) -> DataFrame:
    """Sample `ceil(stratum_rows / one_in_n)` rows per stratum and add the `stratum_rows` count.

    Selects the rows with the lowest hash of the unique `row_key`, so the sample is uniform and
    independent of row order and partitioning. A histogram of the hashes gives each stratum's cutoff
    bucket, and only rows up to and including that bucket are shuffled and ranked.
    """
    hashed_df = df.withColumn("_draw", xxhash64(row_key, lit(seed)))
    bucket = shiftright("_draw", 64 - _BUCKET_BITS)
    sample_size = ceil(col("stratum_rows") / one_in_n)

    stratum_window = Window.partitionBy(*strata)
    cutoffs = materialize(
        hashed_df.groupBy(*strata, bucket.alias("_bucket"))
        .agg(count("*").alias("_rows"))
        .withColumn("stratum_rows", F.sum("_rows").over(stratum_window))
        .withColumn("_reached", F.sum("_rows").over(stratum_window.orderBy("_bucket")))
        .filter(col("_reached") >= sample_size)
        .groupBy(*strata, "stratum_rows")
        .agg(F.min("_bucket").alias("_last_bucket"))
    )
    candidates = (
        lookup(
            hashed_df, cutoffs, strata, "inner", spread_by=[row_key], nulls_match=True
        )
        .filter(bucket <= col("_last_bucket"))
        .withColumn("_rows", lit(1))
    )
    ranked_df = running_totals(candidates, strata, ["_draw", row_key], ["_rows"])
    return ranked_df.filter(col("_rows_before") < sample_size).select(
        *df.columns, "stratum_rows"
    )
