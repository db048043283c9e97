"""Temporal operators: sessionization, interval unions and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_if,
    datediff,
    greatest,
    lag,
    last,
    lit,
    max_by,
    struct,
    when,
)

from shiftlens.workspace import materialize

# Tie-break order for equal timestamps: carried-forward values sort first and probes last.
_CARRIED, _VERSION, _PROBE = range(3)


def with_spell_number(
    df: DataFrame, keys: Sequence[str], date_col: str, max_gap_days: int
) -> DataFrame:
    """Add `spell`, a per-key session number that increments after each gap over `max_gap_days`.

    `df` must have one row per key and date, so the date range bounds each window partition.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    gap_days = datediff(date_col, lag(date_col).over(window))
    return (
        df.withColumn("_gap", gap_days)
        .withColumn("spell", count_if(col("_gap") > max_gap_days).over(window))
        .drop("_gap")
    )


def trim_overlaps(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return one row per key and start, with the `length` not covered by any earlier interval.

    A key's lengths sum to the length of the union of its intervals. Intervals with the same start
    are merged first, so the number of possible starts bounds each window partition.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(start_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed_start = greatest(col(start_col), F.max(end_col).over(preceding_window))
    return (
        intervals.groupBy(*keys, start_col)
        .agg(F.max(end_col).alias(end_col))
        .withColumn("length", greatest(col(end_col) - trimmed_start, lit(0)))
    )


def as_of_join(
    probes: DataFrame, versions: DataFrame, key: str, time_col: str, period: Column
) -> DataFrame:
    """Join each probe row to its key's latest row in `versions` at or before its `time_col`.

    Adds a `version` struct with the matched row's other columns, or null if there is no match.

    `versions` must have one row per key and time. Each key's rows are partitioned by `period`, an
    expression that must be non-decreasing in `time_col`. Each period is seeded with the latest
    earlier version and sorted independently, which spreads a hot key across its periods and avoids
    generating probe-version pairs.
    """

    def to_events(df: DataFrame, kind: int, payload_col: str) -> DataFrame:
        payload = struct(
            *(column for column in df.columns if column not in (key, time_col))
        )
        return df.select(
            key,
            time_col,
            period.alias("_period"),
            lit(kind).alias("_kind"),
            payload.alias(payload_col),
        )

    events = materialize(
        to_events(versions, _VERSION, "version").unionByName(
            to_events(probes, _PROBE, "_probe"), allowMissingColumns=True
        )
    )
    prior_periods_window = (
        Window.partitionBy(key)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_versions = (
        events.groupBy(key, "_period")
        .agg(
            max_by("version", when(col("_kind") == _VERSION, col(time_col))).alias(
                "version"
            )
        )
        .withColumn(
            "version", last("version", ignorenulls=True).over(prior_periods_window)
        )
        .withColumn("_kind", lit(_CARRIED))
    )
    forward_fill_window = (
        Window.partitionBy(key, "_period")
        .orderBy(asc_nulls_first(time_col), "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.unionByName(carried_versions, allowMissingColumns=True)
        .withColumn(
            "version", last("version", ignorenulls=True).over(forward_fill_window)
        )
        .filter(col("_kind") == _PROBE)
        .select(key, time_col, "_probe.*", "version")
    )
