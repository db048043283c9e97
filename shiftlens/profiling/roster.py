"""Profiling jobs for the stored roster: all shifts, shifts at assigned outlets, required shifts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shiftlens.functions.staffing import is_assigned, is_required, is_unplanned
from shiftlens.operators.reshape import text_columns
from shiftlens.operators.sampling import stratified_sample
from shiftlens.plans.enrich import load_enriched, load_shifts
from shiftlens.profiling import columns, numeric, relations, rows, sketches
from shiftlens.profiling.frequencies import Scopes, all_rows, value_frequencies
from shiftlens.profiling.tokens import profile_tokens
from shiftlens.schemas import (
    ENRICHED_COLUMN_GROUPS,
    ENRICHED_DATA_COLUMNS,
    OUTLET_MEASURES,
    SHIFT_COLUMNS,
    SHIFT_KEY,
)
from shiftlens.sources.tables import publish_together
from shiftlens.workspace import materialize, resolve_output_folder

NUMERIC_COLUMNS = (*OUTLET_MEASURES, "is_required", "is_assigned")
CODE_COLUMNS = ("absence_code", "planned_seller", "substitute_seller", "segment")
CATEGORICAL_COLUMNS = (
    "outlet_type",
    "agency",
    "operating_days",
    "shift",
    "absence_code",
    "segment",
    "weekday_letter",
    "is_assigned",
)
HIGH_CARDINALITY_COLUMNS = (
    "outlet_code",
    "outlet_name",
    "town",
    "notes",
    "planned_seller",
    "substitute_seller",
)


def roster_scopes() -> Scopes:
    """Return the filter predicates for the three profiling scopes of enriched shifts."""
    return {**all_rows(), "assigned": is_assigned(), "required": is_required()}


def shift_frequencies(
    enriched: DataFrame,
    names: Sequence[str] = ENRICHED_DATA_COLUMNS,
    scopes: Scopes | None = None,
) -> DataFrame:
    """Compute `value_frequencies` for enriched shifts, grouping columns that repeat together."""
    return value_frequencies(enriched, names, scopes, ENRICHED_COLUMN_GROUPS)


def publish_profile(enriched: DataFrame, output_dir: str) -> DataFrame:
    """Publish `columns`, `numeric`, `alerts` and `overview` as `profile`; return the overview."""
    scopes = roster_scopes()
    frequencies = materialize(shift_frequencies(enriched, scopes=scopes))
    numeric_frequencies = frequencies.filter(
        frequencies.column_name.isin(*NUMERIC_COLUMNS)
    )
    with publish_together(enriched.sparkSession, output_dir, "profile") as write_table:
        write_table(columns.column_profile(frequencies), "columns")
        write_table(numeric.numeric_profile(numeric_frequencies), "numeric")
        write_table(columns.alerts(frequencies), "alerts")
        return write_table(
            rows.overview(enriched, ENRICHED_DATA_COLUMNS, scopes), "overview"
        )


def run_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the profile tables of all, assigned and required shifts; return their overview."""
    folder = resolve_output_folder(spark, output_dir, "profile_report")
    return publish_profile(load_enriched(spark, data_dir), folder)


def run_profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing cells and duplicate rows of all, assigned and required shifts."""
    return rows.overview(
        load_enriched(spark, data_dir), ENRICHED_DATA_COLUMNS, roster_scopes()
    )


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, null count and text summary of every enriched shift column."""
    return columns.describe_as_text(
        _load_frequencies(spark, data_dir, all_rows())
    ).drop("scope")


def run_describe_as_text(
    spark: SparkSession, data_dir: str, names: Sequence[str] = ENRICHED_DATA_COLUMNS
) -> DataFrame:
    """Summarize every column as text per scope, treating nulls as `nan`."""
    frequencies = _load_frequencies(spark, data_dir, roster_scopes(), names)
    return columns.describe_as_text(frequencies).drop("data_type", "missing")


def run_describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the code columns for assigned and unassigned outlets, ignoring nulls."""
    scopes = {"0": ~is_assigned(), "1": is_assigned()}
    summary = columns.describe_values(
        _load_frequencies(spark, data_dir, scopes, CODE_COLUMNS)
    )
    flagged = summary.select(summary.scope.cast("int").alias("is_assigned"), "*")
    return flagged.drop("scope", "data_type")


def run_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, mean, standard deviation, min, max and quartiles of each numeric column."""
    profile = numeric.numeric_profile(
        _load_frequencies(spark, data_dir, all_rows(), NUMERIC_COLUMNS)
    )
    return profile.select(
        "column_name",
        "n",
        "mean",
        "stddev",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )


def run_non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values per column for required shifts with no planned seller."""
    unplanned = load_enriched(spark, data_dir).filter(is_unplanned() & is_required())
    return columns.non_null_counts(unplanned, ENRICHED_DATA_COLUMNS)


def run_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column: null and distinct counts and ratios, min, max and string lengths."""
    return columns.column_profile(_load_frequencies(spark, data_dir, roster_scopes()))


def run_profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns: moments, exact percentiles, zeros and negatives."""
    return numeric.numeric_profile(
        _load_frequencies(spark, data_dir, roster_scopes(), NUMERIC_COLUMNS)
    )


def run_profile_top_values(
    spark: SparkSession, data_dir: str, scope: str = "all", limit: int = 10
) -> DataFrame:
    """List the most frequent values of every column."""
    frequencies = _load_frequencies(spark, data_dir, {scope: roster_scopes()[scope]})
    return columns.top_values(frequencies, limit).drop("scope")


def run_profile_text(
    spark: SparkSession, data_dir: str, scope: str = "all"
) -> DataFrame:
    """Count words and characters in text columns to reveal unexpected whitespace and accents."""
    shifts = _load_scoped_shifts(spark, data_dir, scope).drop("source_file")
    return profile_tokens(value_frequencies(shifts, text_columns(shifts))).drop("scope")


def run_profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns that are constant, unique or high-cardinality, or have many nulls or zeros."""
    return columns.alerts(_load_frequencies(spark, data_dir, roster_scopes()))


def run_profile_histogram(
    spark: SparkSession, data_dir: str, scope: str = "all", bins: int = 50
) -> DataFrame:
    """Build equal-width histograms of the numeric outlet columns."""
    return numeric.histograms(
        _load_scoped_shifts(spark, data_dir, scope), OUTLET_MEASURES, bins
    )


def run_profile_interactions(
    spark: SparkSession, data_dir: str, scope: str = "all", bins: int = 20
) -> DataFrame:
    """Build two-dimensional histograms for each pair of numeric outlet columns."""
    return numeric.interactions(
        _load_scoped_shifts(spark, data_dir, scope), OUTLET_MEASURES, bins
    )


def run_profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between the numeric columns."""
    return relations.correlations(
        load_enriched(spark, data_dir), NUMERIC_COLUMNS, roster_scopes()
    )


def run_profile_associations(
    spark: SparkSession, data_dir: str, scope: str = "all"
) -> DataFrame:
    """Measure the association between categorical columns with Cramer's V."""
    enriched = load_enriched(spark, data_dir).filter(roster_scopes()[scope])
    return relations.associations(enriched, CATEGORICAL_COLUMNS)


def run_profile_missing_patterns(
    spark: SparkSession, data_dir: str, scope: str = "all"
) -> DataFrame:
    """Count how often each combination of null columns occurs."""
    return rows.count_null_patterns(
        _load_scoped_shifts(spark, data_dir, scope), list(SHIFT_COLUMNS)
    )


def run_profile_duplicate_rows(
    spark: SparkSession, data_dir: str, scope: str = "all", limit: int = 20
) -> DataFrame:
    """List the most frequently duplicated shift rows, ignoring lineage columns."""
    shifts = _load_scoped_shifts(spark, data_dir, scope)
    duplicates = rows.find_top_duplicates(
        shifts, list(SHIFT_COLUMNS), "row_id", "source_file", limit
    )
    output_cols = (
        "outlet_code",
        "outlet_name",
        "shift",
        "shift_date",
        "planned_seller",
    )
    return duplicates.select(
        "position", "first_row_id", "copies", "files", *output_cols
    )


def run_sample_by_segment(
    spark: SparkSession, data_dir: str, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a deterministic stratified sample of shifts for a preview, covering every segment."""
    output_cols = (*SHIFT_KEY, "planned_seller", "absence_code", "substitute_seller")
    shifts = load_shifts(spark, data_dir).select("row_id", "segment", *output_cols)
    sample = stratified_sample(shifts, ["segment"], "row_id", one_in, seed)
    return sample.select("row_id", "segment", "stratum_rows", *output_cols)


def run_approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column, for rosters too large to profile exactly."""
    enriched = load_enriched(spark, data_dir)
    return sketches.approx_distinct(enriched, ENRICHED_DATA_COLUMNS, roster_scopes())


def run_approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the numeric outlet columns per segment, with a bounded rank error."""
    return sketches.approx_quantiles(
        load_shifts(spark, data_dir), OUTLET_MEASURES, ["segment"]
    )


def run_approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as placeholder codes, in high-cardinality columns."""
    return sketches.find_frequent_values(
        load_shifts(spark, data_dir), HIGH_CARDINALITY_COLUMNS
    )


def _load_scoped_shifts(spark: SparkSession, data_dir: str, scope: str) -> DataFrame:
    """Load the cleaned shifts for one scope; only `assigned` needs the join with assignments."""
    loader = load_enriched if scope == "assigned" else load_shifts
    return loader(spark, data_dir).filter(roster_scopes()[scope])


def _load_frequencies(
    spark: SparkSession,
    data_dir: str,
    scopes: Scopes,
    names: Sequence[str] = ENRICHED_DATA_COLUMNS,
) -> DataFrame:
    return shift_frequencies(load_enriched(spark, data_dir), names, scopes)
