"""Tests for edge cases in report business rules and for the tables that reports publish."""

from __future__ import annotations

from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from shiftlens.plans import (
    absences,
    coverage,
    enrich,
    outlets,
    reconcile,
    sellers,
    sheet_grids,
)
from shiftlens.profiling import columns, numeric, relations, roster
from shiftlens.profiling.frequencies import value_frequencies
from shiftlens.sources.tables import read_published
from tests.support.compare import (
    assert_same_rows,
    collect_spec_rows,
    collect_sorted_tuples,
)
from tests.support.rows import (
    MONDAY,
    day,
    make_prepared_shifts,
    read_stored_rows,
    table,
    write_tables,
)
from tests.support.workbook_files import roster_header, roster_line


def january_date(day_of_month: int) -> date:
    return date(2022, 1, day_of_month)


def test_coverage_excludes_fully_planned_segments_and_counts_non_null_outlet_codes(
    spark,
):
    shifts = make_prepared_shifts(
        spark,
        [
            {"segment": "A", "substitute_seller": "8"},
            {"segment": "A", "planned_seller": "7", "absence_code": "ENF"},
            {"segment": "A", "operating_days": "SD"},
            {"segment": "FULL", "planned_seller": "7"},
            {"segment": "NEW", "outlet_code": None},
            {"segment": "nan"},
        ],
    )
    segments_with_gaps = [("A", 1, 2, 0.5, 1), ("NEW", 1, 0, None, -1)]
    assert (
        collect_sorted_tuples(coverage.coverage_by_segment(shifts))
        == segments_with_gaps
    )
    all_segments = collect_sorted_tuples(
        coverage.coverage_by_segment(shifts, include_covered=True)
    )
    assert all_segments == sorted([*segments_with_gaps, ("FULL", 0, 1, 0.0, 1)])


def test_enrichment_check_rejects_extra_rows_and_null_flags(spark):
    raw_df = table(spark, "shifts", [{}, {}])
    enriched_df = enrich.enrich_shifts(raw_df, table(spark, "assignments", [{}, {}]))
    enrich.check_enrichment(raw_df, enriched_df)
    for invalid_df in (
        enriched_df.union(enriched_df),
        enriched_df.withColumn("is_assigned", lit(None)),
    ):
        with pytest.raises(enrich.EnrichmentError):
            enrich.check_enrichment(raw_df, invalid_df)


def test_weekly_hours_count_overnight_overlap_once(spark):
    times = [
        (0, "22:00:00", "06:00:00"),
        (1, "05:00:00", "07:30:00"),
        (2, "09:00:00", "09:00:00"),
    ]
    rows = [
        {
            "planned_seller": "7",
            "shift_date": day(offset),
            "start_time": start,
            "end_time": end,
        }
        for offset, start, end in [*times, *times, (3, "9:30", "12:00:00")]
    ]
    hours = sellers.seller_weekly_hours(make_prepared_shifts(spark, rows))
    assert collect_sorted_tuples(hours) == [("7", MONDAY, 9.5, 3)]


def test_absence_spells_and_unstaffed_streaks_span_weekends(spark):
    friday, monday, next_friday = 4, 7, 11
    rows = [
        {"planned_seller": "7", "absence_code": "ENF", "shift_date": day(offset)}
        for offset in (friday, monday, next_friday)
    ]
    rows[-1]["substitute_seller"] = "8"
    shifts = make_prepared_shifts(spark, rows)

    assert collect_sorted_tuples(absences.absence_spells(shifts)) == [
        ("7", "ENF", january_date(7), january_date(10), 2, 0),
        ("7", "ENF", january_date(14), january_date(14), 1, 1),
    ]
    assert collect_sorted_tuples(outlets.unstaffed_streaks(shifts)) == [
        (1, january_date(7), january_date(10), 2, False)
    ]


def test_reverting_to_earlier_contract_creates_new_version(spark):
    contracts_by_week = {"03": "FIJO", "10": "FIJO", "24": None, "31": "FIJO"}
    rows = [
        {
            "seller_code": "7",
            "source_file": f"x_2022_01_{monday}.xlsx",
            "contract_type": contract,
        }
        for monday, contract in contracts_by_week.items()
    ]
    history = sellers.seller_history(table(spark, "sellers", rows))
    assert collect_sorted_tuples(
        history, "version_no", "valid_from", "valid_to", "contract_type"
    ) == [
        (1, january_date(3), january_date(24), "FIJO"),
        (2, january_date(24), january_date(31), None),
        (3, january_date(31), None, "FIJO"),
    ]


def test_group_keys_are_sorted_lexicographically(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, shifts=[{"planned_seller": c} for c in ("970", "T1", "1000")]
    )
    sorted_rows = absences.run_sort_by_group_keys(spark, data_dir).collect()
    assert [row.planned_seller for row in sorted_rows] == ["1000", "970", "T1"]


def test_unpivot_uses_custom_block_count_and_reports_rejected_files(spark, tmp_path):
    grids = {
        "wide": [*roster_header(14), roster_line("1", blocks=14)],
        "usual": [*roster_header(13), roster_line("1")],
        "no captions": [None, roster_header(14)[1], roster_line("1")],
    }
    rows = [
        {"source_file": file, "row_no": row_no, "cells": cells}
        for file, grid in grids.items()
        for row_no, cells in enumerate(grid)
        if cells
    ]
    data_dir = write_tables(tmp_path, sheet_rows=rows)
    shifts = sheet_grids.run_unpivot_column_blocks(spark, data_dir, data_dir, blocks=14)

    assert collect_sorted_tuples(shifts.groupBy("source_file").count()) == [
        ("wide", 14)
    ]
    assert collect_sorted_tuples(read_published(spark, data_dir, "rejected_files")) == [
        ("no captions", "headerless", 124),
        ("usual", "too_narrow", 116),
    ]


def test_nulls_are_counted_only_when_described_as_text(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), (None,)], "letter string")
    frequencies = value_frequencies(df, ["letter"])
    stat_columns = ("distinct_values", "top_value", "top_count")
    assert collect_sorted_tuples(
        columns.describe_as_text(frequencies), *stat_columns
    ) == [(3, "nan", 2)]
    assert collect_sorted_tuples(
        columns.describe_values(frequencies), *stat_columns
    ) == [(2, "a", 1)]


def test_statistics_match_pandas_for_large_values_with_small_variance(spark):
    offsets = pd.DataFrame({"x": [0.0, 1, 1, 2, 9, 4], "y": [5.0, 3, 4, 4, 0, 4]})
    shifted_df = spark.createDataFrame(offsets + 1e9)
    profile = numeric.numeric_profile(value_frequencies(shifted_df, ["x"])).first()
    correlation = relations.correlations(shifted_df, ["x", "y"]).first()

    x = offsets.x
    assert [profile.stddev, profile.skewness, profile.kurtosis] == pytest.approx(
        [x.std(), x.skew(), x.kurt()]
    )
    assert [correlation.pearson, correlation.spearman] == pytest.approx(
        [offsets.corr().x.y, offsets.rank().corr().x.y]
    )


@pytest.mark.parametrize(
    ("values", "defined"),
    [
        ([1.0], 0),
        ([1.0, 2.0], 1),
        ([1.0, 2.0, 4.0], 2),
        ([0.1] * 7, 1),
        ([1.0, 2.0, 4.0, 4.0], 3),
    ],
)
def test_higher_moments_are_null_for_small_or_constant_samples(spark, values, defined):
    df = spark.createDataFrame([(value,) for value in values], "x double")
    profile = numeric.numeric_profile(value_frequencies(df, ["x"])).first()
    moments = [profile.stddev, profile.skewness, profile.kurtosis]
    assert [moment is not None for moment in moments] == [i < defined for i in range(3)]


@pytest.mark.parametrize(
    ("query", "published"),
    [
        (
            roster.run_profile_report,
            {
                "profile/overview": "profile_overview",
                "profile/columns": "profile_columns",
                "profile/numeric": "profile_numeric",
                "profile/alerts": "profile_alerts",
            },
        ),
        (
            reconcile.run_reconcile_outlets,
            {
                "unassigned_outlets": "anti_join_unassigned_outlets",
                "unrostered_outlets": "anti_join_unrostered_outlets",
                "absences_at_unassigned": "filter_absence_at_unassigned",
            },
        ),
        (outlets.run_outlet_master, {"outlet_master": "outlet_master"}),
    ],
)
def test_rerun_replaces_published_tables(spark, odd_dir, tmp_path, query, published):
    initial_dir = write_tables(
        tmp_path, shifts=[{"outlet_code": 555, "absence_code": "ENF"}]
    )
    for data_dir in (initial_dir, odd_dir):
        query(spark, data_dir, str(tmp_path))
    for name, spec_name in published.items():
        assert_same_rows(
            read_published(spark, str(tmp_path), name),
            collect_spec_rows(spec_name, odd_dir),
        )


def test_seller_dedup_reports_row_counts_and_is_idempotent(spark, odd_dir, tmp_path):
    versions = sellers.run_dedup_keep_first(spark, odd_dir, str(tmp_path))
    rows_before, rows_after = read_published(spark, str(tmp_path), "row_counts").first()
    assert rows_before == len(read_stored_rows(odd_dir, "sellers")) > rows_after
    assert (
        rows_after
        == versions.count()
        == sellers.deduplicate_seller_versions(versions).count()
    )


@pytest.mark.parametrize("scope", ["assigned", "required"])
def test_missing_patterns_profile_filters_by_scope(spark, odd_dir, scope):
    patterns = roster.run_profile_missing_patterns(spark, odd_dir, scope).collect()
    row_counts = {
        row["scope"]: row["row_count"]
        for row in collect_spec_rows("profile_overview", odd_dir)
    }
    assert (
        sum(row.row_count for row in patterns) == row_counts[scope] < row_counts["all"]
    )
