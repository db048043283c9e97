"""Tests for physical plan properties that affect query scalability."""

from __future__ import annotations

import re

import pytest

from shiftlens.layout import DEFAULT_LAYOUT
from shiftlens.plans import coverage, enrich, lookups, sellers
from shiftlens.profiling import roster
from shiftlens.sources import workbooks
from shiftlens.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operator_names(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_coverage_report_prunes_columns_and_aggregates_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(coverage.run_coverage_by_segment(spark, sample_dir))
    operators = get_operator_names(plan)

    assert operators.count("Scan") == operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    scanned_columns = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1])
    assert scanned_columns == [
        "outlet_code",
        "operating_days",
        "shift_date",
        "planned_seller",
        "segment",
    ]


def test_lookup_filters_are_pushed_down(spark, sample_dir, plan_of):
    outlet_plan = plan_of(lookups.run_filter_by_outlet(spark, sample_dir, 5))
    date_plan = plan_of(lookups.run_filter_by_date(spark, sample_dir, "2022-02-01"))
    assert re.search(r"PushedFilters: .*EqualTo\(outlet_code,5\)", outlet_plan)
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(shift_date,2022-02-01\)", date_plan
    )


def test_parsing_workbooks_into_shifts_does_not_shuffle(spark, sample_dir, plan_of):
    pages = workbooks.decode(read_table(spark, sample_dir, "workbooks"))
    operators = get_operator_names(
        plan_of(workbooks.shift_rows(pages, DEFAULT_LAYOUT.roster))
    )
    assert operators.count("MapInArrow") == 1
    assert not any("Exchange" in op for op in operators)


def test_seller_dedup_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    versions = sellers.deduplicate_seller_versions(
        read_table(spark, sample_dir, "sellers")
    )
    operators = get_operator_names(plan_of(versions))
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"


def test_all_columns_and_scopes_are_profiled_in_one_scan(spark, sample_dir, plan_of):
    plan = plan_of(roster.run_profile_columns(spark, sample_dir))
    assert len(re.findall(r"Location: .*shifts\.parquet", plan)) == 1
    assert not any("Python" in op or "Arrow" in op for op in get_operator_names(plan))


def test_cleaning_codegen_stays_below_jit_method_size_limit(spark, sample_dir, capsys):
    enrich.load_shifts(spark, sample_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
