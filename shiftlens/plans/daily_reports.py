"""Daily job that builds all standard reports from staged CSV files, without reading workbooks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shiftlens.functions.staffing import is_absent, is_assigned
from shiftlens.operators.grouping import with_total
from shiftlens.operators.joins import orphan_keys
from shiftlens.operators.reshape import stack_cases
from shiftlens.plans.absences import absence_cover_counts, shifts_by_segment_seller
from shiftlens.plans.coverage import coverage_by_segment, coverage_totals
from shiftlens.plans.export import EXPORT_NAME
from shiftlens.plans.sellers import count_seller_versions
from shiftlens.plans.staged_files import RosterTables, enrich_staged_csv
from shiftlens.plans.substitutions import (
    OUTLET_SUBSTITUTION,
    substitution_counts,
    substitution_counts_by_outlet,
)
from shiftlens.profiling.columns import describe_as_text
from shiftlens.profiling.roster import shift_frequencies
from shiftlens.schemas import SHIFT_COLUMNS
from shiftlens.sources.csv_tables import write_csv
from shiftlens.sources.tables import publish_together
from shiftlens.workspace import materialize_as_table

REPORT_KEYS = ("segment", *OUTLET_SUBSTITUTION)

_OUTLET_KEY = ["outlet_code"]


def build_standard_reports(
    tables: RosterTables, preview_rows: int = 20
) -> dict[str, DataFrame]:
    """Build the coverage, absence, substitution and orphan outlet reports, keyed by name."""
    shifts, assignments, sellers = tables
    per_seller = shifts_by_segment_seller(shifts)
    per_outlet = substitution_counts_by_outlet(shifts)

    def preview(df: DataFrame) -> DataFrame:
        return df.orderBy(*OUTLET_SUBSTITUTION).limit(preview_rows)

    return {
        "coverage_by_segment": coverage_by_segment(shifts),
        "coverage_totals": coverage_totals(shifts),
        "absence_cover_counts": absence_cover_counts(shifts),
        "shifts_by_segment_seller": with_total(per_seller, "shifts", "all_shifts"),
        "substitution_counts": substitution_counts(shifts),
        "substitution_counts_by_outlet": per_outlet,
        "first_outlet_groups": preview(per_outlet),
        "first_required_outlet_groups": preview(
            per_outlet.filter(col("required_shifts") > 0)
        ),
        "anti_join_unassigned_outlets": orphan_keys(
            shifts, assignments, _OUTLET_KEY, "shift_rows"
        ),
        "anti_join_unrostered_outlets": orphan_keys(
            assignments, shifts, _OUTLET_KEY, "assignment_rows"
        ),
        "seller_versions": count_seller_versions(sellers),
    }


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union the reports in long format: `report`, `REPORT_KEYS`, `measure`, `value`.

    Key columns missing from a report are filled with null.
    """

    def unpivot_report(name: str, report: DataFrame) -> DataFrame:
        keys = (
            (
                key
                if key in report.columns
                else lit(None).cast(SHIFT_COLUMNS[key]).alias(key)
            )
            for key in REPORT_KEYS
        )
        measures = {
            measure: {"value": col(measure).cast("double")}
            for measure in report.columns
            if measure not in REPORT_KEYS
        }
        return report.select(
            lit(name).alias("report"), *keys, stack_cases("measure", measures)
        )

    return reduce(
        DataFrame.union,
        (unpivot_report(name, report) for name, report in reports.items()),
    )


def staged_csv_to_reports(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish the standard reports for the staged files in `input_dir` and return them unpivoted.

    The output of `build_standard_reports`, plus `quality_report` and `absences_at_unassigned`,
    forms one release of `reports` that fully replaces the previous one. `malformed_records` and the
    CSV export of the enriched shifts are written alongside it. Parsing and enrichment run once, and
    each report then reads only the columns it needs.
    """
    tables = enrich_staged_csv(spark, input_dir, output_dir)
    shifts = materialize_as_table(tables.shifts)
    with publish_together(spark, output_dir, "reports") as write_report:
        write_report(
            describe_as_text(shift_frequencies(shifts)).drop("scope"), "quality_report"
        )
        write_report(
            shifts.filter(is_absent() & ~is_assigned()), "absences_at_unassigned"
        )
        reports = build_standard_reports(tables._replace(shifts=shifts))
        published_reports = {
            name: write_report(df, name) for name, df in reports.items()
        }
        write_csv(shifts, output_dir, EXPORT_NAME)
    return unpivot_reports(published_reports)
