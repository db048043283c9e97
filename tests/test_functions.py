"""Table-driven tests for the column cleaning and parsing functions."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shiftlens.functions import dates, text
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import day, make_prepared_shifts


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of `cases` to its value, and null to null."""

    def assert_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        cases = {**cases, None: None}
        df = spark.createDataFrame([(value,) for value in cases], f"value {input_type}")
        results = [row[0] for row in df.select(column_fn(F.col("value"))).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def unchanged(*values) -> dict:
    return {value: value for value in values}


def map_to_null(*values) -> dict:
    return dict.fromkeys(values)


def test_blank_text_is_null_but_padded_text_is_preserved(check):
    blanks = map_to_null("", "  ", "\t", "\xa0", "\r\n", "\N{EM SPACE}\x85")
    check(
        text.blank_to_null,
        blanks | unchanged(" a ", "\na", "~", "é", "\N{ZERO WIDTH SPACE}"),
    )


def test_null_markers_require_exact_match(check):
    non_markers = unchanged("NAN", "NAVE", " nan", "nan\n", "San Fernando", "")
    check(text.marker_to_null, map_to_null("nan", "NA", "N/A", "NULL") | non_markers)


def test_null_pattern_matches_anywhere_unless_anchored(check):
    cases = map_to_null("nan", " ") | unchanged("NAN")
    check(
        lambda col: text.pattern_to_null(col, "nan"),
        cases | map_to_null("San Fernando"),
    )
    check(
        lambda col: text.pattern_to_null(col, "^nan$"),
        cases | unchanged("San Fernando"),
    )


def test_strips_only_one_trailing_float_suffix(check):
    stripped = {"1234.0": "1234", "1.0.0": "1.0", "ñ.0": "ñ"}
    check(
        text.strip_float_suffix,
        stripped | unchanged("10.05", "007", "100", "1.0 ", "1.0\n"),
    )


def test_parses_integers_without_precision_loss(check):
    valid_cases = {"7": 7, "007": 7, "-3.0": -3, "9007199254740993.0": 2**53 + 1}
    check(
        text.whole_number,
        valid_cases | map_to_null("1.5", "1.00", "1e3", " 1", "1\n", "9" * 20, "٣"),
    )


def test_parses_decimal_numbers(check):
    check(
        text.decimal_number,
        {"4": 4.0, "-0.25": -0.25} | map_to_null("NaN", "inf", "1d", "4,5", ""),
    )


def test_non_finite_numbers_become_null(check):
    cases = map_to_null(math.nan, math.inf, -math.inf) | unchanged(0.0, -1e308)
    check(text.finite_or_null, cases, "double")


def test_formats_doubles_without_scientific_notation(check):
    cases = {
        4.0: "4.0",
        0.1: "0.1",
        12345678.0: "12345678.0",
        -0.00025: "-0.00025",
        0.0: "0.0",
    }
    check(lambda col: text.format_as_string(col, DoubleType()), cases, "double")


def test_parses_only_valid_iso_dates(check):
    valid_cases = {
        "2022-01-03": date(2022, 1, 3),
        "2024-02-29 23:59:59": date(2024, 2, 29),
    }
    invalid_formats = map_to_null(
        "03/01/2022", "2022-1-3", "2022", "2022-01-03T00:00:00", "2022-01-03 "
    )
    check(
        dates.parse_date,
        valid_cases
        | invalid_formats
        | map_to_null("2022-02-30", "2022-01-03 24:00:00"),
    )


def test_weeks_start_on_monday(check):
    weekday_letters = {
        date(2022, 1, 3 + offset): letter for offset, letter in enumerate("LMXJVSD")
    }
    check(dates.weekday_letter, weekday_letters, "date")
    check(dates.week_start, dict.fromkeys(weekday_letters, date(2022, 1, 3)), "date")


def test_file_week_uses_first_date_in_file_name(check):
    cases = {"a_2022_01_03_2023_01_02.xlsx": date(2022, 1, 3)}
    check(
        dates.file_week, cases | map_to_null("a_2022_13_01_2023_01_02.xlsx", "a.xlsx")
    )


def test_parses_times_as_seconds_since_midnight(check):
    check(
        dates.clock_seconds,
        {"00:00:00": 0, "23:59:59": 86399} | map_to_null("9:30", "24:00:00"),
    )


def test_operating_days_match_single_uppercase_letters(spark):
    patterns = ["LMXJV", "L, X, V", "L-V", "lmxjv", None]
    wednesdays = [{"operating_days": days, "shift_date": day(2)} for days in patterns]
    null_marker_on_monday = {"operating_days": "NULL"}
    invalid_date = {"shift_date": "festivo"}
    shifts = make_prepared_shifts(
        spark, [*wednesdays, null_marker_on_monday, invalid_date]
    )
    assert [
        flag for _, flag in collect_sorted_tuples(shifts, "row_id", "is_required")
    ] == [1, 1, 0, 0, 0, 0, 0]
