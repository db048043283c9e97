"""Expressions for missing values, codes and numbers in string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, length, lit, substring, when
from pyspark.sql.types import DataType, DoubleType

# Sentinel strings that spreadsheets and earlier exports use for missing values.
MISSING_MARKERS = ("nan", "NA", "N/A", "NULL")

# Placeholder used by summaries that count missing values as their own category.
MISSING_TEXT = "nan"

DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Enough optional decimal places to format the smallest double without scientific notation.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def is_blank(text: Column) -> Column:
    """True if the string is empty or only Unicode whitespace, including non-breaking spaces."""
    # Nearly all values start with visible ASCII, so the range check short-circuits the regex.
    return ~text.between("!", "~") & text.rlike(r"\A\p{IsWhite_Space}*\z")


def is_missing_marker(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """True if the string equals a missing-value marker (case- and whitespace-sensitive)."""
    return text.isin(*markers)


def has_value(text: Column) -> Column:
    """True if the string is neither a missing-value marker nor blank. Null input returns null."""
    return ~(is_missing_marker(text) | is_blank(text))


def blank_to_null(text: Column) -> Column:
    """Replace blank strings with null, leaving other values unchanged and untrimmed."""
    return when(~is_blank(text), text)


def marker_to_null(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace strings that exactly match a missing-value marker with null."""
    return when(~is_missing_marker(text, markers), text)


def missing_to_null(text: Column) -> Column:
    """Replace blank strings and missing-value markers with null."""
    return when(has_value(text), text)


def pattern_to_null(text: Column, pattern: str) -> Column:
    """Replace strings that are blank or contain a match for the regex with null."""
    return when(~(is_blank(text) | text.rlike(pattern)), text)


def strip_float_suffix(code: Column) -> Column:
    """Strip one trailing `.0` left by a float conversion; `10.05` and `007` are unchanged."""
    return when(code.endswith(".0"), substring(code, 1, length(code) - 2)).otherwise(
        code
    )


def clean_code(code: Column) -> Column:
    """Strip the float suffix from a seller code, or return null if the code is missing."""
    return when(has_value(code), strip_float_suffix(code))


def whole_number(text: Column) -> Column:
    """Parse an integer with an optional `.0` suffix; return null for anything else."""
    return when(
        text.rlike(r"\A-?[0-9]+(\.0)?\z"), strip_float_suffix(text).try_cast("bigint")
    )


def decimal_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and fraction; return null for anything else."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


# Parser for each numeric type used in roster columns.
NUMBER_PARSERS = {"bigint": whole_number, "double": decimal_number}


def finite_or_null(number: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    # Spark orders NaN above infinity, so one comparison catches all three.
    return when(F.abs(number.cast("double")) < float("inf"), number)


def format_as_string(value: Column, data_type: DataType) -> Column:
    """Format a value as a string, preserving nulls. Doubles get a decimal point and no exponent."""
    if not isinstance(data_type, DoubleType):
        return value.cast("string")
    abs_val = F.abs(value)
    is_scientific = ((abs_val >= 1e7) & (abs_val < float("inf"))) | (
        (abs_val > 0) & (abs_val < 1e-3)
    )
    fixed_point = call_function("format_number", value, lit(_PLAIN_DECIMAL_FORMAT))
    # Adding zero normalizes -0.0 to 0.0, so equal values produce the same string.
    return when(is_scientific, fixed_point).otherwise((value + 0.0).cast("string"))
