"""Staffing rules as column expressions over cleaned shifts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, contains, when

from shiftlens.schemas import SHIFT_KEY


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_open_on(operating_days: Column, letter: Column) -> Column:
    """True if `operating_days` contains the letter. Case-sensitive; `L-V` is not a range."""
    return contains(operating_days, letter)


def has_shift_key() -> Column:
    """True if all shift key columns (outlet, shift and date) are non-null."""
    has_outlet, has_shift, has_date = (col(name).isNotNull() for name in SHIFT_KEY)
    return has_outlet & has_shift & has_date


def is_required() -> Column:
    """True if the outlet is open on the shift's day, so the shift needs a seller."""
    return col("is_required") == 1


def is_assigned() -> Column:
    """True if the shift's outlet appears in the assignments."""
    return col("is_assigned") == 1


def is_unplanned() -> Column:
    """True if no seller is planned, regardless of any absence or substitute."""
    return col("planned_seller").isNull()


def is_absent() -> Column:
    """True if an absence is recorded."""
    return col("absence_code").isNotNull()


def has_substitute() -> Column:
    """True if a substitute is recorded, with or without an absence."""
    return col("substitute_seller").isNotNull()


def is_covered_absence() -> Column:
    """True if an absence is recorded with a substitute."""
    return is_absent() & has_substitute()


def is_uncovered_absence() -> Column:
    """True if an absence is recorded without a substitute."""
    return is_absent() & ~has_substitute()


def is_unstaffed() -> Column:
    """True if there is no substitute and the planned seller is null or absent."""
    return ~has_substitute() & (is_unplanned() | is_absent())


def worker() -> Column:
    """Return the substitute if any, otherwise the planned seller if not absent, otherwise null."""
    return coalesce("substitute_seller", when(~is_absent(), col("planned_seller")))
