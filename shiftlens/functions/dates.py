"""Date, week and time-of-day expressions. Unparseable strings return null instead of raising."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract,
    replace,
    substring,
    trunc,
    weekday,
    when,
)

# Spanish weekday letters, Monday to Sunday, as used in `operating_days`.
WEEKDAY_LETTERS = "LMXJVSD"

SECONDS_PER_DAY = 24 * 60 * 60

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(f"The period from {self.first} to {self.last} has no day")

    @classmethod
    def parse(cls, text: str | None) -> Period | None:
        """Read one day, `2022-03-01`, or a range, `2022-03-01..2022-03-31`. None stays None."""
        if text is None:
            return None
        start, _, end = text.partition("..")
        return cls(
            date.fromisoformat(start),
            date.fromisoformat(end if ".." in text else start),
        )

    def contains(self, day: Column) -> Column:
        """Return whether the date falls within the period."""
        return day.between(self.first, self.last)

    def whole_weeks(self) -> Period:
        """Return the period extended back to Monday, so it includes the start of every week."""
        return Period(self.first - timedelta(self.first.weekday()), self.last)


def parse_date(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date, optionally followed by a space and `HH:mm:ss`."""
    well_formed = text.rlike(rf"\A{_DATE_PATTERN}(?:\z| {_TIME_PATTERN}\z)")
    return when(well_formed, text.try_cast("date"))


def weekday_letter(day: Column) -> Column:
    """Return the date's weekday letter from `WEEKDAY_LETTERS`."""
    return get(lit(list(WEEKDAY_LETTERS)), weekday(day))


def week_start(day: Column) -> Column:
    """Return the Monday of the date's week."""
    return trunc(day, "week")


def file_week(file_name: Column) -> Column:
    """Extract a workbook's week start (Monday) from the first `yyyy_MM_dd` in its file name."""
    date_str = regexp_extract(file_name, r"\d{4}_\d\d_\d\d", 0)
    return parse_date(replace(date_str, lit("_"), lit("-")))


def clock_seconds(text: Column) -> Column:
    """Convert an `HH:mm:ss` time (00:00:00 to 23:59:59) to seconds since midnight."""
    hours, minutes, seconds = (
        substring(text, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    return when(
        text.rlike(rf"\A{_TIME_PATTERN}\z"), hours * 3600 + minutes * 60 + seconds
    )
