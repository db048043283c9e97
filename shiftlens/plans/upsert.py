"""Upserts into a roster table that keeps only the latest version of each shift."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shiftlens.functions.dates import week_start
from shiftlens.functions.staffing import has_shift_key
from shiftlens.operators.grouping import keep_latest
from shiftlens.operators.tasks import reduce_in_bounded_tasks
from shiftlens.plans.enrich import clean_shifts
from shiftlens.plans.sheet_grids import SHORT_SHIFT_COLUMNS, unpivot_rosters
from shiftlens.schemas import LINEAGE_COLUMNS, SHIFT_FIELDS, SHIFT_KEY
from shiftlens.sources.batches import BatchTable
from shiftlens.sources.tables import read_table
from shiftlens.workspace import materialize_as_table, resolve_output_folder

_VERSION_COLUMNS = {
    "outlet_code": "bigint",
    "shift": "string",
    "shift_date": "date",
    **dict.fromkeys(SHIFT_FIELDS, "string"),
    **LINEAGE_COLUMNS,
    "origin": "string",
    "slot": "int",
    "received_at": "timestamp_ntz",
}

# The version that sorts highest is kept. The shift fields are only deterministic tie-breakers.
_PRECEDENCE = (
    "received_at",
    "source_file",
    "source_row",
    "slot",
    "_is_incoming",
    *SHIFT_FIELDS,
)

# Range partitioning on these columns co-locates a roster line's shifts, which improves compression,
# and limits each task to writing a few week partitions.
_SORT_COLUMNS = ("week", *SHIFT_KEY)


class LatestRoster:
    """A table of one row per outlet, shift and date, stored in `output_dir` and partitioned by week.

    A merge writes new copies of only the affected partitions, and readers switch to them atomically
    when the write completes. Stored files are immutable, so an interrupted merge can safely
    be retried. Concurrent merges are not supported.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        columns = {**_VERSION_COLUMNS, "week": "date"}
        self._shifts = BatchTable(spark, output_dir, "latest_shifts", columns, "week")
        self._set_aside = BatchTable(spark, output_dir, "set_aside", _VERSION_COLUMNS)

    def merge(self, raw_shifts: DataFrame, origin: str) -> None:
        """Clean raw shifts, label them with `origin` and upsert them, keeping the latest versions.

        `raw_shifts` is read several times, so materialize it first if it is expensive to compute.
        """
        cleaned = (
            clean_shifts(raw_shifts)
            .withColumn("origin", lit(origin))
            .select(*_VERSION_COLUMNS)
        )
        self._set_aside.write(
            cleaned.filter(~has_shift_key()), self._set_aside.next_batch()
        )

        versions = cleaned.filter(has_shift_key()).withColumns(
            {"week": week_start(col("shift_date")), "_is_incoming": lit(True)}
        )
        if self._shifts.batches():
            # The date range bounds this list, and filtering on literals enables partition pruning.
            weeks = [row.week for row in versions.select("week").distinct().collect()]
            existing = self._shifts.read_last_partitions().filter(
                col("week").isin(weeks)
            )
            versions = versions.unionByName(
                existing.withColumn("_is_incoming", lit(False))
            )
        deduplicate = partial(keep_latest, keys=_SORT_COLUMNS, order=_PRECEDENCE)
        latest = reduce_in_bounded_tasks(
            versions, "outlet_code", deduplicate, ranges_of=_SORT_COLUMNS
        )
        self._shifts.write(latest, self._shifts.next_batch())

    def shifts(self) -> DataFrame:
        """Return the latest version of every shift."""
        return self._shifts.read_last_partitions().drop("week")

    def set_aside(self) -> DataFrame:
        """Return the distinct rows quarantined for a missing outlet, shift or date."""
        return self._set_aside.read().distinct()


def run_upsert_resent_rosters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the staged shifts, upsert the new and revised roster files, and return the result."""
    folder = resolve_output_folder(spark, output_dir, "upsert_resent_rosters")
    roster = LatestRoster(spark, folder)
    roster.merge(read_table(spark, data_dir, "shifts"), origin="stored")
    resent_shifts = unpivot_rosters(read_table(spark, data_dir, "sheet_rows"), folder)
    batch = materialize_as_table(
        resent_shifts.select(*SHORT_SHIFT_COLUMNS, "received_at")
    )
    roster.merge(batch, origin="batch")
    return roster.shifts().drop("slot", "received_at")
