"""Change data feed for incrementally refreshing a dashboard's enriched shifts.

An enriched shift can change in only one way. Assignments apply to every week, so a *waiting* shift
(one whose outlet has no assignment) becomes assigned when the outlet's first assignment arrives.
All other rows are *final*. Each run therefore enriches only new shifts and checks waiting shifts
for updates. Storage is append-only: the changes a run emits are all that it adds to the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shiftlens.functions.staffing import is_assigned
from shiftlens.operators.joins import KeySet, lookup
from shiftlens.plans.enrich import enrich_shifts, flag_assigned
from shiftlens.schemas import ENRICHED_COLUMNS, Columns, to_ddl
from shiftlens.sources import storage
from shiftlens.sources.releases import Release, Releases
from shiftlens.sources.tables import build_parquet_writer, read_table
from shiftlens.workspace import materialize_as_table, resolve_output_folder

ADDED, UPDATED = "added", "updated"

_FINAL = "changes/is_waiting=false"
_WAITING = "changes/is_waiting=true"

_DELIVERY_COLUMNS = {
    "table_name": "string",
    "source_file": "string",
    "received_at": "timestamp_ntz",
}
_INTAKE_COLUMNS = {"run_no": "int", **_DELIVERY_COLUMNS, "row_count": "bigint"}
_CHANGE_COLUMNS = {"run_no": "int", "change": "string", **ENRICHED_COLUMNS}
_OUTLET_COLUMNS = {"outlet_code": "bigint"}


class ShiftFeed:
    """The enriched shifts published in `folder`, with their per-run change history.

    Each run atomically publishes its changes, its newly assigned outlets and a log of the files it
    ingested. Readers never see a partial run, and an interrupted run can safely be retried.
    Concurrent runs are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._releases = Releases(spark, folder, "shift_feed", "change feed")

    def run(
        self, shifts: DataFrame, assignments: DataFrame, run_no: int | None = None
    ) -> bool:
        """Ingest new data from the raw tables and return whether anything was ingested.

        The tables must be append-only. A file is new if no run has logged it with the same arrival
        time and row count, regardless of its age. Runs are numbered from 1 unless `run_no` is
        given. A `run_no` at or below the last one is treated as a replay and is a no-op.
        """
        runs = self._runs()
        last_run_no = runs[-1].notes["run_no"] if runs else 0
        run_no = last_run_no + 1 if run_no is None else run_no
        if run_no <= last_run_no:
            return False
        source_files = _summarize_deliveries("shifts", shifts).union(
            _summarize_deliveries("assignments", assignments)
        )
        ingested_files = self._read(runs, _INTAKE_COLUMNS, "intake")
        new_files = materialize_as_table(
            source_files.join(ingested_files, source_files.columns, "anti")
        )
        if new_files.isEmpty():
            return False

        with self._releases.publish() as release:
            release.notes["run_no"] = run_no
            run_no_col = lit(run_no).alias("run_no")
            new_files.select(run_no_col, "*").write.parquet(f"{release.path}/intake")
            incoming_outlets = (
                _filter_by_deliveries(new_files, "assignments", assignments)
                .select(*_OUTLET_COLUMNS)
                .dropna()
                .distinct()
            )
            existing_outlets = self._read(runs, _OUTLET_COLUMNS, "outlets").hint(
                "merge"
            )
            incoming_outlets.join(
                existing_outlets, "outlet_code", "anti"
            ).write.parquet(f"{release.path}/outlets")

            new_shifts = _filter_by_deliveries(new_files, "shifts", shifts).drop(
                "received_at"
            )
            if not new_files.join(
                ingested_files, list(_DELIVERY_COLUMNS), "semi"
            ).isEmpty():
                # An earlier run ingested only part of a file, so skip rows already published.
                published_ids = self._read(
                    runs, _CHANGE_COLUMNS, _FINAL, _WAITING
                ).select("row_id")
                new_shifts = new_shifts.join(
                    published_ids.hint("merge"), "row_id", "anti"
                )
            changes = self._changes(new_shifts, runs, release).withColumn(
                "run_no", run_no_col
            )
            is_waiting = ~is_assigned() & col("outlet_code").isNotNull()
            output_df = changes.select(*_CHANGE_COLUMNS, is_waiting.alias("is_waiting"))
            build_parquet_writer(output_df, "is_waiting").save(
                f"{release.path}/changes"
            )
        return True

    def changes(self, after: int = 0) -> DataFrame:
        """Return the rows `added` or `updated` by each run later than `after`, as of that run."""
        runs = (run for run in self._runs() if run.notes["run_no"] > after)
        return self._read(runs, _CHANGE_COLUMNS, _FINAL, _WAITING)

    def table(self, as_of: int | None = None) -> DataFrame:
        """Return a snapshot of the enriched shifts after run `as_of` (default: the latest run)."""
        runs = [
            run for run in self._runs() if as_of is None or run.notes["run_no"] <= as_of
        ]
        waiting_shifts = self._read(runs, ENRICHED_COLUMNS, _WAITING)
        flagged_shifts = flag_assigned(
            waiting_shifts, self._read(runs, _OUTLET_COLUMNS, "outlets")
        )
        return self._read(runs, ENRICHED_COLUMNS, _FINAL).unionByName(
            flagged_shifts.filter(~is_assigned())
        )

    def intake(self) -> DataFrame:
        """Return the files ingested per run and table, with arrival time and row count as read."""
        return self._read(self._runs(), _INTAKE_COLUMNS, "intake")

    def last_run(self) -> int:
        """Return the number of the last run that ingested data, or 0 if there is none."""
        return self._releases.get().notes["run_no"] if self._releases.numbers() else 0

    def _changes(
        self, new_shifts: DataFrame, previous_runs: list[Release], current_run: Release
    ) -> DataFrame:
        added = enrich_shifts(
            new_shifts,
            self._read([*previous_runs, current_run], _OUTLET_COLUMNS, "outlets"),
        )
        added = added.withColumn("change", lit(ADDED))
        newly_assigned = self._read([current_run], _OUTLET_COLUMNS, "outlets")
        if not previous_runs or newly_assigned.isEmpty():
            return added
        waiting_shifts = self._read(previous_runs, ENRICHED_COLUMNS, _WAITING)
        matched_shifts = KeySet(newly_assigned, list(_OUTLET_COLUMNS)).matching(
            waiting_shifts, spread_by=["row_id"]
        )
        updated = matched_shifts.withColumns(
            {"is_assigned": lit(1), "change": lit(UPDATED)}
        )
        return added.unionByName(updated)

    def _runs(self) -> list[Release]:
        return list(map(self._releases.get, self._releases.numbers()))

    def _read(
        self, runs: Iterable[Release], columns: Columns, *subdirs: str
    ) -> DataFrame:
        paths = (f"{run.path}/{subdir}" for run in runs for subdir in subdirs)
        if existing_paths := [
            path for path in paths if storage.exists(self._spark, path)
        ]:
            return self._spark.read.schema(to_ddl(columns)).parquet(*existing_paths)
        return self._spark.createDataFrame([], to_ddl(columns)).limit(0)


def refresh_dashboard(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Update the feed in `output_dir` from the tables in `data_dir` and return the new changes."""
    feed = ShiftFeed(spark, output_dir)
    last_run_no = feed.last_run()
    feed.run(
        read_table(spark, data_dir, "shifts"),
        read_table(spark, data_dir, "assignments"),
    )
    return feed.changes(after=last_run_no)


def run_publish_shift_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2022-03-21", "2022-04-25"),
) -> DataFrame:
    """Publish the data received before each cutoff, then the remainder, and return all changes."""
    feed = ShiftFeed(
        spark, resolve_output_folder(spark, output_dir, "publish_shift_changes")
    )
    tables = [read_table(spark, data_dir, name) for name in ("shifts", "assignments")]
    cutoff_filters = [
        col("received_at") < lit(cutoff).cast("timestamp_ntz") for cutoff in cutoffs
    ]
    for run_no, has_arrived in enumerate([*cutoff_filters, lit(True)], start=1):
        feed.run(*(table.filter(has_arrived) for table in tables), run_no)
    return feed.changes()


def _summarize_deliveries(table_name: str, df: DataFrame) -> DataFrame:
    by_file = df.groupBy(
        lit(table_name).alias("table_name"), "source_file", "received_at"
    )
    return by_file.agg(count("*").alias("row_count"))


def _filter_by_deliveries(
    deliveries: DataFrame, table_name: str, df: DataFrame
) -> DataFrame:
    """Filter `df` to the files in `deliveries` for `table_name`. The scan prunes older files."""
    files = deliveries.filter(col("table_name") == table_name).select(
        "source_file", "received_at"
    )
    min_received_at = files.agg(F.min("received_at").cast("string")).first()[0]
    recent_df = df.filter(
        col("received_at") >= lit(min_received_at).cast("timestamp_ntz")
    )
    return lookup(recent_df, files, files.columns, "semi", spread_by=["row_id"])
