"""Append-only Parquet tables written in numbered batches, so interrupted jobs can retry safely."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trunc

from shiftlens.schemas import Columns, to_ddl
from shiftlens.sources import storage
from shiftlens.sources.tables import build_parquet_writer

_BATCH_PREFIX = "batch="
_SUCCESS_SUFFIX = "/_SUCCESS"

# A week partition with this many log segments is compacted on its next append.
MAX_PIECES = 4


def week_partition_name(week: Column) -> Column:
    """Return the partition value for a week: its Monday, or `undated` if null."""
    return coalesce(trunc(week, "week").cast("string"), lit("undated"))


def collect_distinct_weeks(df: DataFrame) -> list[str]:
    """Collect the distinct `week` values to the driver; the date range bounds the result size."""
    return [row.week for row in df.select("week").distinct().collect()]


@dataclass(frozen=True)
class BatchTable:
    """A table with one directory per batch.

    A batch is committed once Spark writes its `_SUCCESS` marker, so readers never see partial data.
    Each write attempt goes to a new subdirectory, and readers use the latest committed attempt.
    Retries are therefore idempotent, even if interrupted, and no file is ever deleted.
    """

    spark: SparkSession
    folder: str
    name: str
    columns: Columns
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def path(self) -> str:
        """The root directory containing the batches."""
        return f"{self.folder}/{self.name}"

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write `df` as batch `batch_id` and return the stored rows."""
        storage.reserve_table_path(self.spark, self.folder, self.name, "batched")
        writer = build_parquet_writer(
            df.select(*self.columns), self.partition_by, self.cluster_by
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        attempt_path = self._attempt_path(
            batch_id, max(self._attempts(batch_id), default=0) + 1
        )
        writer.save(attempt_path)
        return self._read([attempt_path])

    def batches(self, before: int | None = None) -> list[int]:
        """List committed batch IDs in order, optionally only those below `before`.

        A batch starts only after the previous one commits, so only the last is checked.
        """
        names = storage.child_names(self.spark, self.path)
        batch_ids = (
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )
        started = sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )
        return started if started and self._is_complete(started[-1]) else started[:-1]

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 1 if there is none."""
        return max(self.batches(), default=0) + 1

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, defaulting to all committed batches."""
        selected_ids = self.batches() if batch_ids is None else batch_ids
        return self._read([self._batch_path(batch_id) for batch_id in selected_ids])

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for tables where each batch is a full snapshot."""
        if before is not None and self._is_complete(before - 1):
            return self.read([before - 1])
        return self.read(self.batches(before)[-1:])

    def read_pieces(self, segments: Iterable[tuple[int, str]]) -> DataFrame:
        """Read the given (batch ID, partition value) pairs without listing other partitions."""
        batch_path = cache(self._batch_path)
        paths = (
            f"{batch_path(n)}/{self.partition_by}={value}" for n, value in segments
        )
        return self._read([path for path in paths if storage.exists(self.spark, path)])

    def read_last_partitions(self) -> DataFrame:
        """Read the latest version of each partition, for batches that overwrite partitions."""
        latest_paths = {
            name: f"{batch_path}/{name}"
            for batch_path in map(self._batch_path, self.batches())
            for name in storage.child_names(self.spark, batch_path)
            if name.startswith(f"{self.partition_by}=")
        }
        return self._read(list(latest_paths.values()))

    def _batch_path(self, batch_id: int) -> str:
        if not (committed_attempts := self._attempts(batch_id, _SUCCESS_SUFFIX)):
            raise FileNotFoundError(f"{self.path} has no complete batch {batch_id}")
        return self._attempt_path(batch_id, max(committed_attempts))

    def _is_complete(self, batch_id: int) -> bool:
        return bool(self._attempts(batch_id, _SUCCESS_SUFFIX))

    def _attempt_path(self, batch_id: int, attempt: int | str) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch_id}/attempt={attempt}"

    def _attempts(self, batch_id: int, suffix: str = "") -> list[int]:
        paths = storage.glob_paths(
            self.spark, self._attempt_path(batch_id, "*") + suffix
        )
        return [int(path.removesuffix(suffix).rpartition("=")[2]) for path in paths]

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], to_ddl(self.columns)).limit(0)
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*self.columns)


class WeeklyLog:
    """Streaming state log, partitioned by week so that batch cost does not grow with history.

    Each batch appends a segment to every `week` it has rows for, then writes an index of all active
    segments. A week with `MAX_PIECES` segments is instead compacted into one, keeping only the rows
    that `compact` returns. A batch thus reads one index and a few segments per affected week.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        columns: Columns,
        compact: Callable[[DataFrame], DataFrame],
    ):
        self._table = BatchTable(
            spark, folder, name, {**columns, "week": "string"}, "week"
        )
        self._compact = compact

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append `rows` (evaluated twice). Call for every batch from 0; retries are idempotent."""
        index = self._index(batch_id - 1)
        weeks = collect_distinct_weeks(rows)
        if weeks_to_compact := [
            week for week in weeks if len(index.get(week, ())) >= MAX_PIECES
        ]:
            needs_compaction = col("week").isin(weeks_to_compact)
            compacted = self._compact(
                self.read(weeks_to_compact, before=batch_id).unionByName(
                    rows.filter(needs_compaction)
                )
            )
            rows = rows.filter(~needs_compaction).unionByName(compacted)
        for week in weeks:
            index[week] = (
                [batch_id]
                if week in weeks_to_compact
                else [*index.get(week, ()), batch_id]
            )
        self._table.write(rows, batch_id)
        storage.write_marker(*self._index_marker(batch_id), json.dumps(index))

    def read(self, weeks: Iterable[str] | None = None, *, before: int) -> DataFrame:
        """Read `weeks` (all by default) as of the start of batch `before`."""
        index = self._index(before - 1)
        selected_weeks = index if weeks is None else weeks
        return self._table.read_pieces(
            (n, week) for week in selected_weeks for n in index.get(week, ())
        )

    def _index(self, batch_id: int) -> dict[str, list[int]]:
        return json.loads(storage.read_marker(*self._index_marker(batch_id)) or "{}")

    def _index_marker(self, batch_id: int) -> tuple[SparkSession, str, str]:
        return (
            self._table.spark,
            self._table.folder,
            f"{self._table.name}.index/{batch_id}",
        )
