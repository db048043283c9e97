"""Current and historical snapshots of the loads that make up a data folder's roster tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shiftlens.schemas import Columns, to_ddl
from shiftlens.sources.releases import Releases

LOADED_TABLES = ("shifts", "assignments", "sellers")

_LOADS = "loads"
_PINNED_PATH_PATTERN = re.compile(r"(.+)@v(\d+)")


@dataclass(frozen=True)
class Snapshot:
    """The state of a data folder after a load. `loads` holds the load numbers active at that time.

    Each load has an immutable partition folder in every table. A folder of plain Parquet tables
    has no loads.
    """

    spark: SparkSession
    data_dir: str
    loads: tuple[int, ...] = ()

    def root(self, table: str) -> str:
        """Return the base path for all loads of `table`, including aborted and superseded ones."""
        return f"{self.data_dir}/{_LOADS}/{table}"

    def folders(self, table: str) -> list[str]:
        """Return this snapshot's partition folders under `root`, oldest first."""
        return [f"{self.root(table)}/load={number}" for number in self.loads]

    def pattern(self, table: str) -> str:
        """Return a glob pattern matching `folders`, for readers that accept only one path."""
        return f"{self.root(table)}/load={{{','.join(map(str, self.loads))}}}"

    def read(self, table: str, columns: Columns) -> DataFrame:
        """Read the rows that this snapshot's loads added to `table`."""
        if not self.loads:
            return self.spark.createDataFrame([], to_ddl(columns)).limit(0)
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", self.root(table)
        )
        return reader.parquet(*self.folders(table)).select(*columns)


def get_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    """Return the latest committed snapshot, or the pinned version for a path such as `data@v3`."""
    if pinned_match := _PINNED_PATH_PATTERN.fullmatch(data_dir):
        releases = _releases(spark, pinned_match[1])
        if releases.numbers():
            return _get_snapshot_at(releases, int(pinned_match[2]))
    releases = _releases(spark, data_dir)
    committed_loads = releases.numbers()
    return (
        _get_snapshot_at(releases, committed_loads[-1])
        if committed_loads
        else Snapshot(spark, data_dir)
    )


def pin_data_dir(spark: SparkSession, data_dir: str) -> str:
    """Return a path pinned to the current snapshot, isolating all table reads from later loads."""
    snapshot = get_snapshot(spark, data_dir)
    return f"{snapshot.data_dir}@v{snapshot.loads[-1]}" if snapshot.loads else data_dir


def list_snapshots(spark: SparkSession, data_dir: str) -> list[Snapshot]:
    """Return the snapshot for each committed load, oldest first."""
    releases = _releases(spark, data_dir)
    return [_get_snapshot_at(releases, number) for number in releases.numbers()]


@contextmanager
def next_load(base: Snapshot) -> Iterator[Snapshot]:
    """Yield `base` extended with a new load, whose partition the caller must write in each table.

    If the block succeeds, the snapshot is committed atomically across all tables. Otherwise its
    writes are never visible to readers. Loads must not run concurrently.
    """
    with _releases(base.spark, base.data_dir).publish() as release:
        loads = release.notes[_LOADS] = (*base.loads, release.number)
        yield Snapshot(base.spark, base.data_dir, loads)


def _releases(spark: SparkSession, data_dir: str) -> Releases:
    return Releases(spark, data_dir, _LOADS, "loaded")


def _get_snapshot_at(releases: Releases, number: int) -> Snapshot:
    return Snapshot(
        releases.spark, releases.folder, tuple(releases.get(number).notes[_LOADS])
    )
