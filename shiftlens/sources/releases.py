"""Publish versioned outputs atomically, so readers never see a partial write."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shiftlens.sources import storage

_BEGUN, _PUBLISHED = "begun", "published"


@dataclass(frozen=True)
class Release:
    """A numbered version of an output, with its path and writer-supplied metadata in `notes`."""

    number: int
    path: str
    notes: dict


@dataclass(frozen=True)
class Releases:
    """The versions of output `name` in `folder`. The latest published version is current.

    Each version is written to a new folder and published by atomically creating a marker file.
    Files are never modified or deleted, so a failed write leaves the current version intact and
    in-progress reads can finish on the version they started with. Writers must not run concurrently.
    """

    spark: SparkSession
    folder: str
    name: str
    kind: str

    @contextmanager
    def publish(self) -> Iterator[Release]:
        """Yield a new release to write and annotate, and publish it if the block succeeds."""
        root = storage.reserve_table_path(self.spark, self.folder, self.name, self.kind)
        number = max(self._numbers(_BEGUN), default=0) + 1
        storage.add_marker(self.spark, root, f"{_BEGUN}/{number}", "")
        release = Release(number, self._path(number), {})
        yield release
        storage.add_marker(
            self.spark, root, f"{_PUBLISHED}/{number}", json.dumps(release.notes)
        )

    def numbers(self) -> list[int]:
        """Return the published release numbers in ascending order."""
        return self._numbers(_PUBLISHED)

    def get(self, number: int | None = None) -> Release:
        """Return a published release (the current one by default), or raise `FileNotFoundError`."""
        number = max(self.numbers(), default=0) if number is None else number
        notes_json = storage.read_marker(
            self.spark, self._root, f"{_PUBLISHED}/{number}"
        )
        if notes_json is None:
            raise FileNotFoundError(
                f"{self._root} has no such published {self.kind} release"
            )
        return Release(number, self._path(number), json.loads(notes_json))

    def is_up_to_date(self) -> bool:
        """Return whether a release exists and the most recent write completed."""
        return max(self._numbers(_BEGUN), default=0) in self.numbers()

    @property
    def _root(self) -> str:
        return f"{self.folder}/{self.name}"

    def _path(self, number: int) -> str:
        return f"{self._root}/v{number:06}"

    def _numbers(self, state: str) -> list[int]:
        return sorted(
            map(int, storage.list_marker_names(self.spark, self._root, state))
        )
