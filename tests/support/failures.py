"""Fault injection helpers that fail a job at a specific point."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from shiftlens.sources import storage
from shiftlens.sources.batches import BatchTable

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stop_while_writing(table_name: str):
    """Inject and expect a failure that leaves a batch's rows without a `_SUCCESS` marker."""
    original_write = BatchTable.write

    def failing_write(table: BatchTable, df, batch: int):
        result = original_write(table, df, batch)
        if table.name == table_name:
            max(Path(table.path, f"batch={batch}").glob("*/_SUCCESS")).unlink()
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return result

    with mock.patch.object(BatchTable, "write", failing_write), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


@contextmanager
def stop_before_publishing(name: str):
    """Inject and expect a failure between writing a release of `name` and its publish marker."""
    original_add_marker = storage.add_marker

    def failing_add_marker(spark, folder: str, marker: str, text: str):
        if Path(folder).name == name and marker.startswith("published/"):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_add_marker(spark, folder, marker, text)

    with mock.patch.object(storage, "add_marker", failing_add_marker):
        with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
            yield
