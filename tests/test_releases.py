"""Releases are committed atomically and leave earlier releases unchanged."""

from __future__ import annotations

import pytest

from shiftlens.sources import storage
from shiftlens.sources.releases import Releases
from tests.support.failures import INJECTED_FAILURE_MESSAGE
from tests.support.rows import write_files


@pytest.fixture
def releases(spark, tmp_path) -> Releases:
    return Releases(spark, str(tmp_path), "report", "test")


def test_only_successful_publish_updates_current_release(releases):
    assert releases.numbers() == [] and not releases.is_up_to_date()
    with releases.publish() as first:
        first.notes["rows"] = 3
        with pytest.raises(FileNotFoundError):
            releases.get()
    with pytest.raises(RuntimeError), releases.publish() as failed:
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)
    assert releases.get() == first and not releases.is_up_to_date()

    with releases.publish() as third:
        assert releases.get() == first
    assert len({first.path, failed.path, third.path}) == 3
    assert (releases.get(), releases.get(1), releases.numbers()) == (
        third,
        first,
        [1, 3],
    )
    assert releases.is_up_to_date()


def test_releases_are_ordered_numerically(releases):
    for number in range(1, 11):
        with releases.publish() as release:
            assert release.number == number
    assert releases.get().number == 10


def test_rejects_unmanaged_folder_and_duplicate_marker(spark, releases, tmp_path):
    folder = write_files(tmp_path, {"report/mine.txt": "keep"})
    with pytest.raises(FileExistsError), releases.publish():
        pass
    storage.add_marker(spark, folder, "once", "first")
    with pytest.raises(FileExistsError):
        storage.add_marker(spark, folder, "once", "second")
    assert storage.read_marker(spark, folder, "once") == "first"
