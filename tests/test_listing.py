"""Tests for paginated, distributed folder listing and parallel file reads."""

from __future__ import annotations

import hashlib
import os
import uuid
from unittest import mock

import pytest
from pyarrow import fs
from pyspark.sql import DataFrameWriter

from shiftlens.plans.workbook_scans import scan_workbook_directory
from shiftlens.sources import files, storage
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import write_files


@pytest.fixture
def store(spark, tmp_path):
    """Yield the URI of a fake remote store's `drop` folder, backed by `tmp_path / "drop"`."""
    name = f"store{uuid.uuid4().hex}"
    root = str(tmp_path)
    mount_key = f"fs.viewfs.mounttable.{name}.link./drop"
    spark._jsc.hadoopConfiguration().set(
        mount_key, f"file://{write_files(tmp_path / 'drop', {})}"
    )
    with mock.patch.dict(files._STORE_FACTORIES):
        files.register_store(
            "viewfs", lambda _: fs.SubTreeFileSystem(root, fs.LocalFileSystem())
        )
        yield f"viewfs://{name}/drop"


def test_remote_store_listing_and_files_match_mounted_folder(spark, tmp_path, store):
    assert files.list_folder(spark, store).isEmpty()
    contents = {"é 1%20.xlsx": b"one", "_empty.xlsx": b"", "old/deep/2.xlsx": b"two"}
    mounted_dir = write_files(tmp_path / "drop", contents)
    for name in contents:
        os.utime(f"{mounted_dir}/{name}", (1_650_000_000, 1_650_000_000))
    remote, local = (
        files.list_folder(spark, path, recursive=True) for path in (store, mounted_dir)
    )
    assert (
        collect_sorted_tuples(remote) == collect_sorted_tuples(local)
        and local.count() == 3
    )
    scan = scan_workbook_directory(spark, store)
    assert collect_sorted_tuples(scan, "file_path", "size_bytes") == [
        ("_empty.xlsx", 0),
        ("é 1%20.xlsx", 3),
    ]


def test_remote_listing_writes_each_page_before_fetching_next(spark, tmp_path, store):
    write_files(tmp_path / "drop", {f"{n}.xlsx": "" for n in range(25)})
    fetched_names, fetch_counts_at_write = [], []
    original_entries = storage.folder_entries
    original_write = DataFrameWriter.parquet

    def entries_spy(*args):
        for entry in original_entries(*args):
            fetched_names.append(entry.name)
            yield entry

    def write_spy(*args):
        fetch_counts_at_write.append(len(fetched_names))
        original_write(*args)

    with (
        mock.patch.object(storage, "folder_entries", entries_spy),
        mock.patch.object(DataFrameWriter, "parquet", write_spy),
        mock.patch.object(files, "STORE_PAGE_ROWS", 10),
    ):
        listing = files.list_folder(spark, store)
    assert fetch_counts_at_write == [10, 20, 25]
    assert collect_sorted_tuples(listing, "file_path") == sorted(
        (f"{n}.xlsx",) for n in range(25)
    )


def test_folders_at_same_depth_are_listed_in_parallel(spark, tmp_path):
    tree = {f"agency {n}/_deep/é{n}.csv": "x" * n for n in range(20)}
    listing = files.list_folder(
        spark, write_files(tmp_path, {**tree, ".top": ""}), recursive=True
    )
    expected = [(".top", 0), *sorted((path, len(text)) for path, text in tree.items())]
    assert collect_sorted_tuples(listing, "file_path", "size_bytes") == expected
    # Each task writes one file: one for the root, and two for each level below it.
    assert len(listing.inputFiles()) == 5
    assert collect_sorted_tuples(
        files.list_folder(spark, str(tmp_path)), "file_path"
    ) == [(".top",)]


def test_flat_folder_is_listed_lazily(tmp_path):
    folder = write_files(tmp_path, {str(n): "" for n in range(25)})
    with (
        os.scandir(folder) as entries,
        mock.patch.object(files.os, "scandir", return_value=entries),
        mock.patch.object(files, "LISTING_PAGE_ROWS", 10),
    ):
        assert (
            len(next(files.iter_listing_pages(fs.LocalFileSystem(), folder, ""))) == 10
        )
        assert len(list(entries)) == 15


def test_workbook_scan_runs_in_parallel_and_accepts_single_file_path(spark, tmp_path):
    contents = {f"week {n}.xlsx": b"x" * n for n in range(8)}
    expected = [
        (name, len(x), hashlib.sha256(x).hexdigest()) for name, x in contents.items()
    ]
    scan = scan_workbook_directory(spark, write_files(tmp_path, contents))
    assert collect_sorted_tuples(scan) == expected
    assert scan.selectExpr("spark_partition_id()").distinct().count() == 2
    assert collect_sorted_tuples(
        scan_workbook_directory(spark, str(tmp_path / "week 3.xlsx"))
    ) == [expected[3]]
