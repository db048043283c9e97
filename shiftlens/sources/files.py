"""List and read the files in a folder as DataFrames.

Spark's `binaryFile` source silently skips empty files and names that start with `_` or `.`, and
it opens every file before a join can filter it out. Ingestion has to report empty uploads and
must not reopen staged files, so here listing and reading are two separate Spark steps.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from shiftlens.sources import storage
from shiftlens.workspace import materialize_as_table, materialize_parts

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_STORE_FACTORIES: dict[str, Callable[[str], fs.FileSystem]] = {}

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "received_at": pa.timestamp("us"),
    }
)
LISTING_PAGE_ROWS = 10_000

# Listing pages from remote stores are larger because each is written by a separate Spark job.
STORE_PAGE_ROWS = 50_000

# A task decodes this much workbook data in about a minute, which keeps retries cheap.
_TASK_BYTES = 32 * 2**20


def register_store(scheme: str, factory: Callable[[str], fs.FileSystem]) -> None:
    """Register a file system factory for a store that Arrow cannot open from its URI alone.

    `factory` runs in the tasks of subsequent jobs and receives the URI's host or bucket. Use it for
    a federated namespace, or for an endpoint or credentials set only in the Spark configuration.
    """
    _STORE_FACTORIES[scheme] = factory


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from `storage.qualify_path` to an Arrow file system and path inside a task."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    if scheme in _STORE_FACTORIES:
        return _STORE_FACTORIES[scheme](authority), path.lstrip("/")
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    file_system, root = fs.FileSystem.from_uri(f"{scheme}://{authority}")
    return file_system, root.rstrip("/") + path


def list_folder(
    spark: SparkSession, folder: str, *, recursive: bool = False
) -> DataFrame:
    """List a folder's files without opening them, returning the relative `file_path`, `size_bytes`
    and `received_at` (the modification time in UTC).

    The top-level listing is paginated on every store, so it supports any number of files. Recursive
    listing is breadth-first, with each level's folders distributed across tasks. The result is
    materialized, so a retried read task cannot pick up files that arrived after the listing.
    """
    if not storage.exists(spark, folder):
        raise FileNotFoundError(folder)
    uri = storage.qualify_path(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_folder(uri)
        for batch in batches:
            for subfolder in batch["file_path"].to_pylist():
                yield from iter_listing_pages(file_system, root, subfolder)

    schema = from_arrow_schema(_LISTING_SCHEMA, prefer_timestamp_ntz=True)
    if uri.startswith("file:"):
        root_df = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
        level_df = materialize_as_table(root_df.mapInArrow(list_entries, schema))
    else:
        # A remote listing uses a single cursor, and only Hadoop's connectors expose its pagination.
        pages = _paginate_entries(
            storage.folder_entries(spark, folder), "", STORE_PAGE_ROWS
        )
        page_dfs = (
            spark.createDataFrame(pa.table(page), schema).coalesce(1) for page in pages
        )
        level_df = materialize_parts(spark, page_dfs, schema)
    entries_df = level_df
    is_folder = col("size_bytes").isNull()
    while recursive and (num_folders := level_df.where(is_folder).count()):
        num_tasks = min(num_folders, spark.sparkContext.defaultParallelism)
        folders_df = level_df.where(is_folder).repartition(num_tasks, "file_path")
        level_df = materialize_as_table(folders_df.mapInArrow(list_entries, schema))
        entries_df = entries_df.union(level_df)
    return entries_df.where(~is_folder)


def iter_listing_pages(
    file_system: fs.FileSystem, root: str, subfolder: str
) -> Iterator[pa.RecordBatch]:
    """Yield pages of a folder's entries inside a task. Subfolders end in a slash and have no size.

    Locally mounted folders are streamed. For other stores, Arrow fetches the whole listing at once.
    """
    path = f"{root}/{subfolder}".removesuffix("/")
    if isinstance(file_system, fs.LocalFileSystem):
        file_infos = (
            file_system.get_file_info(entry.path) for entry in os.scandir(path)
        )
    else:
        file_infos = file_system.get_file_info(fs.FileSelector(path))
    entries = (
        (info.base_name, info.size, info.mtime)
        for info in file_infos
        if info.type in (fs.FileType.File, fs.FileType.Directory)
    )
    return _paginate_entries(entries, subfolder, LISTING_PAGE_ROWS)


def estimate_task_count(listing_df: DataFrame) -> int:
    """Estimate the number of tasks from the total file size, with at least one per core.

    A listing holds only metadata, so by default Spark would assign all of it to a single task.
    """
    total_bytes = listing_df.agg(F.sum("size_bytes")).first()[0] or 0
    return max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _TASK_BYTES,
    )


def repartition_small_scan(files_df: DataFrame) -> DataFrame:
    """Repartition a scanned table of files across all cores if it has fewer partitions than cores."""
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df
        if files_df.rdd.getNumPartitions() >= num_cores
        else files_df.repartition(num_cores, "file_path")
    )


def read_files(
    listing_df: DataFrame, folder: str, tasks: int | None = None
) -> DataFrame:
    """Read the listed files in `folder` in parallel, returning `file_path` and `file_bytes`.

    A file deleted since the listing is read as empty, so it is reported without failing the job.
    """
    uri = storage.qualify_path(listing_df.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_folder(uri)
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                try:
                    with file_system.open_input_file(f"{root}/{path}") as file:
                        content = file.read()
                except FileNotFoundError:
                    content = b""
                yield pa.record_batch({"file_path": [path], "file_bytes": [content]})

    paths_df = listing_df.select("file_path").repartition(
        tasks or estimate_task_count(listing_df), "file_path"
    )
    return paths_df.mapInArrow(read_partition, "file_path string, file_bytes binary")


def compute_file_digests(files_df: DataFrame) -> DataFrame:
    """Return each `file_path` with the `size_bytes` and `sha256` of its contents."""
    size = length("file_bytes").cast("bigint").alias("size_bytes")
    return files_df.select("file_path", size, sha2("file_bytes", 256).alias("sha256"))


def _paginate_entries(
    entries: Iterable[tuple], subfolder: str, page_size: int
) -> Iterator[pa.RecordBatch]:
    """Batch (name, size, modification time) entries into listing pages."""
    rows = (
        (subfolder + name + "/" * (size is None), size, mtime)
        for name, size, mtime in entries
    )
    while page := list(islice(rows, page_size)):
        yield pa.record_batch(list(map(list, zip(*page))), schema=_LISTING_SCHEMA)
