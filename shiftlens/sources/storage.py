"""Path, listing and marker file utilities for any file system the Spark session can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_MARKERS = "_shiftlens"


class Entry(NamedTuple):
    """A file or folder in a listing. `size_bytes` is None for folders."""

    name: str
    size_bytes: int | None
    changed_at_micros: int | None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a small folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob without recursing into them. Intended for small results."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        entry.getPath().toString()
        for entry in file_system.globStatus(hadoop_path) or ()
    ]


def folder_entries(spark: SparkSession, folder: str) -> Iterator[Entry]:
    """Stream the direct children of a folder of any size.

    The HDFS, S3 and Azure connectors fetch listing pages lazily.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    cursor = file_system.listStatusIterator(hadoop_path)
    while cursor.hasNext():
        status = cursor.next()
        size = None if status.isDirectory() else status.getLen()
        yield Entry(
            status.getPath().getName(), size, 1000 * status.getModificationTime()
        )


def write_marker(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write `text` to marker `name` in an output folder, overwriting any existing content."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{folder}/{_MARKERS}/{name}"
    )
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def add_marker(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a marker atomically, raising `FileExistsError` if it already exists."""
    temp_name = f"drafts/{uuid.uuid4().hex}"
    write_marker(spark, folder, temp_name, text)
    file_system, source = _resolve_hadoop_path(
        spark, f"{folder}/{_MARKERS}/{temp_name}"
    )
    _, target = _resolve_hadoop_path(spark, f"{folder}/{_MARKERS}/{name}")
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise FileExistsError(f"Another writer has made marker {name} of {folder}")


def list_marker_names(spark: SparkSession, folder: str, group: str) -> list[str]:
    """Return the base names of all markers under the prefix `<group>/`."""
    return child_names(spark, f"{folder}/{_MARKERS}/{group}")


def read_marker(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the contents of marker `name` in an output folder, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{folder}/{_MARKERS}/{name}"
    )
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def reserve_table_path(spark: SparkSession, folder: str, name: str, kind: str) -> str:
    """Reserve `name` in `folder` for a table of `kind`, and return its path.

    To protect unrelated data, an existing path raises `FileExistsError` unless it is a table of
    the same kind written by this library.
    """
    path, marker = f"{folder}/{name}", f"{name}.kind"
    if read_marker(spark, folder, marker) != kind:
        if exists(spark, path):
            raise FileExistsError(
                f"{path} exists and is no {kind} table that shiftlens wrote"
            )
        write_marker(spark, folder, marker, kind)
    return path


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects, which PySpark has no wrapper for."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
