"""Streaming sources for Parquet tables and workbook drop folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlens.schemas import TABLE_SCHEMAS, to_ddl
from shiftlens.sources import storage
from shiftlens.sources.files import read_files
from shiftlens.sources.loads import LOADED_TABLES, get_snapshot
from shiftlens.sources.tables import table_path
from shiftlens.sources.workbooks import list_workbooks

# Split a backlog into micro-batches of this size, so a restart reprocesses at most one of them.
BATCH_BYTES = 64 * 2**30
BATCH_WORKBOOKS = 100_000

_ARRIVAL_SCHEMA = "file_path string"

# By default, Spark ignores files modified more than a week before the newest file.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table from `data_dir` with its declared schema, picking up new part files.

    For tables populated by loads, the stream includes only loads committed before it was created,
    so it never reads an interrupted load. Create a new stream to process later loads. After a full
    refresh, the job needs a new output directory.
    """
    options = {
        **_MAX_FILE_AGE_OPTIONS,
        "maxBytesPerTrigger": batch_bytes,
        "recursiveFileLookup": True,
    }
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).options(**options)
    snapshot = get_snapshot(spark, data_dir)
    if snapshot.loads and name in LOADED_TABLES:
        return reader.parquet(snapshot.pattern(name))
    # A literal path must be a directory, so use a glob to support single-file tables too.
    return reader.parquet(table_path(snapshot.data_dir, f"{{{name}}}"))


class DropFolderFeed:
    """Stream a drop folder's workbooks as `file_path` and `file_bytes`, once per file name.

    Spark's file source skips empty files and names starting with `_` or `.`. To include them, `poll`
    lists the folder and appends new names to a manifest table in `state_dir`, which is streamed
    instead. Move files into the folder only after they are fully written.
    """

    def __init__(self, spark: SparkSession, folder: str, state_dir: str):
        self._spark = spark
        self._folder = folder
        self._arrivals = storage.reserve_table_path(
            spark, state_dir, "arrivals", "appended"
        )
        if not storage.exists(spark, self._arrivals):
            spark.createDataFrame([], _ARRIVAL_SCHEMA).write.parquet(self._arrivals)

    def poll(self) -> None:
        """Append workbooks that have arrived since the last poll to the manifest table."""
        seen_df = self._spark.read.schema(_ARRIVAL_SCHEMA).parquet(self._arrivals)
        new_df = list_workbooks(self._spark, self._folder).join(
            seen_df, "file_path", "left_anti"
        )
        if not new_df.isEmpty():
            writer = new_df.select("file_path").write.option(
                "maxRecordsPerFile", BATCH_WORKBOOKS
            )
            writer.mode("append").parquet(self._arrivals)

    def stream(self) -> DataFrame:
        """Return a stream of the workbooks discovered by all past and future polls."""
        reader = self._spark.readStream.schema(_ARRIVAL_SCHEMA).options(
            **_MAX_FILE_AGE_OPTIONS, maxFilesPerTrigger=1
        )
        num_tasks = self._spark.sparkContext.defaultParallelism
        return read_files(reader.parquet(self._arrivals), self._folder, num_tasks)
