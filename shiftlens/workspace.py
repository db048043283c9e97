"""Manage the shared directory for checkpoints, intermediate tables and default job output."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that `spark.checkpoint.dir` names, ready for `DataFrame.checkpoint`.

    Only a session on a single machine may leave the setting out, and gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="shiftlens-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if given, otherwise a new path for the job in the shared directory."""
    resolved_dir = output_dir or _new_folder_path(spark, job_name)
    log.info("%s writes to %s", job_name, resolved_dir)
    return resolved_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write to Parquet so that Spark has accurate size statistics.

    Use this for state carried between loop iterations. A checkpoint inherits its plan's size
    estimate and each join multiplies it, so after a few iterations the estimate itself is large
    enough to stall the planner.
    """
    path = _new_folder_path(df.sparkSession, "pass")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_parts(
    spark: SparkSession, parts: Iterable[DataFrame], schema: StructType
) -> DataFrame:
    """Write each part to Parquet before fetching the next, then read them back as one DataFrame."""
    paths = []
    for part_df in parts:
        paths.append(_new_folder_path(spark, "part"))
        part_df.write.parquet(paths[-1])
    return spark.read.schema(schema).parquet(*paths)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist `df` for reuse across multiple writes; lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each query ends instead of waiting for garbage collection.

    Wrap a large step whose result is materialized to free its disk space for later steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _new_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
