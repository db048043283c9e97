"""Read Parquet tables from a data directory and publish job output tables."""

from __future__ import annotations

import os.path
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shiftlens.functions.dates import Period, parse_date
from shiftlens.schemas import TABLE_SCHEMAS, to_ddl
from shiftlens.sources.loads import LOADED_TABLES, Snapshot, get_snapshot
from shiftlens.sources.releases import Releases
from shiftlens.sources.storage import glob_paths, qualify_path

# Clustered tables use small row groups because a lookup reads at least one per file.
CLUSTERED_ROW_GROUP_BYTES = 8 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of plain Parquet table `name`: a single file or a directory of part files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `schemas.TABLE_SCHEMAS` with its declared schema.

    Tables populated by loads are read from the snapshot returned by `get_snapshot`.
    """
    return _scan_snapshot(get_snapshot(spark, data_dir), name)


def read_shifts(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read the raw shifts with a valid date in `period`, or all shifts if `period` is None.

    If shifts are partitioned by week, other weeks are pruned without listing or opening their
    files. Date strings sort chronologically, so the filter is also pushed down to skip row groups.
    """
    if period is None:
        return read_table(spark, data_dir, "shifts")
    raw_date = col("shift_date")
    start = period.first.isoformat()
    end = period.last.isoformat()
    return _scan_week_partitions(
        get_snapshot(spark, data_dir), period.whole_weeks()
    ).filter(
        raw_date.startswith(os.path.commonprefix([start, end]))
        & raw_date.between(start, f"{end} 24:00:00")
        & parse_date(raw_date).isNotNull()
    )


def build_parquet_writer(
    df: DataFrame, partition_by: str | None = None, cluster_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Build a Parquet writer for `df`, optionally partitioned by `partition_by`.

    With `cluster_by`, each file is sorted by those columns and has a Bloom filter on the first, so
    point lookups skip nearly all row groups. This does not require a shuffle.
    """
    partition_cols = [partition_by] if partition_by else []
    options = {}
    if cluster_by:
        df = df.sortWithinPartitions(*partition_cols, *cluster_by)
        options = {
            "parquet.block.size": CLUSTERED_ROW_GROUP_BYTES,
            f"parquet.bloom.filter.enabled#{cluster_by[0]}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
    writer = df.write.format("parquet").options(**options)
    return writer.partitionBy(partition_cols) if partition_cols else writer


def publish(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write `df` as the next release of Parquet table `name` in `output_dir`.

    Readers see the previous release until the write succeeds; a failed write leaves it current.
    Returns the table read back from storage, so downstream steps do not recompute `df`.
    """
    with _releases(df.sparkSession, output_dir, name).publish() as release:
        return _write_and_reload(df, release.path)


@contextmanager
def publish_together(
    spark: SparkSession, output_dir: str, group: str
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Atomically publish related tables in one release, each named `<group>/<table>`.

    Yields a function that writes a DataFrame under a name and returns the stored table, which the
    block can validate. All tables become visible when the block exits, or none if it raises.
    """
    with _releases(spark, output_dir, group).publish() as release:
        yield lambda df, name: _write_and_reload(df, f"{release.path}/{name}")


def get_published_folder(
    spark: SparkSession, output_dir: str, name: str, release: int | None = None
) -> str:
    """Return the directory of a published table, defaulting to its current release."""
    group, separator, table = name.partition("/")
    return _releases(spark, output_dir, group).get(release).path + separator + table


def read_published(
    spark: SparkSession, output_dir: str, name: str, release: int | None = None
) -> DataFrame:
    """Read a table written by `publish` or `publish_together`, isolated from later releases."""
    return spark.read.parquet(get_published_folder(spark, output_dir, name, release))


def register(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    source: str,
    **options: str,
) -> DataFrame:
    """Register the files at `path` in the catalog as external table `table`, and return it.

    An existing table with the same source and schema has its location updated atomically, so the
    name always resolves. Any other external table is replaced. A managed table raises ValueError,
    since dropping it would delete its data.
    """
    location = qualify_path(spark, path)
    sql_args = {"table": table}
    description = f"shiftlens {source} table of {schema.simpleString()}"
    if spark.catalog.tableExists(table):
        existing_table = spark.catalog.getTable(table)
        if existing_table.tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")
        if existing_table.description == description:
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:table) SET LOCATION {quote_sql_literal(location)}",
                args=sql_args,
            )
            spark.catalog.refreshTable(table)
            return spark.table(table)
        spark.sql("DROP TABLE IDENTIFIER(:table)", args=sql_args)
    return spark.catalog.createTable(
        table, location, source, schema, description, **options
    )


def quote_sql_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _releases(spark: SparkSession, output_dir: str, name: str) -> Releases:
    return Releases(spark, output_dir, name, "Parquet")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _scan_snapshot(snapshot: Snapshot, name: str) -> DataFrame:
    columns = TABLE_SCHEMAS[name]
    if snapshot.loads and name in LOADED_TABLES:
        return snapshot.read(name, columns)
    df = snapshot.spark.read.schema(to_ddl(columns)).parquet(
        table_path(snapshot.data_dir, name)
    )
    # Drop any extra columns added by partition discovery.
    return df.drop(*df.columns[len(columns) :])


def _scan_week_partitions(snapshot: Snapshot, weeks: Period) -> DataFrame:
    """Read the week partitions starting within `weeks`, or all shifts if not partitioned by week."""
    spark = snapshot.spark
    columns = TABLE_SCHEMAS["shifts"]
    base_path = (
        snapshot.root("shifts")
        if snapshot.loads
        else table_path(snapshot.data_dir, "shifts")
    )
    path_glob = snapshot.pattern("shifts") if snapshot.loads else base_path
    partition_paths = glob_paths(spark, f"{path_glob}/week=*")
    if not partition_paths:
        return _scan_snapshot(snapshot, "shifts")
    start = weeks.first.isoformat()
    end = weeks.last.isoformat()
    selected_paths = [
        path for path in partition_paths if start <= path.rpartition("=")[2] <= end
    ]
    reader = spark.read.schema(to_ddl({**columns, "week": "date"})).option(
        "basePath", base_path
    )
    return (
        reader.parquet(*selected_paths)
        .filter(weeks.contains(col("week")))
        .select(*columns)
    )
