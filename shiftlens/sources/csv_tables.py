"""Write and read CSV tables with a lossless round trip."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiftlens.sources.releases import Releases
from shiftlens.sources.tables import register

# Cap the file size, because a multiline CSV file is read by a single task.
MAX_RECORDS_PER_FILE = 1_000_000

# Shift rows repeat their outlet's attributes, so plain text is about 40 times their stored size.
# Multiline CSV files are not splittable anyway, so gzip does not reduce parallelism.
COMPRESSION = "gzip"

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "mode": "FAILFAST",
    # Null is written as an unquoted empty field. A sentinel that should never occur in the data
    # prevents `""` from being read as null too.
    "nullValue": f"null-{uuid.uuid4()}",
}


def write_csv(
    df: DataFrame, output_dir: str, name: str, compression: str = COMPRESSION
) -> int:
    """Publish `df` as the next release of CSV table `name` in `output_dir` and return its number.

    A release is a folder of UTF-8 part files, each with a header and no index column. Readers see
    the previous release until the write completes, and keep seeing it if the write fails. Part
    files end in `.csv.gz`, or `.csv` with `compression="none"`; both are read the same way.
    """
    options = {
        **_DIALECT,
        "maxRecordsPerFile": MAX_RECORDS_PER_FILE,
        "compression": compression,
    }
    with _releases(df.sparkSession, output_dir, name).publish() as release:
        df.write.options(**options).csv(release.path)
    return release.number


def get_csv_folder(
    spark: SparkSession, folder: str, name: str, release: int | None = None
) -> str:
    """Return the folder of a release written by `write_csv`, defaulting to the current release."""
    return _releases(spark, folder, name).get(release).path


def read_csv(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | str | None = None,
    release: int | None = None,
) -> DataFrame:
    """Read a table written by `write_csv`, failing on any malformed record.

    Without a `schema` the types are inferred, which costs a second pass and turns `007` into 7.
    """
    reader = spark.read.options(**_READ_OPTIONS)
    path = get_csv_folder(spark, folder, name, release)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def register_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType, table: str
) -> DataFrame:
    """Register the current release of a CSV table in the catalog as `table` and return it."""
    return register(
        spark,
        table,
        get_csv_folder(spark, folder, name),
        schema,
        "csv",
        **_READ_OPTIONS,
    )


def _releases(spark: SparkSession, folder: str, name: str) -> Releases:
    return Releases(spark, folder, name, "CSV")
