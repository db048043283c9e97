"""Export enriched shifts for a dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shiftlens.plans.enrich import load_enriched
from shiftlens.sources.csv_tables import COMPRESSION, read_csv, register_csv, write_csv
from shiftlens.workspace import resolve_output_folder

EXPORT_NAME = "enriched_shifts"


def export_shifts(
    enriched: DataFrame,
    output_dir: str,
    table: str = EXPORT_NAME,
    compression: str = COMPRESSION,
) -> DataFrame:
    """Publish a new CSV export in `output_dir`, point `table` at it, and return that table.

    The dashboard keeps reading the previous export until the new one succeeds. Pass
    `compression="none"` for tools that read the part files directly and do not support gzip.
    """
    write_csv(enriched, output_dir, EXPORT_NAME, compression)
    return register_csv(
        enriched.sparkSession, output_dir, EXPORT_NAME, enriched.schema, table
    )


def run_export_enriched_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = EXPORT_NAME,
    compression: str = COMPRESSION,
) -> DataFrame:
    """Export all enriched shifts as CSV and register them as a table for a dashboard."""
    folder = resolve_output_folder(spark, output_dir, "export_enriched_csv")
    return export_shifts(load_enriched(spark, data_dir), folder, table, compression)


def run_sink_enriched_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str = COMPRESSION,
) -> DataFrame:
    """Export enriched shifts without a catalog table and return control totals per workbook."""
    folder = resolve_output_folder(spark, output_dir, "sink_enriched_csv")
    enriched = load_enriched(spark, data_dir)
    write_csv(enriched, folder, EXPORT_NAME, compression)
    exported = read_csv(spark, folder, EXPORT_NAME, enriched.schema)
    return exported.groupBy("source_file").agg(
        count("*").alias("shifts"),
        F.sum("is_required").alias("required_shifts"),
        F.sum("is_assigned").alias("assigned_shifts"),
    )
