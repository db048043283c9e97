"""Jobs that read all columns of the seller and assignment sheets, including unrecognized ones.

The schema and column count vary between files, so each row's values are stored in the `fields`
map, keyed by header label, rather than as top-level columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    explode_outer,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    transform_values,
    when,
)

from shiftlens.functions.text import strip_float_suffix
from shiftlens.layout import DEFAULT_LAYOUT, SELLER_LABELS, WorkbookLayout
from shiftlens.operators.grouping import sum_or_zero
from shiftlens.plans.workbook_scans import load_workbooks
from shiftlens.schemas import LINEAGE_COLUMNS
from shiftlens.sources import workbooks
from shiftlens.sources.tables import publish
from shiftlens.workspace import cached, resolve_output_folder

log = logging.getLogger(__name__)


def deduplicate_on_all_columns(
    sellers: DataFrame, code_label: str = SELLER_LABELS["seller_code"]
) -> DataFrame:
    """Deduplicate on all fields, keeping the first by source file and row with a `copies` count.

    Missing columns are treated as null, and column order is ignored.
    """

    def normalize(label: Column, value: Column) -> Column:
        return when(label == code_label, strip_float_suffix(value)).otherwise(value)

    fields = transform_values(
        map_filter("fields", lambda _, value: value.isNotNull()), normalize
    )
    return (
        sellers.groupBy(sort_array(map_entries(fields)).alias("entries"))
        .agg(F.min(struct(*LINEAGE_COLUMNS)).alias("first"), count("*").alias("copies"))
        .select("first.*", map_from_entries("entries").alias("fields"), "copies")
    )


def dedup_sellers_all_columns(
    files: DataFrame, output_dir: str, layout: WorkbookLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Publish `assignment_rows`, `seller_rows`, deduplicated `seller_versions` and `row_counts`.

    Returns one row per version and field. An empty version yields one row with null label and text.
    """
    sheet_names = [layout.assignments.name, layout.sellers.name]
    with cached(workbooks.decode(files, layout, sheet_names)) as pages:
        publish(
            workbooks.extract_all_columns(pages, layout.assignments),
            output_dir,
            "assignment_rows",
        )
        sellers = publish(
            workbooks.extract_all_columns(pages, layout.sellers),
            output_dir,
            "seller_rows",
        )
    deduplicated = deduplicate_on_all_columns(
        sellers, layout.sellers.labels["seller_code"]
    )
    versions = publish(deduplicated, output_dir, "seller_versions")

    labels = sellers.select(explode(map_keys("fields"))).distinct()
    counts = versions.agg(
        sum_or_zero("copies").alias("rows_before"), count("*").alias("rows_after")
    ).withColumn("column_count", labels.agg(count("*")).scalar())
    published_counts = publish(counts, output_dir, "row_counts")
    log.info(
        "%d seller rows became %d, compared in %d columns", *published_counts.first()
    )
    cells = explode_outer("fields").alias("label", "cell_text")
    return versions.select(*LINEAGE_COLUMNS, cells, "copies")


def run_dedup_sellers_all_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate seller rows on all workbook columns, keeping the first occurrence."""
    folder = resolve_output_folder(spark, output_dir, "dedup_sellers_all_columns")
    return dedup_sellers_all_columns(load_workbooks(spark, data_dir), folder)
