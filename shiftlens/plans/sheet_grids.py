"""Jobs that process workbooks delivered as decoded sheet rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    floor,
    get,
    lit,
    posexplode,
    sequence,
    size,
    startswith,
    zeroifnull,
)

from shiftlens.functions.dates import file_week
from shiftlens.functions.text import has_value
from shiftlens.layout import (
    DEFAULT_LAYOUT,
    OPTIONAL_SELLER_LABELS,
    SELLER_LABELS,
    RosterSheet,
)
from shiftlens.operators.reshape import union_by_name
from shiftlens.schemas import LINEAGE_COLUMNS, SELLER_COLUMNS, SHIFT_FIELDS
from shiftlens.sources import grids, sheet_rows
from shiftlens.sources.tables import publish, read_table
from shiftlens.sources.workbooks import OK
from shiftlens.workspace import materialize, resolve_output_folder

ROSTER = DEFAULT_LAYOUT.roster
SHIFTS_PER_DAY = 2
SHORT_SHIFT_COLUMNS = {
    **LINEAGE_COLUMNS,
    "slot": "int",
    **dict.fromkeys(
        ("outlet_code", "operating_days", "shift", "shift_date", *SHIFT_FIELDS),
        "string",
    ),
}


def unpivot_rosters(
    rows: DataFrame, output_dir: str, roster: RosterSheet = ROSTER
) -> DataFrame:
    """Unpivot roster grids into raw shifts, preserving each source row's `received_at`.

    Files with too few columns or a missing header row are published as `rejected_files`.
    """
    headers = materialize(sheet_rows.extract_roster_headers(rows, roster))
    publish(sheet_rows.get_rejected_rosters(headers), output_dir, "rejected_files")
    data_rows = sheet_rows.get_data_rows(rows, roster)
    return sheet_rows.unpivot_lines(data_rows, headers, roster, carry=["received_at"])


def roster_blocks(rows: DataFrame, roster: RosterSheet = ROSTER) -> DataFrame:
    """Return header values per valid file and complete block, including blocks ingestion skips."""
    block_count = floor((col("roster_width") - roster.first_block) / roster.block_width)
    block_headers = grids.block_captions(
        roster, col("caption_row"), block_count.cast("int")
    )
    return (
        sheet_rows.extract_roster_headers(rows, roster)
        .filter(col("status") == OK)
        .select("source_file", posexplode(block_headers).alias("slot", "caption"))
        .select("source_file", "slot", "caption.*")
        .withColumnRenamed("shift_date", "date_text")
    )


def audit_roster_blocks(rows: DataFrame, roster: RosterSheet = ROSTER) -> DataFrame:
    """Check each block's date against the file name's week and count rows with a planned seller.

    Blocks beyond the configured layout have `is_read` set to false to show what ingestion skips.
    """

    def has_planned_seller(slot: Column) -> Column:
        seller_index = (
            grids.block_start(roster, slot) + roster.block_offsets["planned_seller"]
        )
        return has_value(get("cells", seller_index))

    slots = sequence(lit(0), (size("cells") / roster.block_width).cast("int"))
    planned_counts = (
        sheet_rows.get_data_rows(
            rows.withColumn("planned", F.filter(slots, has_planned_seller)), roster
        )
        .withColumn("slot", explode("planned"))
        .groupBy("source_file", "slot")
        .agg(count("*").alias("planned_lines"))
    )
    day_offset = floor(col("slot") / SHIFTS_PER_DAY).cast("int")
    expected_date = date_add(file_week(col("source_file")), day_offset)
    blocks = roster_blocks(rows, roster)
    return blocks.join(planned_counts, ["source_file", "slot"], "left").select(
        *blocks.columns,
        expected_date.alias("expected_date"),
        startswith("date_text", expected_date.cast("string"))
        .eqNullSafe(True)
        .alias("date_ok"),
        (col("slot") < roster.blocks).alias("is_read"),
        zeroifnull("planned_lines").alias("planned_lines"),
    )


def append_seller_sheets(sellers: DataFrame, rows: DataFrame) -> DataFrame:
    """Union staged sellers and seller sheets by column name, tagging each row with its `origin`."""
    sheet = replace(
        DEFAULT_LAYOUT.sellers, labels={**SELLER_LABELS, **OPTIONAL_SELLER_LABELS}
    )
    staged = sellers.select(
        lit("staged").alias("origin"), *LINEAGE_COLUMNS, *SELLER_COLUMNS
    )
    decoded = sheet_rows.extract_labelled_rows(rows, sheet).withColumn(
        "origin", lit("sheet")
    )
    return union_by_name([staged, decoded])


def run_unpivot_column_blocks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    blocks: int = ROSTER.blocks,
) -> DataFrame:
    """Unpivot decoded roster grids into shifts, taking dates from each file's header."""
    rows = read_table(spark, data_dir, "sheet_rows")
    folder = resolve_output_folder(spark, output_dir, "unpivot_column_blocks")
    shifts = unpivot_rosters(rows, folder, replace(ROSTER, blocks=blocks))
    return shifts.select(*SHORT_SHIFT_COLUMNS)


def run_header_values_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each block's shift and date from the roster headers."""
    return roster_blocks(read_table(spark, data_dir, "sheet_rows"))


def run_join_on_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join shifts back to their source roster rows to add all outlet columns.

    Only needed for shifts stored without those columns; ingestion preserves them without a join.
    """
    rows = read_table(spark, data_dir, "sheet_rows")
    data_rows = sheet_rows.get_data_rows(rows, ROSTER)
    headers = materialize(sheet_rows.extract_roster_headers(rows, ROSTER))
    shifts = sheet_rows.unpivot_lines(data_rows, headers, ROSTER).drop(*ROSTER.labels)
    outlets = data_rows.select(
        *grids.lineage_columns(ROSTER), *grids.select_outlet_cells(ROSTER)
    )
    return outlets.join(shifts, list(LINEAGE_COLUMNS))


def run_audit_roster_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each roster block's date and report on the fourteenth block, which is not ingested."""
    return audit_roster_blocks(read_table(spark, data_dir, "sheet_rows"))


def run_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly decoded seller sheets to the staged sellers; missing columns become null."""
    sellers = read_table(spark, data_dir, "sellers")
    return append_seller_sheets(sellers, read_table(spark, data_dir, "sheet_rows"))
