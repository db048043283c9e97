"""Parse workbooks that arrive already decoded, as rows of `source_file`, `sheet`, `row_no` and
`cells`. Rows are deduplicated and joined to their own file's header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from shiftlens.layout import LabelledSheet, RosterSheet
from shiftlens.operators.joins import lookup
from shiftlens.sources import grids
from shiftlens.sources.workbooks import OK, TOO_NARROW

HEADERLESS = "headerless"


def get_data_rows(
    sheet_rows_df: DataFrame, sheet: RosterSheet | LabelledSheet
) -> DataFrame:
    """Return the deduplicated rows below the header of `sheet`."""
    is_data_row = (col("sheet") == sheet.name) & (col("row_no") > sheet.label_row)
    return sheet_rows_df.filter(is_data_row).dropDuplicates(["source_file", "row_no"])


def join_file_metadata(
    rows_df: DataFrame, metadata_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows to a table with one row per file, handling skew from large files."""
    return lookup(rows_df, metadata_df, ["source_file"], how, spread_by=["row_no"])


def extract_roster_headers(sheet_rows_df: DataFrame, sheet: RosterSheet) -> DataFrame:
    """Return the `caption_row`, `roster_width` and `status` of each file that has roster rows.

    The status is `ok`, `too_narrow`, or `headerless` if a header row is missing.
    """

    def get_row_value(row_no: int, value: Column) -> Column:
        return F.max(when(col("row_no") == row_no, value))

    width = col("roster_width")
    status = (
        when(width < sheet.width, TOO_NARROW)
        .when(width.isNull() | col("caption_row").isNull(), HEADERLESS)
        .otherwise(OK)
    )
    roster_df = sheet_rows_df.filter(col("sheet") == sheet.name)
    # Only file names are needed from the data rows, to detect files with no header rows at all.
    return (
        roster_df.filter(col("row_no") <= sheet.label_row)
        .unionByName(
            roster_df.select("source_file").distinct(), allowMissingColumns=True
        )
        .groupBy("source_file")
        .agg(
            get_row_value(sheet.caption_row, col("cells")).alias("caption_row"),
            get_row_value(sheet.label_row, size("cells")).alias("roster_width"),
        )
        .withColumn("status", status)
    )


def get_rejected_rosters(headers_df: DataFrame) -> DataFrame:
    """Return the rejected files from `extract_roster_headers`, with the rejection reason."""
    return headers_df.filter(col("status") != OK).select(
        "source_file", "status", "roster_width"
    )


def unpivot_lines(
    rows_df: DataFrame,
    headers_df: DataFrame,
    sheet: RosterSheet,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Unpivot roster rows from `get_data_rows` into raw shifts, for files with a valid header."""
    captions = grids.block_captions(sheet, col("caption_row")).alias("captions")
    valid_headers_df = headers_df.filter(col("status") == OK).select(
        "source_file", captions
    )
    return grids.unpivot_blocks(
        join_file_metadata(rows_df, valid_headers_df), sheet, carry
    )


def extract_labelled_rows(sheet_rows_df: DataFrame, sheet: LabelledSheet) -> DataFrame:
    """Return the data rows of `sheet` as raw string columns, skipping files with no label row."""
    positions = grids.label_positions(col("cells"), sheet.labels.values()).alias(
        "positions"
    )
    headers_df = (
        sheet_rows_df.filter(
            (col("sheet") == sheet.name) & (col("row_no") == sheet.label_row)
        )
        .select("source_file", positions)
        .distinct()
    )
    rows_df = join_file_metadata(get_data_rows(sheet_rows_df, sheet), headers_df)
    return rows_df.select(
        *grids.lineage_columns(sheet), *grids.select_labelled_cells(sheet.labels)
    )
