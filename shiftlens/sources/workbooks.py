"""Read weekly workbooks into Spark DataFrames.

Executors decode each file once into *pages*: a few hundred rows of one sheet, together with the
header rows of the whole workbook. Since each page includes its headers, validation, labelling and
unpivoting are narrow transformations that need no join or shuffle. Every file ends with a metadata
page whose sheet is null, so empty and corrupt files still appear in the output.
"""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Collection, Iterable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    concat_ws,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_keys,
    posexplode,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shiftlens.functions.text import marker_to_null
from shiftlens.layout import DEFAULT_LAYOUT, LabelledSheet, RosterSheet, WorkbookLayout
from shiftlens.operators.reshape import map_columns, text_columns
from shiftlens.sources import grids, storage, xlsx
from shiftlens.sources.files import list_folder, read_files

# Serialize the decoder with the task closure, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(xlsx)

OK = "ok"
IGNORED = "ignored"
UNREADABLE = "unreadable"
TOO_NARROW = "too_narrow"

PAGE_ROWS = 500

# Approximate size limit for the decoded pages that a task buffers per workbook.
MAX_BUFFER_BYTES = 16 * 2**20

_CELLS_TYPE = pa.list_(pa.string())
_PAGE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "error": pa.string(),
        "headers": pa.map_(pa.string(), pa.map_(pa.int32(), _CELLS_TYPE)),
        "sheet": pa.string(),
        "rows": pa.list_(pa.struct({"row_no": pa.int64(), "cells": _CELLS_TYPE})),
    }
)


def is_workbook_name(path: Column) -> Column:
    """Check that `path` is a top-level `.xlsx` file in the drop folder and not a lock file."""
    return path.endswith(".xlsx") & ~path.contains("/") & ~path.startswith("~$")


def list_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """List the workbooks in a drop folder without opening them."""
    return list_folder(spark, folder).where(is_workbook_name(col("file_path")))


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a drop folder's workbooks as `file_path` and `file_bytes`.

    `folder` may also be the path of a single workbook, in which case only that file is read.
    """
    if storage.is_file(spark, folder):
        parent, name = posixpath.split(storage.qualify_path(spark, folder))
        return read_files(
            spark.range(1).select(lit(name).alias("file_path")), parent, tasks=1
        )
    return read_files(list_workbooks(spark, folder), folder)


def decode(
    files_df: DataFrame,
    layout: WorkbookLayout = DEFAULT_LAYOUT,
    sheets: Collection[str] | None = None,
    max_buffer_bytes: int = MAX_BUFFER_BYTES,
) -> DataFrame:
    """Decode a DataFrame of `file_path` and `file_bytes` into pages of `sheets` (default: all).

    Each page's `status` indicates whether its file matches `layout`. A workbook whose pages exceed
    `max_buffer_bytes` is read twice: once to validate it and once to stream its pages.
    """
    header_rows = {
        layout.roster.name: {layout.roster.caption_row, layout.roster.label_row},
        layout.assignments.name: {layout.assignments.label_row},
        layout.sellers.name: {layout.sellers.label_row},
    }

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, content in zip(*batch.columns, strict=True):
                metadata = {"file_path": path.as_py(), "size_bytes": size.as_py()}
                yield from decode_workbook_pages(
                    metadata, content.as_py(), header_rows, sheets, max_buffer_bytes
                )

    pages_df = files_df.select(
        "file_path",
        length("file_bytes").cast("bigint").alias("size_bytes"),
        when(is_workbook_name(col("file_path")), col("file_bytes")).alias("content"),
    ).mapInArrow(decode_files, from_arrow_schema(_PAGE_SCHEMA))
    return _with_status(pages_df, layout)


def get_file_statuses(pages_df: DataFrame) -> DataFrame:
    """Return one row per file with its `status`, `reason` (null if `ok`), roster width and size."""
    metadata_df = pages_df.where(col("sheet").isNull())
    return metadata_df.select(
        "file_path", "status", "reason", "roster_width", "size_bytes"
    )


def rejected_files(pages_df: DataFrame) -> DataFrame:
    """Return the path, status and reason of each invalid workbook, excluding ignored files."""
    rejected_df = get_file_statuses(pages_df).where(~col("status").isin(OK, IGNORED))
    return rejected_df.select("file_path", "status", "reason")


def extract_sheet_cells(pages_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell in every readable workbook, regardless of layout."""
    cell = posexplode("cells").alias("column_no", "cell_text")
    return (
        pages_df.select("file_path", "sheet", inline("rows"))
        .select("file_path", "sheet", "row_no", cell)
        .where(col("cell_text").isNotNull())
    )


def roster_lines(pages_df: DataFrame, roster: RosterSheet) -> DataFrame:
    """Return the wide-format roster rows of valid workbooks, ready for `grids.unpivot_blocks`."""
    captions = grids.block_captions(roster, _header_row(roster, roster.caption_row))
    return _get_data_rows(pages_df, roster, captions=captions)


def extract_roster_cells(pages_df: DataFrame, roster: RosterSheet) -> DataFrame:
    """Return one row per non-empty roster cell in valid workbooks, with `caption` and `label`."""
    caption_row = _header_row(roster, roster.caption_row)
    labels = _header_row(roster, roster.label_row)
    captions = transform(
        labels, lambda _, index: grids.forward_fill_header(caption_row, index)
    )
    cell = posexplode("cells").alias("column_no", "cell_text")
    return (
        _get_data_rows(pages_df, roster, captions=captions, labels=labels)
        .select("*", cell)
        .where(col("cell_text").isNotNull())
        .select(
            *grids.lineage_columns(roster),
            "column_no",
            get("captions", col("column_no")).alias("caption"),
            get("labels", col("column_no")).alias("label"),
            "cell_text",
        )
    )


def shift_rows(pages_df: DataFrame, roster: RosterSheet) -> DataFrame:
    """Unpivot valid rosters to one row of strings per block, nulling missing-value markers."""
    return _nullify_missing_markers(
        grids.unpivot_blocks(roster_lines(pages_df, roster), roster)
    )


def extract_labelled_rows(pages_df: DataFrame, sheet: LabelledSheet) -> DataFrame:
    """Return the rows of `sheet` in valid workbooks as strings, nulling missing-value markers."""
    positions = grids.label_positions(
        _header_row(sheet, sheet.label_row), sheet.labels.values()
    )
    rows_df = _get_data_rows(pages_df, sheet, positions=positions)
    return _nullify_missing_markers(
        rows_df.select(
            *grids.lineage_columns(sheet), *grids.select_labelled_cells(sheet.labels)
        )
    )


def extract_all_columns(pages_df: DataFrame, sheet: LabelledSheet) -> DataFrame:
    """Like `extract_labelled_rows`, but return all columns, even unknown ones, in a `fields` map.

    The keys are the file's `grids.unique_labels`, and missing values map to null.
    """
    header = coalesce(_header_row(sheet, sheet.label_row), array())
    max_row_width = array_max(transform("rows.cells", array_size))
    labels = grids.unique_labels(header, greatest(array_size(header), max_row_width))
    values = transform("labels", lambda _, index: marker_to_null(get("cells", index)))
    fields = map_from_arrays("labels", values).alias("fields")
    return _get_data_rows(pages_df, sheet, labels=labels).select(
        *grids.lineage_columns(sheet), fields
    )


def decode_workbook_pages(
    metadata: dict,
    content: bytes | None,
    header_rows: Mapping[str, Collection[int]],
    sheets: Collection[str] | None,
    max_buffer_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Decode one file into pages, reading it fully first so that a corrupt file yields no rows."""
    data_pages: Iterable[tuple[str, pa.Array]] = ()
    if content is not None:
        try:
            workbook = xlsx.Workbook(content)
            metadata["headers"], data_pages = _validate_sheets(
                workbook, header_rows, sheets, max_buffer_bytes
            )
        except MemoryError:
            raise
        except Exception as error:
            # Catch broadly: corruption can surface in the archive, the XML or any parsed value.
            metadata["error"] = f"{type(error).__name__}: {error}"
    metadata_page = pa.RecordBatch.from_pylist([metadata], _PAGE_SCHEMA)
    for sheet, rows in data_pages:
        yield pa.record_batch(
            [*metadata_page.columns[:-2], pa.array([sheet]), rows], schema=_PAGE_SCHEMA
        )
    yield metadata_page


def _validate_sheets(
    workbook: xlsx.Workbook,
    header_rows: Mapping[str, Collection[int]],
    sheets: Collection[str] | None,
    max_buffer_bytes: int,
) -> tuple[dict[str, dict], Iterable[tuple[str, pa.Array]]]:
    """Parse every sheet and return all headers along with the pages of the selected sheets.

    Pages are buffered up to `max_buffer_bytes`. For larger workbooks, the buffer is discarded and
    the pages are decoded again lazily, one at a time.
    """
    selected_sheets = [
        name for name in workbook.sheet_names if sheets is None or name in sheets
    ]
    headers = {name: {} for name in workbook.sheet_names}
    buffer = []
    buffer_bytes = 0
    for sheet, rows in _iter_row_pages(workbook, workbook.sheet_names):
        headers[sheet].update(
            row for row in rows if row[0] in header_rows.get(sheet, ())
        )
        if sheet in selected_sheets and buffer_bytes <= max_buffer_bytes:
            buffer.append((sheet, _rows_to_arrow(rows)))
            buffer_bytes += buffer[-1][1].nbytes
    if buffer_bytes <= max_buffer_bytes:
        return headers, buffer
    return headers, (
        (sheet, _rows_to_arrow(rows))
        for sheet, rows in _iter_row_pages(workbook, selected_sheets)
    )


def _iter_row_pages(
    workbook: xlsx.Workbook, sheets: list[str]
) -> Iterator[tuple[str, list[xlsx.Row]]]:
    for sheet in sheets:
        rows = workbook.rows(sheet)
        while page_rows := list(islice(rows, PAGE_ROWS)):
            yield sheet, page_rows


def _rows_to_arrow(rows: list[xlsx.Row]) -> pa.Array:
    return pa.array([rows], _PAGE_SCHEMA.field("rows").type)


def _header_row(sheet: RosterSheet | LabelledSheet, row_no: int) -> Column:
    return col("headers")[sheet.name][row_no]


def _missing_labels(layout: WorkbookLayout) -> Column:
    roster = layout.roster
    label_checks = [
        (label, get(_header_row(roster, roster.label_row), index) == label)
        for index, (name, label) in enumerate(roster.labels.items())
        if name in roster.required
    ] + [
        (
            sheet.labels[name],
            array_contains(_header_row(sheet, sheet.label_row), sheet.labels[name]),
        )
        for sheet in (layout.assignments, layout.sellers)
        for name in sheet.required
    ]
    return concat_ws(
        ", ",
        *(
            when(~is_present.eqNullSafe(True), label)
            for label, is_present in label_checks
        ),
    )


def _with_status(pages_df: DataFrame, layout: WorkbookLayout) -> DataFrame:
    """Add `roster_width`, and the `status` and `reason` of the first check that the file fails."""
    roster = layout.roster
    expected_sheets = lit([roster.name, layout.assignments.name, layout.sellers.name])
    missing_sheets = array_join(
        array_except(expected_sheets, map_keys("headers")), ", "
    )
    width = zeroifnull(array_size(_header_row(roster, roster.label_row)))
    missing_labels = _missing_labels(layout)
    reasons = {
        IGNORED: when(
            ~is_workbook_name(col("file_path")), "not a workbook of this folder"
        ),
        UNREADABLE: col("error"),
        "missing_sheet": when(
            missing_sheets != "", format_string("no sheet %s", missing_sheets)
        ),
        TOO_NARROW: when(
            width < roster.width,
            format_string(f"the roster has %d of {roster.width} columns", width),
        ),
        "bad_header": when(
            missing_labels != "", format_string("no label %s", missing_labels)
        ),
    }
    checks = map_from_arrays(lit(list(reasons)), array(*reasons.values()))
    failures = map_entries(map_filter(checks, lambda _, reason: reason.isNotNull()))
    return pages_df.withColumn("failure", get(failures, 0)).select(
        *pages_df.columns,
        coalesce("failure.key", lit(OK)).alias("status"),
        col("failure.value").alias("reason"),
        when(missing_sheets == "", width).alias("roster_width"),
    )


def _get_data_rows(
    pages_df: DataFrame, sheet: RosterSheet | LabelledSheet, **file_columns: Column
) -> DataFrame:
    """Return the rows below the header of `sheet` in valid workbooks, with `file_columns` added."""
    return (
        pages_df.where((col("sheet") == sheet.name) & (col("status") == OK))
        .withColumns(file_columns)
        .select(col("file_path").alias("source_file"), *file_columns, inline("rows"))
        .where(col("row_no") > sheet.label_row)
    )


def _nullify_missing_markers(df: DataFrame) -> DataFrame:
    return map_columns(df, text_columns(df.drop("source_file")), marker_to_null)
