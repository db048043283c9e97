"""Parse CSV files with differing headers into pages of records.

Spark's CSV reader applies one schema to all files by position, and reads a file with quoted line
breaks in a single task. Here each page of records carries its own file's `header`, and large files
are split into byte ranges that are read in parallel. A record belongs to the range it starts in,
so the result matches a sequential read regardless of the range size.

A page's `records` match the header's field count. Other records are stored in `malformed` with all
their fields, so they can still be reported when columns are pruned.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from codecs import BOM_UTF8
from collections.abc import Collection, Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    last,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shiftlens.sources import storage
from shiftlens.sources.files import open_folder, estimate_task_count

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 64 * 2**20
PAGE_RECORDS = 2000

# Matches a line with no unclosed quoted field. As in the CSV parser, a quote only opens a quoted
# field at the start of the field, and anything after the closing quote is literal text.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_COMPLETE_RECORD_PATTERN = re.compile(rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")

_READ_BUFFER_BYTES = 2**20
_FIELDS_TYPE = pa.list_(pa.string())
_PAGE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "header": _FIELDS_TYPE,
        "first_byte": pa.int64(),
        "records": pa.list_(_FIELDS_TYPE),
        "expected_fields": pa.int32(),
        "malformed": pa.list_(_FIELDS_TYPE),
    }
)


def parse_csv_texts(files_df: DataFrame) -> DataFrame:
    """Parse a DataFrame of `file_path` and `csv_text` into pages of records."""

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, text in zip(*batch.columns, strict=True):
                content = text.as_buffer()
                yield from _read_range_pages(
                    io.BytesIO(content), path.as_py(), 0, content.size, False
                )

    return files_df.select("file_path", "csv_text").mapInArrow(
        parse_partition, from_arrow_schema(_PAGE_SCHEMA)
    )


def parse_csv_files(
    listing_df: DataFrame,
    folder: str,
    range_bytes: int = RANGE_BYTES,
    labels: Collection[str] | None = None,
) -> DataFrame:
    """Parse the listed files in `folder` into pages, splitting them into ranges of `range_bytes`.

    If `labels` is given, the parser prunes headers and records to those columns.
    """
    uri = storage.qualify_path(listing_df.sparkSession, folder)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_folder(uri)
        for batch in batches:
            for path, start, in_quotes in zip(*batch.to_pydict().values(), strict=True):
                with file_system.open_input_file(f"{root}/{path}") as file:
                    buffered = io.BufferedReader(file, _READ_BUFFER_BYTES)
                    yield from _read_range_pages(
                        buffered, path, start, start + range_bytes, in_quotes, labels
                    )

    num_tasks = estimate_task_count(listing_df)
    return (
        listing_df.select(
            "file_path", lit(0).alias("start"), lit(False).alias("in_quotes")
        )
        .unionByName(_resolve_range_starts(listing_df, uri, range_bytes, num_tasks))
        .repartition(num_tasks, "file_path", "start")
        .mapInArrow(parse_partition, from_arrow_schema(_PAGE_SCHEMA))
    )


def _resolve_range_starts(
    listing_df: DataFrame, uri: str, range_bytes: int, num_tasks: int
) -> DataFrame:
    """Return the `start` offset and initial `in_quotes` state of each range after a file's first.

    Ranges are scanned in parallel to compute their end state for both possible start states:
    outside or inside a quoted field. Each range therefore preserves the incoming state, flips it,
    or resets it to a fixed value.
    """

    def scan_quote_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = open_folder(uri)
        for batch in batches:
            for row in batch.to_pylist():
                with file_system.open_input_file(f"{root}/{row['file_path']}") as file:
                    lines = _LineReader(io.BufferedReader(file, _READ_BUFFER_BYTES))
                    lines.skip_to(row["start"] - range_bytes)
                    yield pa.RecordBatch.from_pylist(
                        [row | _compute_end_quote_states(lines, row["start"])]
                    )

    start_offsets = sequence(lit(range_bytes), col("size_bytes") - 1, lit(range_bytes))
    large_files_df = listing_df.where(col("size_bytes") > range_bytes)
    state_schema = (
        "file_path string, start bigint, if_outside boolean, if_inside boolean"
    )
    if_outside, if_inside, flipped = map(col, ("if_outside", "if_inside", "flipped"))
    running_window = Window.partitionBy("file_path").orderBy("start")
    base_state = last(when(if_outside == if_inside, if_outside != flipped), True).over(
        running_window
    )
    in_quotes = coalesce(base_state, lit(False)) != flipped
    return (
        large_files_df.select("file_path", explode(start_offsets).alias("start"))
        .repartition(num_tasks, "file_path", "start")
        .mapInArrow(scan_quote_states, state_schema)
        .withColumn(
            "flipped", count_if(if_outside & ~if_inside).over(running_window) % 2 == 1
        )
        .select("file_path", "start", in_quotes.alias("in_quotes"))
    )


class _LineReader:
    """Read lines as Latin-1 (one character per byte), tracking the next line's byte `position`."""

    def __init__(self, file: BinaryIO):
        self.position = file.seek(
            len(BOM_UTF8) if file.read(len(BOM_UTF8)) == BOM_UTF8 else 0
        )
        self._text = io.TextIOWrapper(file, "latin-1", newline="")

    def __iter__(self) -> Iterator[str]:
        return self.until(sys.maxsize)

    def until(self, stop: int) -> Iterator[str]:
        """Yield the remaining lines that start before byte offset `stop`."""
        while self.position < stop and (line := self._text.readline()):
            self.position += len(line)
            yield line

    def skip_to(self, start: int) -> None:
        """Advance to the first line that starts at or after byte offset `start`."""
        if start > self.position:
            self.position = self._text.seek(start - 1)
            next(iter(self))

    def decoded(self) -> Iterator[str]:
        """Yield the remaining lines decoded as UTF-8."""
        return (line.encode("latin-1").decode(errors="replace") for line in self)


def _ends_in_quotes(line: str, in_quotes: bool) -> bool:
    if '"' not in line:
        return in_quotes
    return not _COMPLETE_RECORD_PATTERN.fullmatch(f'"{line}' if in_quotes else line)


def _compute_end_quote_states(lines: _LineReader, stop: int) -> dict[str, bool]:
    """Return whether the lines up to `stop` end inside a quoted field, for each start state."""
    if_outside, if_inside = False, True
    for line in lines.until(stop):
        converged = if_outside == if_inside
        if_outside = _ends_in_quotes(line, if_outside)
        if_inside = if_outside if converged else _ends_in_quotes(line, if_inside)
    return {"if_outside": if_outside, "if_inside": if_inside}


def _read_range_pages(
    file: BinaryIO,
    path: str,
    start: int,
    stop: int,
    in_quotes: bool,
    labels: Collection[str] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield the pages of a byte range: at least one, possibly empty, if the file has a header."""
    csv.field_size_limit(sys.maxsize)
    lines = _LineReader(file)
    reader = csv.reader(lines.decoded())
    header = next(filter(None, reader), None)
    if header is None:
        return
    if start > lines.position:
        lines.skip_to(start)
        continuation_lines = lines.until(stop)
        while in_quotes and (line := next(continuation_lines, None)):
            in_quotes = _ends_in_quotes(line, in_quotes)

    def read_next_record() -> list[str] | None:
        return next(reader, None) if lines.position < stop else None

    selected_indices = [
        i for i, label in enumerate(header) if labels is None or label in labels
    ]

    def prune_columns(fields: list[str]) -> list[str]:
        return (
            fields
            if len(selected_indices) == len(header)
            else [fields[i] for i in selected_indices]
        )

    records = filter(None, iter(read_next_record, None))
    page = {
        "file_path": path,
        "header": prune_columns(header),
        "expected_fields": len(header),
    }
    while True:
        page["first_byte"] = lines.position
        page_records = list(islice(records, PAGE_RECORDS))
        page["records"] = [
            prune_columns(fields)
            for fields in page_records
            if len(fields) == len(header)
        ]
        page["malformed"] = [
            fields for fields in page_records if len(fields) != len(header)
        ]
        yield pa.RecordBatch.from_pylist([page], _PAGE_SCHEMA)
        if len(page_records) < PAGE_RECORDS:
            return
