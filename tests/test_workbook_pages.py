"""Large workbooks are streamed page by page, but a late decode error rejects the whole file."""

from __future__ import annotations

import pyarrow as pa
import pytest

from shiftlens.sources.workbooks import (
    MAX_BUFFER_BYTES,
    PAGE_ROWS,
    decode_workbook_pages,
)
from tests.support.workbook_files import workbook_from_xml

ROW = f'<row><c t="inlineStr"><is><t>{"x" * 200}</t></is></c></row>'
PAGES = 40


def decode_test_pages(last_sheet_xml: str, buffer_bytes: int):
    content = workbook_from_xml(
        {"big": ROW * PAGES * PAGE_ROWS, "last": last_sheet_xml}
    )
    return decode_workbook_pages(
        {"file_path": "a.xlsx"}, content, {"last": {0}}, None, buffer_bytes
    )


def test_buffer_limit_bounds_memory_without_changing_output():
    def measure_peak_bytes(buffer_bytes: int) -> int:
        before = pa.total_allocated_bytes()
        return max(
            pa.total_allocated_bytes() - before
            for _ in decode_test_pages(ROW, buffer_bytes)
        )

    assert measure_peak_bytes(200_000) < 0.1 * measure_peak_bytes(MAX_BUFFER_BYTES)
    streamed_pages = list(decode_test_pages(ROW, 200_000))
    assert streamed_pages == list(decode_test_pages(ROW, MAX_BUFFER_BYTES))
    assert [page["sheet"][0].as_py() for page in streamed_pages] == ["big"] * PAGES + [
        "last",
        None,
    ]


@pytest.mark.parametrize("held_bytes", [0, MAX_BUFFER_BYTES])
def test_error_in_last_sheet_yields_only_status_page(held_bytes):
    # Intentionally corrupt: the cell references a shared string that does not exist.
    (page,) = decode_test_pages('<row><c t="s"><v>5</v></c></row>', held_bytes)
    assert page["sheet"].null_count == 1 and "IndexError" in page["error"][0].as_py()
