"""Builders for sheet grids and `.xlsx` test workbooks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape

from shiftlens.layout import (
    ASSIGNMENT_LABELS,
    DEFAULT_LAYOUT,
    OUTLET_LABELS,
    SELLER_LABELS,
)
from tests.support.rows import ROSTER_SHEET, day

Grid = Sequence[Sequence[str | None]]

ASSIGNMENT_SHEET = DEFAULT_LAYOUT.assignments.name
SELLER_SHEET = DEFAULT_LAYOUT.sellers.name

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_LINKS = "http://schemas.openxmlformats.org/package/2006/relationships"


def roster_header(blocks: int = 13, first_day: int = 0) -> list[list[str | None]]:
    """Build both header rows. Each shift name is at offset 0 of its block, as in a merged cell."""
    captions = ["GESTIÓN", *[None] * 11]
    for block in range(blocks):
        shift = "TARDE" if block % 2 else "MAÑANA"
        captions += [shift, None, day(first_day + block // 2), *[None] * 5]
    block_labels = [
        "Previsto",
        "Alias",
        "Inicio",
        "Fin",
        "ABS",
        "Sustituto",
        "Alias",
        "SegPV",
    ]
    return [captions, [*OUTLET_LABELS.values(), *block_labels * blocks]]


def roster_line(
    outlet: str, seller: str | None = "7", blocks: int = 13
) -> list[str | None]:
    """Build a roster row for an outlet open on weekdays, with the same seller in every block."""
    outlet_cells = [outlet, f"Punto {outlet}", *[None] * 5, "LMXJV", *[None] * 4]
    return (
        outlet_cells
        + [seller, "x", "08:00:00", "14:00:00", None, None, "x", "A"] * blocks
    )


def weekly_sheets(
    *roster_rows: Sequence[str | None], blocks: int = 13
) -> dict[str, Grid]:
    """Build the three sheets of a valid workbook, with seller 7 assigned to outlet 1."""
    return {
        ROSTER_SHEET: [*roster_header(blocks), *roster_rows],
        ASSIGNMENT_SHEET: [
            ["Título"],
            *[[]] * 4,
            [*ASSIGNMENT_LABELS.values()],
            ["7", "Ana", "1"],
        ],
        SELLER_SHEET: [[*SELLER_LABELS.values()], ["7", "Ana"]],
    }


def workbook(sheets: Mapping[str, Grid]) -> bytes:
    """Build a workbook that stores each grid's cells as inline strings."""
    return workbook_from_xml({name: _grid_xml(grid) for name, grid in sheets.items()})


def workbook_from_xml(
    sheets: Mapping[str, str],
    *,
    strings: str = "",
    styles: str = "",
    from_1904: bool = False,
) -> bytes:
    """Build a workbook from raw XML for `<row>` elements, shared strings and styles."""
    parts = {
        "sharedStrings": f'<sst xmlns="{_MAIN}">{strings}</sst>',
        "styles": f'<styleSheet xmlns="{_MAIN}">{styles}</styleSheet>',
    }
    relationships = [(name, name, f"{name}.xml") for name in parts]
    entries = ""
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"worksheets/s{index}"
        parts[part] = (
            f'<worksheet xmlns="{_MAIN}"><sheetData>{rows}</sheetData></worksheet>'
        )
        relationships.append((f"s{index}", "worksheet", f"/xl/{part}.xml"))
        entries += f'<sheet name="{name}" sheetId="{index + 1}" r:id="s{index}"/>'
    parts["book"] = (
        f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><workbookPr date1904="{int(from_1904)}"/>'
        f"<sheets>{entries}</sheets></workbook>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels", _links_xml([("book", "officeDocument", "xl/book.xml")])
        )
        archive.writestr("xl/_rels/book.xml.rels", _links_xml(relationships))
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}.xml", xml)
    return buffer.getvalue()


def column_letters(index: int) -> str:
    return (column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        65 + index % 26
    )


def _links_xml(relationships: Sequence[tuple[str, str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{_LINKS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f'<Relationships xmlns="{_PACKAGE_LINKS}">{entries}</Relationships>'


def _grid_xml(grid: Grid) -> str:
    def render_cell(address: str, text: str) -> str:
        escaped = escape(text, {"\r": "&#13;"})
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escaped}</t></is></c>'

    def render_row(row_no: int, texts: Sequence[str | None]) -> str:
        cells = (
            render_cell(f"{column_letters(column_index)}{row_no}", text)
            for column_index, text in enumerate(texts)
            if text is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    return "".join(
        render_row(row_no, texts) for row_no, texts in enumerate(grid, start=1)
    )
