"""Pure-Python reference readers for workbooks and staged CSV that share no code with the library."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import datetime, timedelta
from functools import cache
from xml.dom import minidom

from shiftlens.layout import ASSIGNMENT_LABELS, OUTLET_LABELS, SELLER_LABELS
from shiftlens.schemas import SHIFT_FIELDS
from tests.support.rows import ROSTER_SHEET, read_stored_rows
from tests.support.workbook_files import ASSIGNMENT_SHEET, SELLER_SHEET, column_letters

MISSING_MARKERS = ("nan", "NA", "N/A", "NULL")

_COLUMN_NUMBERS = {column_letters(index): index for index in range(300)}


class ReferenceWorkbook:
    """A parsed input file. `sheets` maps sheet, row and column to text; None if ignored or unreadable."""

    def __init__(self, path: str, content: bytes):
        self.path, self.size = path, len(content)
        self.is_ignored = (
            "/" in path or path.startswith("~$") or not path.endswith(".xlsx")
        )
        try:
            self.sheets = None if self.is_ignored else _read_cells(content)
        except zipfile.BadZipFile:
            self.sheets = None

    @property
    def width(self) -> int | None:
        if self.sheets is None or {ROSTER_SHEET, ASSIGNMENT_SHEET, SELLER_SHEET} - set(
            self.sheets
        ):
            return None
        return max(self.sheets[ROSTER_SHEET].get(1, [-1])) + 1

    @property
    def status(self) -> str:
        if self.sheets is None:
            return "ignored" if self.is_ignored else "unreadable"
        if self.width is None:
            return "missing_sheet"
        if self.width < 116:
            return "too_narrow"
        labels = self.sheets[ROSTER_SHEET][1]
        has_key = (
            "Código punto de venta" in self.sheets[ASSIGNMENT_SHEET].get(5, {}).values()
        )
        is_aligned = (labels.get(0), labels.get(7)) == ("Código", "Días operativos")
        return "ok" if has_key and is_aligned else "bad_header"

    def caption(self, column: int) -> str | None:
        captions = self.sheets[ROSTER_SHEET].get(0, {})
        return next((captions[i] for i in range(column, -1, -1) if i in captions), None)

    def lines(
        self, sheet: str = ROSTER_SHEET, first_row: int = 2
    ) -> list[tuple[dict, dict]]:
        """Return the lineage and cells of each data row, or no rows if the workbook is rejected."""
        rows = self.sheets[sheet] if self.status == "ok" else {}
        return [
            ({"source_file": self.path, "source_row": row_no - first_row}, cells)
            for row_no, cells in rows.items()
            if row_no >= first_row
        ]

    def shifts(self) -> list[dict]:
        rows = []
        for lineage, cells in self.lines():
            for slot, start in enumerate(range(12, 116, 8)):
                values = {name: cells.get(i) for i, name in enumerate(OUTLET_LABELS)}
                values |= {
                    "shift": self.caption(start + 1),
                    "shift_date": self.caption(start + 2),
                }
                for name, offset in zip(SHIFT_FIELDS, (0, 2, 3, 4, 5, 7), strict=True):
                    values[name] = cells.get(start + offset)
                rows.append(
                    {**lineage, "slot": slot, **_nullify_missing_markers(values)}
                )
        return rows

    def assignments(self) -> list[dict]:
        return self._labelled(ASSIGNMENT_SHEET, 5, ASSIGNMENT_LABELS)

    def sellers(self) -> list[dict]:
        return self._labelled(SELLER_SHEET, 0, SELLER_LABELS)

    def _labelled(
        self, sheet: str, header_row: int, labels: dict[str, str]
    ) -> list[dict]:
        rows = []
        for lineage, cells in self.lines(sheet, header_row + 1):
            header = sorted(
                self.sheets[sheet].get(header_row, {}).items(), reverse=True
            )
            first_index_by_label = {label: i for i, label in header}
            values = {
                name: cells.get(first_index_by_label.get(label))
                for name, label in labels.items()
            }
            rows.append({**lineage, **_nullify_missing_markers(values)})
        return rows


@cache
def plain_workbooks(data_dir: str) -> list[ReferenceWorkbook]:
    files = read_stored_rows(data_dir, "workbooks")
    return [ReferenceWorkbook(file["file_path"], file["file_bytes"]) for file in files]


def read_reference_shifts(data_dir: str) -> list[dict]:
    return [row for workbook in plain_workbooks(data_dir) for row in workbook.shifts()]


def read_reference_csv_files(
    data_dir: str,
) -> dict[str, tuple[list[str], list[list[str]]]]:
    """Return the header and well-formed records of each non-empty staged file, keyed by path."""
    files = {}
    for file in read_stored_rows(data_dir, "staged_csv"):
        if file["csv_text"]:
            header, *records = csv.reader(io.StringIO(file["csv_text"], newline=""))
            files[file["file_path"]] = header, [
                r for r in records if len(r) == len(header)
            ]
    return files


def read_reference_csv_rows(
    data_dir: str, file_name: str, labels: dict[str, str]
) -> list[dict]:
    rows = []
    for path, (header, records) in read_reference_csv_files(data_dir).items():
        for record in records if path.split("/")[-1] == file_name else ():
            fields = dict(zip(header, record, strict=True))
            row = _nullify_missing_markers(
                {name: fields.get(label) or None for name, label in labels.items()}
            )
            rows.append(
                {
                    "file_path": path,
                    "row_index": int(record[0]),
                    **parse_numeric_columns(row),
                }
            )
    return rows


def parse_numeric_columns(row: dict) -> dict:
    """Return a copy of the row with its numeric columns parsed from strings."""
    parsed = {
        name: parse_integer(row[name])
        for name in {"outlet_code", "footfall"} & set(row)
    }
    for name in {"area_m2", "balance"} & set(row):
        is_numeric = re.fullmatch(r"-?\d+(\.\d+)?", row[name] or "")
        parsed[name] = float(row[name]) if is_numeric else None
    return row | parsed


def parse_integer(text: str | None) -> int | None:
    match = re.fullmatch(r"(-?\d+)(\.0)?", text or "")
    return int(match[1]) if match and abs(int(match[1])) < 2**63 else None


def clean_shift(shift: dict) -> dict:
    """Normalize a raw shift's key, operating days and fields; add `weekday_letter` and `is_required`."""
    row = {
        name: (
            None
            if (shift[name] or " ").isspace() or shift[name] in MISSING_MARKERS
            else shift[name]
        )
        for name in ("operating_days", "shift", "shift_date", *SHIFT_FIELDS)
    }
    for name in ("planned_seller", "substitute_seller"):
        row[name] = row[name] and row[name].removesuffix(".0")
    row["shift_date"] = date = _parse_date(row["shift_date"] or "")
    letter = date and "LMXJVSD"[date.weekday()]
    return {
        **row,
        "outlet_code": parse_integer(str(shift["outlet_code"])),
        "weekday_letter": letter,
        "is_required": int(bool(letter) and letter in (row["operating_days"] or "")),
    }


def _parse_date(text: str):
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp.date() if text in (str(timestamp), str(timestamp.date())) else None


def _nullify_missing_markers(values: dict) -> dict:
    return {
        name: None if value in MISSING_MARKERS else value
        for name, value in values.items()
    }


def _read_cells(content: bytes) -> dict[str, dict[int, dict[int, str]]]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    workbook_part = find_elements("_rels/.rels", "Relationship")[0].getAttribute(
        "Target"
    )
    relationships = find_elements(
        workbook_part.replace("xl/", "xl/_rels/") + ".rels", "Relationship"
    )
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        _text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    format_codes = {
        num_fmt.getAttribute("numFmtId"): num_fmt.getAttribute("formatCode")
        for num_fmt in find_elements("xl/styles.xml", "numFmt")
    }
    format_ids = [
        style.getAttribute("numFmtId")
        for styles in find_elements("xl/styles.xml", "cellXfs")
        for style in styles.childNodes
    ]
    is_date = [
        format_codes.get(fmt_id, fmt_id) in ("14", "21", "dd/mm/yyyy", "hh:mm")
        for fmt_id in format_ids
    ]
    from_1904 = (
        find_elements(workbook_part, "workbookPr")[0].getAttribute("date1904") == "1"
    )
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def read_cell_text(cell) -> str:
        cell_type = cell.getAttribute("t")
        value = _text(cell, "v")
        if cell_type == "s":
            return shared_strings[int(value)]
        if cell_type or not value:
            text_by_type = {
                "inlineStr": _text(cell, "t"),
                "b": str(value == "1").upper(),
                "str": value,
            }
            return text_by_type.get(cell_type, "")
        number = float(value)
        if not is_date[int(cell.getAttribute("s") or 0)]:
            return str(int(number) if number.is_integer() else number)
        timestamp = str(epoch + timedelta(seconds=round(number * 86400)))
        return (
            timestamp[11:]
            if number < 1
            else timestamp[:10] if number.is_integer() else timestamp
        )

    sheets = {}
    for sheet in find_elements(workbook_part, "sheet"):
        rows = defaultdict(dict)
        for cell in find_elements(
            "xl/" + targets[sheet.getAttribute("r:id")].removeprefix("/xl/"), "c"
        ):
            letters, row_no = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            if text := read_cell_text(cell):
                rows[int(row_no) - 1][_COLUMN_NUMBERS[letters]] = text
        sheets[sheet.getAttribute("name")] = dict(rows)
    return sheets


def _text(element, tag: str) -> str:
    nodes = element.getElementsByTagName(tag)
    return "".join(child.data for node in nodes for child in node.childNodes)
