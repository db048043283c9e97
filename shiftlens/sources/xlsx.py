"""Parse `.xlsx` bytes into cell strings, the only step of workbook ingestion Spark cannot do.

Layout validation, header handling, reshaping and cleaning are done in Spark; see `workbooks`.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from string import digits
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

Row = tuple[int, list[str | None]]

# From ECMA-376: the built-in date and time format IDs, and the maximum columns per sheet.
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
_MAX_COLUMNS = 16384

# Format code tokens that are not placeholders: quoted or escaped text, padding, colours, locales.
_FORMAT_DECORATION = re.compile(
    r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE
)
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")


class Workbook:
    """An `.xlsx` workbook reader. Invalid or incomplete content raises an error when it is read."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = dict(self._links("").values())["officeDocument"]
        workbook_xml = self._parse(workbook_part)
        relationships = self._links(workbook_part)
        parts = dict(relationships.values())

        self._ns = workbook_xml.tag.removesuffix("workbook")
        self._sheet_parts = {}
        for sheet in workbook_xml.iter(f"{self._ns}sheet"):
            rel_id = next(
                value for name, value in sheet.items() if name.endswith("}id")
            )
            _, self._sheet_parts[sheet.attrib["name"]] = relationships[rel_id]
        settings = workbook_xml.find(f"{self._ns}workbookPr")
        self._from_1904 = settings is not None and settings.get("date1904") in (
            "1",
            "true",
        )
        self._date_styles = (
            self._read_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        shared_strings = (
            self._stream(parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = [self._joined_text(item) for item in shared_strings]
        # Memoize these conversions, since every roster row repeats the same columns, times and dates.
        self._column_number = cache(_column_number)
        self._serial_text = cache(serial_text)

    @property
    def sheet_names(self) -> list[str]:
        """The sheet names, in workbook order."""
        return list(self._sheet_parts)

    def rows(self, sheet: str) -> Iterator[Row]:
        """Yield the zero-based index and cells of each non-empty row, without trailing blanks."""
        row_no = -1
        for row in self._stream(self._sheet_parts[sheet], "row"):
            row_no = int(row.get("r", row_no + 2)) - 1
            cells: list[str | None] = []
            column = -1
            for cell in row.findall(f"{self._ns}c"):
                address = cell.get("r")
                column = (
                    self._column_number(address.rstrip(digits))
                    if address
                    else column + 1
                )
                if text := self._cell_text(cell):
                    cells.extend([None] * (column + 1 - len(cells)))
                    cells[column] = text
            if cells:
                yield row_no, cells

    def _cell_text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(f"{self._ns}is")
            return None if item is None else self._joined_text(item)
        value = cell.findtext(f"{self._ns}v")
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return "TRUE" if value in ("1", "true") else "FALSE"
        if cell_type == "d":
            return value.replace("T", " ")[:19].strip().removesuffix(" 00:00:00")
        if cell_type != "n":
            return _unescape(value)
        if cell.get("s", "0") in self._date_styles:
            return self._serial_text(float(value), self._from_1904) or format_number(
                value
            )
        return format_number(value)

    def _joined_text(self, item: Element) -> str:
        runs = [item, *item.findall(f"{self._ns}r")]
        return _unescape("".join([run.findtext(f"{self._ns}t", "") for run in runs]))

    def _read_date_styles(self, part: str) -> set[str]:
        styles = self._parse(part)
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind(f"{self._ns}numFmts/*"):
            code = _FORMAT_DECORATION.sub("", custom_format.get("formatCode", ""))
            is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
                set(code.lower()) & set("dmyhs")
            )
        format_ids = (
            int(xf.get("numFmtId", 0)) for xf in styles.iterfind(f"{self._ns}cellXfs/*")
        )
        return {
            str(style)
            for style, format_id in enumerate(format_ids)
            if is_date_format.get(format_id)
        }

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of `part` to its type and target path in the archive."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels"))
        }

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _stream(self, part: str, name: str) -> Iterator[Element]:
        tag = self._ns + name
        with self._archive.open(part) as file:
            for _, element in ElementTree.iterparse(file):
                if element.tag == tag:
                    yield element
                    element.clear()


def format_number(raw_value: str) -> str:
    """Format a number as its shortest decimal string, without an exponent or trailing `.0`."""
    if raw_value.isdigit():
        return raw_value.lstrip("0") or "0"
    shortest_repr = repr(float(raw_value) + 0.0)
    return format(Decimal(shortest_repr), "f").removesuffix(".0")


def serial_text(serial: float, from_1904: bool) -> str | None:
    """Format an Excel serial date as a time, date or timestamp, or return None if out of range.

    Rounds to the nearest second. A value below 1 is a time of day even if it rounds up to midnight.
    """
    days, seconds = divmod(math.floor(serial * 86400 + 0.5), 86400)
    if days == 0 or 0 <= serial < 1:
        return f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
    # Excel's 1900 date system wrongly includes 29 February 1900, offsetting later dates by one day.
    epoch = (
        datetime(1904, 1, 1)
        if from_1904
        else datetime(1899, 12, 31 if days < 60 else 30)
    )
    if not 0 < days <= (datetime.max - epoch).days:
        return None
    return (epoch + timedelta(days, seconds)).isoformat(" ").removesuffix(" 00:00:00")


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= _MAX_COLUMNS:
        raise ValueError(f"no such column: {letters}")
    return number - 1


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    # Escapes are UTF-16 code units: combine surrogate pairs and replace lone surrogates with U+FFFD.
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )
