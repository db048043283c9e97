"""Tests for the XLSX cell decoder using hand-written sheet XML."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shiftlens.sources.xlsx import Workbook, format_number, serial_text
from tests.support.workbook_files import workbook_from_xml


def decode(rows_xml: str, **kwargs) -> list:
    return list(
        Workbook(workbook_from_xml({"sheet": rows_xml}, **kwargs)).rows("sheet")
    )


def test_cell_position_uses_reference_or_defaults_to_next_index():
    rows_xml = """
        <row r="3"><c r="B3"><v>1</v></c><c><v>2</v></c><c r="AA3"><v>3</v></c><c r="AB3"/></row>
        <row><c/><c><v>4</v></c></row>
        <row r="9"><c r="A9" s="1"/></row>
    """
    assert decode(rows_xml) == [
        (2, [None, "1", "2", *[None] * 23, "3"]),
        (3, [None, "4"]),
    ]


def test_decodes_all_cell_types():
    shared_strings = """
        <si><t xml:space="preserve"> a &amp; b </t></si>
        <si><r><t>ri</t></r><r><rPr><b/></rPr><t>ch</t></r><rPh><t>phonetic</t></rPh></si>
        <si><t/></si>
    """
    rows_xml = """<row>
        <c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c>
        <c t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is></c>
        <c t="b"><v>1</v></c><c t="b"><v>0</v></c><c t="e"><v>#DIV/0!</v></c>
        <c><f>1+1</f><v>2</v></c><c t="str"><f>A1</f><v>007</v></c><c><f>A1</f></c>
        <c t="d"><v>2022-01-03T00:00:00</v></c><c t="d"><v>2022-01-03T08:30:00.000Z</v></c>
    </row>"""
    [(_, cells)] = decode(rows_xml, strings=shared_strings)
    assert cells == [
        *[" a & b ", "rich", None, "a\rb_x000D_", "TRUE", "FALSE", None],
        *["2", "007", None, "2022-01-03", "2022-01-03 08:30:00"],
    ]


@pytest.mark.parametrize(
    ("code", "expected"),
    [
        ("dd/mm/yyyy", "2022-01-03"),
        ("[$-C0A]d\\-mmm;@", "2022-01-03"),
        ("[h]", "2022-01-03"),
        ("General", "44564"),
        ("0.00&quot; days&quot;", "44564"),
        ("[Red]0\\h_m", "44564"),
    ],
)
def test_infers_date_or_number_from_custom_format(code, expected):
    styles = f"""
        <numFmts><numFmt numFmtId="164" formatCode="{code}"/></numFmts>
        <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
        <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs>
    """
    cells = "".join(f'<c s="{style}"><v>44564</v></c>' for style in range(3))
    assert decode(f"<row>{cells}</row>", styles=styles) == [
        (0, ["44564", "2022-01-03", expected])
    ]


def test_supports_1904_date_system():
    styles = '<cellXfs><xf numFmtId="14"/></cellXfs>'
    rows = decode("<row><c><v>43102</v></c></row>", styles=styles, from_1904=True)
    assert rows == [(0, ["2022-01-03"])]


@pytest.mark.parametrize(
    ("serial", "expected"),
    [
        (0, "00:00:00"),
        (0.33333333, "08:00:00"),
        (44564.75, "2022-01-03 18:00:00"),
        (44564.9999999, "2022-01-04"),
        (1, "1900-01-01"),
        (59, "1900-02-28"),
        (61, "1900-03-01"),
        (2958465, "9999-12-31"),
        (2958466, None),
        (1e300, None),
        (-1, None),
    ],
)
def test_serials_are_rounded_to_seconds(serial, expected):
    assert serial_text(serial, from_1904=False) == expected


@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        ("1234.0", "1234"),
        ("1.2345678E7", "12345678"),
        ("1E+21", "1" + "0" * 21),
        ("12345678901234567890", "12345678901234567890"),
        ("4.0999999999999996", "4.1"),
        ("1.5E-7", "0.00000015"),
        ("-0", "0"),
    ],
)
def test_formats_numbers_without_exponent_or_redundant_decimal_point(stored, expected):
    assert format_number(stored) == expected


@given(st.floats(allow_nan=False, allow_infinity=False))
def test_format_number_round_trips(number):
    formatted = format_number(repr(number))
    assert float(formatted) == number
    assert set(formatted) <= set("-.0123456789")


@pytest.mark.parametrize(
    "cell",
    ['<c t="s"><v>5</v></c>', "<c><v>word</v></c>", '<c r="ZZZZZZ1"><v>1</v></c>'],
)
def test_invalid_cell_raises_error(cell):
    with pytest.raises((IndexError, ValueError)):
        decode(f"<row>{cell}</row>")


def test_decodes_unicode_escapes_and_surrogates():
    cell = "<c t='inlineStr'><is><t>_x2028__xD83D__xde00__xD800_</t></is></c>"
    assert decode(f"<row>{cell}</row>") == [(0, ["\u2028😀\ufffd"])]


def test_time_rounded_up_to_midnight_has_no_date_part():
    assert serial_text(0.9999999, from_1904=False) == "00:00:00"
