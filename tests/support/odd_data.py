"""Small tables sampled from edge-case values. All names and corrupt files are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import timedelta
from pathlib import Path

from shiftlens.layout import ASSIGNMENT_LABELS, OUTLET_LABELS, SELLER_LABELS
from shiftlens.schemas import ASSIGNMENT_COLUMNS, SELLER_COLUMNS, SHIFT_COLUMNS
from shiftlens.sources.staged_csv import SHIFT_LABELS
from tests.support.rows import ARRIVAL, ROSTER_SHEET, day, write_tables
from tests.support.workbook_files import (
    ASSIGNMENT_SHEET,
    SELLER_SHEET,
    roster_header,
    workbook,
)

MISSING = [
    None,
    "",
    " ",
    "\t",
    "\xa0",
    "\N{IDEOGRAPHIC SPACE}\n",
    "nan",
    "NA",
    "N/A",
    "NULL",
]
EDGE_CASE_TEXTS = [
    *[
        "NAN",
        "NAVE",
        "San Fernando",
        " nan",
        "null",
        "007",
        "#1",
        "v2.0",
        "1.05",
        " edge ",
    ],
    *[
        'say "hi"',
        '"',
        '""',
        "a,b",
        "back\\",
        '\\"',
        "\\N",
        "two\nlines",
        "a\r\nb",
        "a\rb",
    ],
    *[
        "café",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "\N{ELECTRIC PLUG}",
        "\N{REPLACEMENT CHARACTER}",
    ],
    *["\N{ZERO WIDTH SPACE}", "\N{ZERO WIDTH NO-BREAK SPACE}x", "long " * 2000],
]

_CODES = [
    *["900", "900.0"] * 12,
    *(f"{code}{suffix}" for code in range(995, 1005) for suffix in ("", ".0")),
    *["007", "7", "7 ", "T7", "t7", "10.05", "1.0.0", ".0", "nan.0"],
]
_DATES = [
    *(
        day(offset)
        for offset in (*range(10), 13, 14, 15, 19, 35, 36, 37, 42, 56, 57) * 2
    ),
    *(f"{day(offset)} 00:00:00" for offset in range(8)),
    *[
        "2021-12-31 23:59:59",
        "2022-02-30",
        "2022-1-3",
        "03/01/2022",
        "2022-01-03T00:00:00",
    ],
    *[
        " 2022-01-03",
        "2022-01-03\n",
        "2022-01-03 24:00:00",
        "0000-01-03",
        "2022",
        "nan",
        None,
    ],
]
_TIMES = [
    *["00:00:00", "08:00:00", "13:59:30", "14:00:00", "23:59:59"] * 3,
    *["9:30", "24:00:00", None],
]
_NUMBER_TEXTS = [
    "999",
    "999.0",
    "2768",
    "1",
    "2.0",
    "-3",
    "007",
    "1.5",
    "1e3",
    " 4",
    "9" * 20,
    "x",
]
_FILES = [
    *[
        "a_2022_01_03.xlsx",
        "A_2022_01_03 (copia).xlsx",
        "é 2022_01_10_v2_2023_01_02.xlsx",
    ],
    *["b_2022_01_17.xlsx", "b_2022_02_07.xlsx", "c_2022_02_30.xlsx", "no week.xlsx"],
]
_VALUE_POOLS = {
    "source_file": _FILES,
    "received_at": [
        ARRIVAL + timedelta(hours=hours) for hours in (0, 1, 24, 25, 24 * 30)
    ],
    "outlet_code": [*[999] * 10, 2768, None, -1, 0, *range(1, 14), 2**53 + 1, 2**53],
    "agency": ["A1", "A1", "A2", "a2", " ", None],
    "outlet_type": ["CASETA", "LOCAL", "NA", None],
    "operating_days": [
        *["LMXJVSD", "LMXJV"] * 5,
        "L, X, V",
        "L-V",
        "lmxjv",
        "NULL",
        " ",
        None,
    ],
    "area_m2": [0.0, 0.0, 4.0, 4.5, 10.25, 0.0005, math.inf, None],
    "footfall": [0, 9, 10, 100, 2500, -1, None],
    "balance": [0.0, -15.64, 0.1, 152.98, 12345678.5, math.nan, -math.inf, None],
    "shift": [*["MAÑANA", "TARDE"] * 5, "Tarde", "", None],
    "shift_date": _DATES,
    "planned_seller": _CODES + MISSING * 4,
    "start_time": _TIMES,
    "end_time": _TIMES,
    "absence_code": ["ENF", "ENF", "ENF", "enf", "VAC", "17.0", *MISSING],
    "substitute_seller": _CODES + MISSING * 20,
    "segment": [*["A", "B", "CLAVE"] * 4, "a", "B ", "nan", None],
    "seller_code": _CODES[:36] + MISSING,
    "seller_name": ["Ana", "Ana", "Ana", " ", "NA"],
    "contract_type": ["FIJO", "FIJO", "FIJO", "TEMPORAL", "", None],
    "weekly_hours": ["40", "40", "40", "40", "variable"],
    "seller_status": ["ACTIVO", "ACTIVO", "ACTIVO", "NULL", None],
}
_BLOCK_COLUMNS = (
    *("planned_seller", "alias", "start_time", "end_time"),
    *("absence_code", "substitute_seller", "alias", "segment"),
)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write edge-case tables to `data_dir`. The data is deterministic for a given seed."""
    rng = random.Random(seed)
    sellers = _rows(rng, SELLER_COLUMNS, 150)
    sellers += [
        {**row, "source_file": rng.choice(_FILES)}
        for row in rng.choices(sellers, k=150)
    ]
    return write_tables(
        data_dir,
        shifts=_shifts(rng),
        assignments=[
            *_rows(rng, ASSIGNMENT_COLUMNS, 25),
            {"source_file": "x", "outlet_code": 77},
        ],
        sellers=sellers,
        workbooks=_random_workbooks(rng),
        sheet_rows=_random_sheet_rows(rng),
        staged_csv=_random_staged_csv(rng),
    )


def _value(rng: random.Random, column: str):
    return rng.choice(_VALUE_POOLS.get(column, EDGE_CASE_TEXTS + MISSING))


def _random_cell(rng: random.Random, column: str) -> str | None:
    is_numeric = SHIFT_COLUMNS.get(column, "string") != "string"
    return (
        rng.choice(_NUMBER_TEXTS * 3 + MISSING) if is_numeric else _value(rng, column)
    )


def _rows(rng: random.Random, columns, count: int) -> list[dict]:
    names = ["source_file", "received_at", *columns]
    return [{name: _value(rng, name) for name in names} for _ in range(count)]


def _shifts(rng: random.Random) -> list[dict]:
    rows = _rows(rng, SHIFT_COLUMNS, 900)
    rows += [
        {**row, "source_file": rng.choice(_FILES)}
        for row in rng.choices(rows[:30], k=100)
    ]
    all_slot_rows = [{"source_row": 5000, "slot": slot} for slot in range(13)]
    duplicate_slot_rows = [
        {"source_row": 5001, "slot": min(slot, 11)} for slot in range(13)
    ]
    return [
        *rows,
        *all_slot_rows,
        *duplicate_slot_rows,
        {"segment": "FULL", "planned_seller": "1"},
    ]


def _random_labelled_grid(
    rng: random.Random, labels: dict[str, str], extra_labels: list
) -> list[list]:
    columns = [*labels.items(), *(("other", label) for label in extra_labels)]
    columns = [
        column
        for column in columns
        if column[0] == "outlet_code" or rng.random() < 0.85
    ]
    rng.shuffle(columns)
    data_rows = [
        [_random_cell(rng, name) for name, _ in columns]
        for _ in range(rng.choice([0, 5, 9, 12]))
    ]
    return [[label for _, label in columns], *data_rows]


def _random_sheets(rng: random.Random, blocks: int = 13) -> dict[str, list[list]]:
    names = [*OUTLET_LABELS, *_BLOCK_COLUMNS * blocks]
    widths = rng.choices([1, 30, 200, 200], k=6)
    data_rows = [
        [_random_cell(rng, name) for name in names[:width]] for width in widths
    ]
    captions, labels = roster_header(blocks, first_day=rng.choice([0, 7]))
    captions[rng.choice([22, 30, 36])] = rng.choice([None, "", "festivo", "NA"])
    return {
        SELLER_SHEET: _random_labelled_grid(
            rng, SELLER_LABELS, ["Talla", "Nombre", None]
        ),
        ROSTER_SHEET: [
            captions[: rng.choice([100, 200])],
            labels,
            *data_rows[:3],
            [],
            *data_rows[3:],
        ],
        ASSIGNMENT_SHEET: [
            [],
            ["Nombre"],
            [],
            [],
            [],
            *_random_labelled_grid(rng, ASSIGNMENT_LABELS, []),
        ],
        "Leyenda": [["ENF", "Baja"]],
    }


def _random_workbooks(rng: random.Random) -> list[dict]:
    valid_names = [
        "a.xlsx",
        "é 1%20 [x].xlsx",
        "_under.xlsx",
        ".dot.xlsx",
        "b:c {1}.xlsx",
    ]
    ignored_names = ["~$a.xlsx", "old/a.xlsx", "a.XLSX", "a.txt"]
    files = {
        name: workbook(_random_sheets(rng, rng.choice([13, 14])))
        for name in valid_names + ignored_names
    }
    sheets = _random_sheets(rng)
    misaligned_roster = [["n", *row] for row in sheets[ROSTER_SHEET]]
    files |= {
        "copy.xlsx": files["a.xlsx"],
        "empty.xlsx": b"",
        "cut.xlsx": files["a.xlsx"][:-40],
        "narrow.xlsx": workbook(_random_sheets(rng, blocks=12)),
        "blank roster.xlsx": workbook({**sheets, ROSTER_SHEET: []}),
        "one sheet.xlsx": workbook({ROSTER_SHEET: sheets[ROSTER_SHEET]}),
        "shifted.xlsx": workbook({**sheets, ROSTER_SHEET: misaligned_roster}),
        "no titles.xlsx": workbook(
            {**sheets, ASSIGNMENT_SHEET: sheets[ASSIGNMENT_SHEET][5:]}
        ),
        "no sellers.xlsx": workbook({**sheets, SELLER_SHEET: []}),
        "no seller labels.xlsx": workbook({**sheets, SELLER_SHEET: [[], ["7"]]}),
    }
    arrival_times = [ARRIVAL, ARRIVAL + timedelta(200)]
    return [
        {"file_path": name, "file_bytes": content, "received_at": arrival_times[n % 2]}
        for n, (name, content) in enumerate(files.items())
    ]


def _random_sheet_rows(rng: random.Random) -> list[dict]:
    missing_row_by_file = {_FILES[3]: 0, _FILES[4]: 1}
    rows = [
        {
            "source_file": file,
            "sheet": sheet,
            "row_no": n,
            "cells": cells,
            "received_at": received_at,
        }
        for file, blocks in zip(_FILES, [13, 14, 15, 13, 13, 13, 12], strict=True)
        for received_at in [_value(rng, "received_at")]
        for sheet, grid in _random_sheets(rng, blocks).items()
        for n, cells in enumerate(grid)
        if n != missing_row_by_file.get(file)
    ]
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _random_staged_csv(rng: random.Random) -> list[dict]:
    labels_by_table = {
        "shifts": SHIFT_LABELS,
        "assignments": ASSIGNMENT_LABELS,
        "sellers": SELLER_LABELS,
    }
    files = {"empty/shifts.csv": "", "A1/old_shifts.csv": ",a\n0,TRUE\n1,FALSE"}
    for directory in ("A1", "é 2", "_3", "deep/er"):
        for table_name, labels in labels_by_table.items():
            header, *data_rows = _random_labelled_grid(rng, labels, ["Extra"])
            records = [[n, *record] for n, record in enumerate(data_rows)]
            buffer = io.StringIO()
            csv.writer(buffer).writerows(
                [["", *header], *records, [90, *header, "x"], [91, "cut"]]
            )
            files[f"{directory}/{table_name}.csv"] = buffer.getvalue()
    return [{"file_path": path, "csv_text": text} for path, text in files.items()]
