"""Tests for deduplicating sellers on all columns present in their source sheets."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

from shiftlens.plans.side_sheets import run_dedup_sellers_all_columns
from shiftlens.sources.tables import read_published
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.plain_readers import MISSING_MARKERS, plain_workbooks
from tests.support.rows import write_tables
from tests.support.workbook_files import SELLER_SHEET, weekly_sheets, workbook

SELLER_CODE_LABEL = "Código vendedor"


def reference_labels(header: dict[int, str], max_col_idx: int) -> list[str]:
    raw_labels = [
        header.get(col_idx, f"Unnamed: {col_idx}")
        for col_idx in range(max([max_col_idx, *header]) + 1)
    ]
    unique_labels = []
    for label in raw_labels:
        candidates = (
            name
            for n in count(1)
            if (name := f"{label}.{n}") not in raw_labels + unique_labels
        )
        unique_labels.append(next(candidates) if label in unique_labels else label)
    return unique_labels


def test_dedup_matches_python_reference(spark, data_dir):
    lineage_by_values = defaultdict(list)
    for book in plain_workbooks(data_dir):
        for lineage, cells in book.lines(SELLER_SHEET, 1):
            labels = reference_labels(book.sheets[SELLER_SHEET].get(0, {}), max(cells))
            values = frozenset(
                (
                    labels[col_idx],
                    (
                        text.removesuffix(".0")
                        if labels[col_idx] == SELLER_CODE_LABEL
                        else text
                    ),
                )
                for col_idx, text in cells.items()
                if text not in MISSING_MARKERS
            )
            lineage_by_values[values].append(tuple(lineage.values()))
    result = run_dedup_sellers_all_columns(spark, data_dir)
    expected = (
        dict(zip(result.columns, (*min(rows), *value, len(rows))))
        for values, rows in lineage_by_values.items()
        for value in values or [(None, None)]
    )
    assert_same_rows(result, expected)


def test_dedup_includes_unknown_columns_and_ignores_column_order(spark, tmp_path):
    grids = {
        "a.xlsx": [[SELLER_CODE_LABEL, "Zona"], ["7.0", "N"], ["7", "S"], ["nan"]],
        "b.xlsx": [
            ["Zona", "Zona", "Zona.1", SELLER_CODE_LABEL],
            ["N", None, "NULL", "7"],
            [None, "x", "y", None, "z"],
        ],
    }
    files = [
        {
            "file_path": name,
            "file_bytes": workbook({**weekly_sheets(), SELLER_SHEET: grid}),
        }
        for name, grid in grids.items()
    ]
    data_dir = write_tables(tmp_path, workbooks=files)
    assert collect_sorted_tuples(
        run_dedup_sellers_all_columns(spark, data_dir, data_dir)
    ) == [
        ("a.xlsx", 0, SELLER_CODE_LABEL, "7", 2),
        ("a.xlsx", 0, "Zona", "N", 2),
        ("a.xlsx", 1, SELLER_CODE_LABEL, "7", 1),
        ("a.xlsx", 1, "Zona", "S", 1),
        ("a.xlsx", 2, None, None, 1),
        ("b.xlsx", 1, "Unnamed: 4", "z", 1),
        ("b.xlsx", 1, "Zona.1", "y", 1),
        ("b.xlsx", 1, "Zona.2", "x", 1),
    ]
    assert collect_sorted_tuples(read_published(spark, data_dir, "row_counts")) == [
        (5, 4, 5)
    ]
