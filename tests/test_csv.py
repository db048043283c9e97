"""Tests for reading CSV files staged by earlier ingests and for writing CSV tables."""

from __future__ import annotations

import csv
import gzip
import io
import random
import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from shiftlens.plans import staged_files
from shiftlens.plans.export import export_shifts
from shiftlens.sources import csv_records, staged_csv
from shiftlens.sources.csv_tables import get_csv_folder, read_csv, write_csv
from shiftlens.sources.files import list_folder
from shiftlens.sources.tables import read_published
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.support.failures import INJECTED_FAILURE_MESSAGE
from tests.support.odd_data import EDGE_CASE_TEXTS, MISSING
from tests.support.plain_readers import (
    MISSING_MARKERS,
    read_reference_csv_files,
    read_reference_csv_rows,
)
from tests.support.rows import read_stored_rows, write_files

TYPE_PATTERNS = {
    "empty": "",
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "boolean": "TRUE|FALSE",
    "string": "(?s).*",
}


def csv_text(*records) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue()


def narrowest_type(values: list[str]) -> str:
    return next(
        name
        for name, pattern in TYPE_PATTERNS.items()
        if all(re.fullmatch(pattern, value) for value in values)
    )


def test_types_are_inferred_per_file_and_column(spark, data_dir):
    expected = []
    for path, (header, records) in read_reference_csv_files(data_dir).items():
        for column_index, label in enumerate(header):
            values = [
                r[column_index]
                for r in records
                if r[column_index] not in ("", *MISSING_MARKERS)
            ]
            expected.append(
                {
                    "file_path": path,
                    "column_no": column_index,
                    "label": label or None,
                    "inferred_type": narrowest_type(values),
                    "filled": len(values),
                    "leading_zeros": sum(
                        bool(re.fullmatch("0[0-9]+", v)) for v in values
                    ),
                }
            )
    assert_same_rows(staged_files.run_infer_csv_types(spark, data_dir), expected)


def test_each_file_kind_loads_only_matching_rows(spark, odd_dir, tmp_path):
    files = {
        row["file_path"]: row["csv_text"]
        for row in read_stored_rows(odd_dir, "staged_csv")
    }
    folders = write_files(tmp_path / "in", files), str(tmp_path / "out")
    _, assignments, sellers = staged_files.enrich_staged_csv(spark, *folders)

    for loaded_df, kind in (
        (staged_files.scan_csv(spark, *folders), staged_csv.SHIFTS),
        (assignments, staged_csv.ASSIGNMENTS),
        (sellers, staged_csv.SELLERS),
    ):
        assert_same_rows(
            loaded_df, read_reference_csv_rows(odd_dir, kind.file_name, kind.labels)
        )


def test_malformed_records_are_quarantined_with_file_path(spark, tmp_path):
    # The records are deliberately malformed, and the file starts with a byte order mark.
    text = (
        '\N{ZERO WIDTH NO-BREAK SPACE},Franja,ABS\n0,5" pipe,\n\n1,a,b,c\n2,"cut\noff'
    )
    folder = write_files(tmp_path / "in", {"A1/shifts.csv": text})
    shifts = staged_files.scan_csv(spark, folder, str(tmp_path))

    assert collect_sorted_tuples(shifts, "row_index", "shift", "absence_code") == [
        (0, '5" pipe', None)
    ]
    assert collect_sorted_tuples(
        read_published(spark, str(tmp_path), "malformed_records")
    ) == [
        ("A1/shifts.csv", 3, ["1", "a", "b", "c"]),
        ("A1/shifts.csv", 3, ["2", "cut\noff"]),
    ]


def test_scan_prunes_columns_and_still_quarantines_malformed_records(spark, tmp_path):
    files = {
        "A1/shifts.csv": ",Franja,Inicio,ABS\n0,TARDE,unwanted,V\n1,short,one\n",
        "A2/shifts.csv": "Fin,ABS\nunwanted,B\n",
        "A3/shifts.csv": "Fin\nunwanted\n",
    }
    folder = write_files(tmp_path / "in", files)
    columns = ["absence_code", "shift"]
    with mock.patch.object(
        staged_files, "materialize", wraps=staged_files.materialize
    ) as materialize_spy:
        shifts = staged_files.scan_csv(spark, folder, str(tmp_path), columns=columns)

    assert "unwanted" not in str(collect_rows(*materialize_spy.call_args.args))
    assert collect_sorted_tuples(shifts) == [
        ("A1/shifts.csv", 0, "V", "TARDE"),
        ("A2/shifts.csv", None, "B", None),
        ("A3/shifts.csv", None, None, None),
    ]
    malformed = read_published(spark, str(tmp_path), "malformed_records")
    assert collect_sorted_tuples(malformed) == [
        ("A1/shifts.csv", 4, ["1", "short", "one"])
    ]
    with pytest.raises(ValueError, match="no column wage"):
        staged_files.scan_csv(spark, folder, str(tmp_path), columns=["wage"])


@pytest.mark.parametrize("range_bytes", [1, 7, 100, 10**6])
def test_byte_range_parsing_reads_each_record_once(spark, tmp_path, range_bytes):
    header = ["", 'a "quoted"\nlabel']
    texts = [*EDGE_CASE_TEXTS, '\n"\n', "1,x\n2,y\n"]
    records = [[str(n), text[:20]] for n, text in enumerate(texts)]
    folder = write_files(tmp_path, {"shifts.csv": csv_text(header, *records)})
    pages = csv_records.parse_csv_files(
        list_folder(spark, folder), folder, range_bytes
    ).collect()

    assert all(page.header == header for page in pages)
    assert sorted(record for page in pages for record in page.records) == sorted(
        records
    )


@pytest.mark.parametrize("range_bytes", [1, 7, 100, csv_records.RANGE_BYTES])
def test_byte_range_parsing_matches_sequential_read_for_any_quoting(
    spark, tmp_path, range_bytes
):
    # Deliberately malformed: bare quotes, text after a closing quote, mixed newlines, truncation.
    rng = random.Random(1)
    fragments = [
        '5" pipe',
        '"a\r\nb"',
        '"',
        '""',
        ",",
        ",",
        "é",
        "\n",
        "\r\n",
        "\r",
        '"x"y',
        '\n"\n',
    ]
    prefixes = [
        "",
        "\n\n",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        '\N{ZERO WIDTH NO-BREAK SPACE}"a\n',
    ]
    texts = {
        f"{n}.csv": rng.choice(prefixes)
        + "".join(rng.choices(fragments, k=120))
        + ',"cut\noff'
        for n in range(16)
    }
    folder = write_files(tmp_path, texts)
    pages = csv_records.parse_csv_files(list_folder(spark, folder), folder, range_bytes)
    pages = sorted(collect_rows(pages), key=lambda page: page["first_byte"])
    for path, text in texts.items():
        lines = io.StringIO(text.encode().decode("utf-8-sig"), newline="")
        header, *records = filter(None, csv.reader(lines))
        file_pages = [page for page in pages if page["file_path"] == path]
        assert all(page["header"] == header for page in file_pages)
        for field, is_valid in (("records", True), ("malformed", False)):
            expected = [
                record for record in records if (len(record) == len(header)) == is_valid
            ]
            assert [record for page in file_pages for record in page[field]] == expected


def test_long_csv_text_is_split_into_pages(spark):
    records = [[str(n)] for n in range(2 * csv_records.PAGE_RECORDS)]
    files = spark.createDataFrame(
        [("a", csv_text(["n"], *records))], ["file_path", "csv_text"]
    )
    pages = csv_records.parse_csv_texts(files).collect()
    assert [record for page in pages for record in page.records] == records


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *MISSING, "\r", "\n", "\x00", "a\x00,", "\uffff"]
    df = spark.createDataFrame(
        [(text, text) for text in texts], "first string, last string"
    )
    write_csv(df, str(tmp_path), "texts")
    assert_same_rows(
        read_csv(spark, str(tmp_path), "texts", df.schema), collect_rows(df)
    )

    records = []
    for part_file in Path(get_csv_folder(spark, str(tmp_path), "texts")).glob(
        "*.csv.gz"
    ):
        content = gzip.decompress(part_file.read_bytes()).decode()
        header, *body = csv.reader(io.StringIO(content, newline=""))
        assert header == ["first", "last"]
        records += body
    assert sorted(records) == sorted([text or ""] * 2 for text in texts)


def test_repeated_export_overwrites_table(spark, tmp_path):
    for row_count in (5, 3):
        export_shifts(spark.range(row_count), str(tmp_path), "dashboard_shifts")
    assert collect_sorted_tuples(spark.table("dashboard_shifts")) == [(0,), (1,), (2,)]


def test_readers_see_previous_export_until_new_export_completes(spark, tmp_path):
    folder = str(tmp_path / "it's out")
    table_name = "steady_shifts"
    export_shifts(spark.range(2), folder, table_name)
    snapshot_df = read_csv(spark, folder, "enriched_shifts", "id long")
    fail_on_last_row = when(col("id") < 99, col("id")).otherwise(
        raise_error(lit(INJECTED_FAILURE_MESSAGE))
    )
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        export_shifts(
            spark.range(100).select(fail_on_last_row.alias("id")), folder, table_name
        )
    assert collect_sorted_tuples(spark.table(table_name)) == [(0,), (1,)]
    assert collect_sorted_tuples(read_csv(spark, folder, "enriched_shifts")) == [
        (0,),
        (1,),
    ]

    with mock.patch.object(spark.catalog, "createTable", side_effect=AssertionError):
        export_shifts(spark.range(5, 6), folder, table_name)
    assert collect_sorted_tuples(spark.table(table_name)) == [(5,)]
    assert collect_sorted_tuples(snapshot_df) == [(0,), (1,)]
    assert collect_sorted_tuples(
        export_shifts(spark.range(1).toDF("other"), folder, table_name), "other"
    ) == [(0,)]


def test_export_does_not_replace_managed_table(spark, tmp_path):
    spark.range(2).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        export_shifts(spark.range(5), str(tmp_path), "precious")
    assert spark.table("precious").count() == 2
