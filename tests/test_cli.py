"""Tests for the CLI, run in the shared test SparkSession."""

from __future__ import annotations

from operator import itemgetter

import pytest

from shiftlens.catalog import discover_queries
from shiftlens.cli import main
from shiftlens.plans.substitutions import OUTLET_SUBSTITUTION
from tests.support.compare import collect_spec_rows, collect_sorted_tuples
from tests.support.rows import write_files, write_tables
from tests.support.workbook_files import roster_line, weekly_sheets, workbook

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_accepts_options_and_saves_result(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        ["query", "filter_by_outlet", odd_dir, "outlet_code=999", "--save", output_path]
    )
    assert {row.outlet_code for row in spark.read.parquet(output_path).collect()} == {
        999
    }


def test_loaded_workbooks_can_be_queried(tmp_path, capsys):
    files = {"a.xlsx": workbook(weekly_sheets(roster_line("1"), roster_line("2.0")))}
    main(["load", write_files(tmp_path / "in", files), str(tmp_path / "data")])
    main(["query", "anti_join_unassigned_outlets", str(tmp_path / "data")])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|a.xlsx|26|1|1|2|2|0|true|" in stdout and "\n|2|13|\n" in stdout


def test_index_and_refresh_commands_process_data_folder(tmp_path, capsys):
    input_dir = write_tables(tmp_path, shifts=[{"outlet_code": 7}])
    output_dir = str(tmp_path / "out")
    main(["index", input_dir, output_dir])
    main(["refresh", input_dir, output_dir])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|0-0-0|1|2022-01-03|2022-01-03|7|7|" in stdout and "|1|added|0|" in stdout


def test_query_option_accepts_column_list(spark, odd_dir, tmp_path):
    keys_option = "keys=" + ",".join(OUTLET_SUBSTITUTION)
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "first_n_groups",
            odd_dir,
            keys_option,
            "limit=3",
            "--save",
            output_path,
        ]
    )
    groups = collect_spec_rows("substitution_counts_by_outlet", odd_dir)
    counts = sorted(
        itemgetter(*OUTLET_SUBSTITUTION, "required_shifts")(row) for row in groups
    )
    expected = [row for row in counts if row[-1]][:3]
    assert collect_sorted_tuples(spark.read.parquet(output_path)) == [
        (n, *row) for n, row in enumerate(expected, 1)
    ]


def test_query_rejects_unknown_option(odd_dir):
    with pytest.raises(SystemExit, match="outlet_code"):
        main(["query", "filter_by_outlet", odd_dir, "outlet=999"])


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("validate", "a.xlsx|ok|116|"),
        ("cells", "|0|0|GESTIÓN|"),
        ("ingest", "a.xlsx|shifts|13|"),
        ("ingest-new", "a.xlsx|1|ok|"),
        ("sync", "a.xlsx|added|ok|13|"),
        ("extend", "a.xlsx|0|ok|"),
        ("coverage", "A|10|10|1.0|0|"),
        ("watch", "a.xlsx|0|12|1|"),
        ("enrich-csv", "|2022-01-04|"),
        ("coverage-csv", "|unplanned_ratio|"),
    ],
)
def test_folder_commands_print_results(tmp_path, capsys, command, shown):
    files = {
        "a.xlsx": workbook(weekly_sheets(roster_line("1", seller=None))),
        "A1/shifts.csv": ",Fecha\n0,2022-01-04 00:00:00\n",
    }
    main([command, write_files(tmp_path / "in", files), str(tmp_path / "out")])
    assert shown in capsys.readouterr().out.replace(" ", "")
