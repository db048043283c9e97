"""Publishing is atomic: if a job fails mid-write, readers still see the previous tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from shiftlens.cli import main
from shiftlens.plans import star_schema
from shiftlens.sources.batches import BatchTable
from shiftlens.sources.tables import publish, publish_together, read_published
from tests.support.compare import collect_sorted_tuples
from tests.support.failures import INJECTED_FAILURE_MESSAGE
from tests.support.rows import write_tables


@pytest.fixture
def failing(spark):
    """Return a DataFrame that raises an error when its second partition is evaluated."""
    value = when(col("id") < 9, col("id")).otherwise(
        raise_error(INJECTED_FAILURE_MESSAGE)
    )
    return spark.range(10, numPartitions=2).select(value.alias("id"))


def read_part_files(folder: Path) -> set[tuple[Path, bytes]]:
    return {(file, file.read_bytes()) for file in folder.rglob("part-*")}


def test_publish_replaces_table_only_on_success(spark, tmp_path, failing, capsys):
    out_dir = str(tmp_path)
    first_df = publish(spark.range(2), out_dir, "report")
    initial_files = read_part_files(tmp_path)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        publish(failing, out_dir, "report")
    assert collect_sorted_tuples(read_published(spark, out_dir, "report")) == [
        (0,),
        (1,),
    ]

    publish(first_df.select((col("id") + 70).alias("later")), out_dir, "report")
    assert collect_sorted_tuples(read_published(spark, out_dir, "report"), "later") == [
        (70,),
        (71,),
    ]
    assert collect_sorted_tuples(first_df) == [
        (0,),
        (1,),
    ] and initial_files < read_part_files(tmp_path)
    main(["show", out_dir, "report", "--release", "1"])
    assert "|id|" in capsys.readouterr().out.replace(" ", "")


def test_multi_table_publish_is_atomic(spark, tmp_path, failing):
    def publish_pair(left_df, right_df):
        with publish_together(spark, str(tmp_path), "pair") as write_table:
            write_table(left_df, "left")
            write_table(right_df, "right")

    def get_row_counts() -> list[int]:
        names = ("pair/left", "pair/right")
        return [read_published(spark, str(tmp_path), name).count() for name in names]

    publish_pair(spark.range(1), spark.range(2))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        publish_pair(spark.range(3), failing)
    assert get_row_counts() == [1, 2]
    publish_pair(spark.range(4), spark.range(0))
    assert get_row_counts() == [4, 0]


def test_batch_is_replaced_only_by_successful_rewrite(spark, tmp_path, failing):
    table = BatchTable(spark, str(tmp_path), "log", {"id": "bigint"})
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.write(failing, 1)
    assert table.batches() == []

    first_df = table.write(spark.range(2), 1)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.write(failing, 1)
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    table.write(spark.range(5, 6), 1)
    assert collect_sorted_tuples(table.read()) == [(5,)] and first_df.count() == 2


def test_star_schema_is_not_published_when_validation_fails(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, shifts=[{"outlet_code": 7}])
    out_dir = str(tmp_path / "out")
    star_schema.run_publish_star_schema(spark, data_dir, out_dir, "guarded_")

    write_tables(tmp_path, shifts=[{"outlet_code": 5}, {"outlet_code": 7}])
    original_shift_facts = star_schema.shift_facts
    monkeypatch.setattr(
        star_schema, "shift_facts", lambda *dfs: original_shift_facts(*dfs).limit(0)
    )
    with pytest.raises(star_schema.StarSchemaError):
        star_schema.run_publish_star_schema(spark, data_dir, out_dir, "guarded_")

    for name, expected_rows in {
        "shift_facts": [(1, 7)],
        "outlet_dimension": [(0, None), (1, 7)],
    }.items():
        published_df = read_published(
            spark, out_dir, f"{star_schema.MODEL_NAME}/{name}"
        )
        for df in (published_df, spark.table(f"guarded_{name}")):
            assert (
                collect_sorted_tuples(df, "outlet_key", "outlet_code") == expected_rows
            )
