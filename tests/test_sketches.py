"""Sketch estimates match exact counts within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when
from shiftlens.profiling import roster, sketches
from tests.support.compare import collect_spec_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def shifts(data_dir) -> list[dict]:
    return collect_spec_rows("enrich_shifts", data_dir)


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def non_null_values(shifts: list[dict], column: str) -> list:
    return [row[column] for row in shifts if row[column] is not None]


def test_estimates_stay_within_error_bounds_beyond_sketch_capacity(spark):
    row_id = col("id")
    value = when(row_id % 100 == 0, -1).when(row_id % 250 == 1, -2).otherwise(row_id)
    df = spark.range(500_000, numPartitions=5).select(value.alias("code"))

    assert collect_sorted_tuples(sketches.find_frequent_values(df, ["code"])) == [
        ("code", "-1", 500_000, pytest.approx(5000, abs=1250))
    ]
    distinct_counts = sketches.approx_distinct(df, ["code"])
    assert collect_sorted_tuples(distinct_counts) == [
        ("all", "code", 500_000, about(493_002))
    ]
