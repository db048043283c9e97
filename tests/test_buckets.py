"""Shifts bucketed by outlet are joined to assignments without shuffling the shifts."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shiftlens.plans import reconcile, rules
from shiftlens.plans.outlet_buckets import ShiftsByOutlet
from shiftlens.sources import buckets
from shiftlens.sources.tables import read_table
from tests.support.compare import assert_same_table, run_sql_spec

QUERIES = {
    "flag_assigned": rules.run_flag_assigned,
    "semi_join_assigned": reconcile.run_semi_join_assigned,
}


@pytest.fixture(scope="module")
def buckets_dir(spark, odd_dir, tmp_path_factory) -> str:
    """Write bucketed shifts, then drop their catalog entries to simulate a new session."""
    output_dir = str(tmp_path_factory.mktemp("buckets") / "it's here")
    ShiftsByOutlet(spark, output_dir).store(
        read_table(spark, odd_dir, "shifts"), buckets=8
    )
    for table in spark.catalog.listTables(pattern="shiftlens_buckets_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return output_dir


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("hashed_rows", [0, 1000], ids=["sorted", "hashed"])
def test_shifts_are_not_shuffled_with_broadcast_disabled(
    spark, odd_dir, buckets_dir, no_broadcast, monkeypatch, capsys, name, hashed_rows
):
    monkeypatch.setattr(buckets, "_HASHED_ROWS", hashed_rows)
    joined_df = QUERIES[name](spark, odd_dir, buckets_dir)
    joined_df.explain("formatted")
    plan_sections = capsys.readouterr().out.split("\n\n")
    (exchange,) = (section for section in plan_sections[1:] if ") Exchange" in section)
    assert "row_id" not in exchange and any(
        "Bucketed: true" in section for section in plan_sections
    )
    assert_same_table(joined_df.toArrow(), run_sql_spec(name, odd_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_bucketed_join_matches_sql_spec_with_broadcast_enabled(
    spark, odd_dir, buckets_dir, name
):
    joined_df = QUERIES[name](spark, odd_dir, buckets_dir)
    assert_same_table(joined_df.toArrow(), run_sql_spec(name, odd_dir))


def test_skewed_outlet_is_split_across_buckets(buckets_dir):
    files = Path(buckets_dir).glob("shifts_by_outlet/*/rows/*.parquet")
    counts = [
        pq.read_table(file)["outlet_code"].to_pylist().count(999) for file in files
    ]
    assert len(counts) == 8 and max(counts) < 0.5 * sum(counts)
