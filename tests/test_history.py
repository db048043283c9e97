"""The shift history stores each shift exactly once, and lookups prune irrelevant blocks."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import mean
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, when

from shiftlens.functions.dates import Period
from shiftlens.operators.slabs import slab_index, compute_slab_boundaries
from shiftlens.plans.history import ShiftHistory, grid_side, run_index_shift_history
from shiftlens.schemas import TABLE_SCHEMAS
from tests.support.compare import collect_sorted_tuples
from tests.support.failures import INJECTED_FAILURE_MESSAGE
from tests.support.rows import day, table
from tests.support.scans import run_scan

AXES = {"shift_date": "date", "outlet_code": "outlet"}


@pytest.fixture(scope="module")
def stored(spark, data_dir, tmp_path_factory):
    """Index `data_dir` and return the history folder and its rows with block metadata."""
    folder = str(tmp_path_factory.mktemp("history"))
    return folder, run_index_shift_history(spark, data_dir, folder).toArrow()


def test_block_ranges_are_exact_and_limit_scan_overhead(stored):
    rows = stored[1].to_pylist()
    blocks = defaultdict(list)
    for row in rows:
        blocks[row["block_id"]].append(row)
    assert None not in blocks and (
        len(rows) < 50_000 or len(rows) >= 1000 * len(blocks)
    )
    for column, axis in AXES.items():
        ranges = []
        for block_rows in blocks.values():
            values = [row[column] for row in block_rows if row[column] is not None]
            bounds = min(values, default=None), max(values, default=None)
            assert {
                (row[f"first_{axis}"], row[f"last_{axis}"]) for row in block_rows
            } == {bounds}
            ranges += [(*bounds, len(block_rows))] if values else []
        counts = Counter(row[column] for row in rows if row[column] is not None)
        overhead_ratios = [
            (sum(size for low, high, size in ranges if low <= value <= high) - count)
            / len(rows)
            for value, count in counts.items()
        ]
        assert max(overhead_ratios, default=0) <= 1.5 / grid_side(len(rows))
        assert len(rows) < 50_000 or mean(overhead_ratios) < 1 / 3


def test_lookup_prunes_blocks_by_min_max_range(spark, stored):
    history = ShiftHistory(spark, stored[0])
    period = Period.parse(day(1))
    blocks = history.blocks().dropna().collect()
    date_blocks = {
        block for block in blocks if block.first_date <= period.first <= block.last_date
    }
    outlet_blocks = {
        block for block in blocks if block.first_outlet <= 999 <= block.last_outlet
    }
    if blocks:
        assert run_scan(history.find(period)).opened_files == len(date_blocks)
        assert run_scan(history.find(outlet_code=999)).opened_files == len(
            outlet_blocks
        )
        assert run_scan(history.find(period, 999)).opened_files == 1
    assert history.find(outlet_code=-5).isEmpty()
    assert history.find().columns == [*TABLE_SCHEMAS["shifts"], "block_id"]


def test_slabs_are_balanced_and_isolate_hot_keys_and_nulls(spark):
    id_col = col("id")
    axes = {
        "even": id_col,
        "busy": when(id_col % 3 == 0, 500).otherwise(id_col),
        "missing": when(id_col % 2 == 0, id_col),
        "constant": lit(7),
    }
    df = spark.range(1200)
    boundaries = compute_slab_boundaries(df, axes, 10)
    assert (
        boundaries["even"] == list(range(120, 1200, 120))
        and boundaries["constant"] == []
    )
    for name in ("busy", "missing"):
        slabs = defaultdict(list)
        for slab, value in df.select(
            slab_index(axes[name], boundaries[name]), axes[name]
        ).collect():
            slabs[slab].append(value)
        assert all(
            len(values) <= 180 or len(set(values)) == 1 for values in slabs.values()
        )


def test_grid_size_grows_with_row_count():
    assert list(map(grid_side, (0, 50_000, 5_000_000, 10**12))) == [1, 5, 16, 339]


def test_store_splits_oversized_cell_and_replaces_history_atomically(spark, tmp_path):
    history = ShiftHistory(spark, str(tmp_path))
    history.store(
        table(spark, "shifts", [{"outlet_code": 999}] * 90), max_block_rows=30
    )
    assert history.blocks().count() == 3

    new_shifts = table(spark, "shifts", [{"outlet_code": 999}])
    fail_before_ranges = mock.patch.object(
        ShiftHistory, "_rows", side_effect=RuntimeError(INJECTED_FAILURE_MESSAGE)
    )
    with fail_before_ranges, pytest.raises(RuntimeError):
        history.store(new_shifts)
    assert history.find(outlet_code=999).count() == 90
    history.store(new_shifts)
    assert collect_sorted_tuples(history.find(outlet_code=999), "row_id") == [(0,)]
