"""Tests for upserting resent rosters into the latest shifts table."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import collect_list, input_file_name

from shiftlens.operators import tasks
from shiftlens.plans.upsert import LatestRoster
from tests.support.compare import collect_sorted_tuples
from tests.support.failures import stop_while_writing
from tests.support.rows import ARRIVAL, day, table

LATER = ARRIVAL + timedelta(1)
EARLIER = ARRIVAL - timedelta(1)
STORED = [
    {"outlet_code": 1, "planned_seller": "corrected"},
    {"outlet_code": 2, "planned_seller": "newer"},
    {"outlet_code": 3, "planned_seller": "tied"},
    {"outlet_code": 4, "planned_seller": "other week", "shift_date": day(7)},
]
BATCH = [
    {"outlet_code": 1, "planned_seller": None, "received_at": LATER},
    {"outlet_code": 2, "planned_seller": "older", "received_at": EARLIER},
    {"outlet_code": 3, "planned_seller": "resent"},
    {"outlet_code": 5, "planned_seller": "new"},
    {"outlet_code": None, "planned_seller": "no key"},
]
MERGED = [
    (1, None, "batch"),
    (2, "newer", "stored"),
    (3, "resent", "batch"),
    (4, "other week", "stored"),
    (5, "new", "batch"),
]


@pytest.fixture
def roster(spark, tmp_path) -> LatestRoster:
    roster = LatestRoster(spark, str(tmp_path))
    roster.merge(table(spark, "shifts", STORED), "stored")
    return roster


def versions(roster: LatestRoster) -> list[tuple]:
    return collect_sorted_tuples(
        roster.shifts(), "outlet_code", "planned_seller", "origin"
    )


def test_merge_is_idempotent(spark, roster):
    for _ in range(2):
        roster.merge(table(spark, "shifts", BATCH), "batch")
        assert versions(roster) == MERGED
        assert collect_sorted_tuples(roster.set_aside(), "planned_seller") == [
            ("no key",)
        ]


def test_merge_rewrites_only_affected_week_partitions(spark, roster):
    before = set(roster.shifts().inputFiles())
    roster.merge(table(spark, "shifts", BATCH), "batch")
    unchanged = before & set(roster.shifts().inputFiles())
    assert unchanged and unchanged == {
        file for file in before if f"week={day(7)}" in file
    }


def test_interrupted_merge_is_not_committed_and_can_be_retried(spark, roster):
    before = versions(roster)
    with stop_while_writing("latest_shifts"):
        roster.merge(table(spark, "shifts", BATCH), "batch")
    assert versions(roster) == before

    roster.merge(table(spark, "shifts", BATCH), "batch")
    assert versions(roster) == MERGED


def test_large_merge_bounds_range_partitions_and_deduplicates_hot_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 100)
    rows = [{"outlet_code": n // 4, "shift_date": day(7 * (n % 4))} for n in range(800)]
    rows += [{"outlet_code": 999}] * 200
    roster = LatestRoster(spark, str(tmp_path))
    roster.merge(table(spark, "shifts", rows), "stored")

    expected = [*((n // 4, n) for n in range(800)), (999, 999)]
    assert (
        collect_sorted_tuples(roster.shifts(), "outlet_code", "source_row") == expected
    )
    files = roster.shifts().groupBy(input_file_name()).agg(collect_list("outlet_code"))
    for _, outlets in files.collect():
        assert max(outlets) - min(outlets) < len(outlets) <= 100
