"""High-cardinality aggregations run in tasks of bounded size."""

from __future__ import annotations

import re

from shiftlens.operators import tasks
from shiftlens.plans.enrich import prepare_shifts
from shiftlens.plans.sellers import double_booked_sellers
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import table

DOUBLE_BOOKED = [
    {"planned_seller": f"S{n // 2:03}", "outlet_code": n} for n in range(400)
]


def test_repartitions_bookings_by_row_count_before_aggregating(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    result = double_booked_sellers(
        prepare_shifts(table(spark, "shifts", DOUBLE_BOOKED))
    )
    result.explain("formatted")
    plan_nodes = re.findall(r"\) (Exchange|HashAggregate)\n", capsys.readouterr().out)
    assert plan_nodes[0] == "Exchange" and plan_nodes.count("Exchange") == 1
    assert (result.rdd.getNumPartitions(), result.count()) == (8, 200)


def test_skewed_seller_exceeding_task_size_is_counted_correctly(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    skewed = [{"substitute_seller": "900", "outlet_code": n % 60} for n in range(120)]
    result = double_booked_sellers(
        prepare_shifts(table(spark, "shifts", DOUBLE_BOOKED + skewed))
    )
    expected = [("900", 60, 60), *((f"S{n:03}", 2, 0) for n in range(200))]
    assert (
        collect_sorted_tuples(result, "seller_code", "outlets", "as_substitute")
        == expected
    )
