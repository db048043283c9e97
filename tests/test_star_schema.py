"""Tests for the star schema joining each shift to its outlet and point-in-time seller versions."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.functions import lit

from shiftlens.plans import star_schema
from shiftlens.plans.enrich import load_shifts

ROLES = ("planned", "substitute")


@pytest.mark.parametrize(
    ("outlet_keys", "seller_keys", "shifts", "message"),
    [
        ([0], [0, 1], 2, "2 shifts became 1"),
        ([0, 0], [0, 1], 1, "outlet_key 0 has 2"),
        ([0], [0], 1, "seller_key 1 has 0"),
    ],
)
def test_rejects_invalid_star_schema(spark, outlet_keys, seller_keys, shifts, message):
    model = star_schema.StarSchema(
        spark.createDataFrame(
            [(0, 0, 1)], ["outlet_key", "planned_key", "substitute_key"]
        ),
        spark.createDataFrame(list(zip(outlet_keys)), ["outlet_key"]),
        spark.createDataFrame(list(zip(seller_keys)), ["seller_key"]),
    )
    with pytest.raises(star_schema.StarSchemaError, match=message):
        star_schema.check_star_schema(model, shifts)


def test_large_dimension_joins_shuffle_facts_once_without_sorting(
    spark, odd_dir, no_broadcast, capsys
):
    published_df = star_schema.run_publish_star_schema(spark, odd_dir, prefix="large_")
    dimensions = (
        spark.table(f"large_{name}_dimension") for name in ("outlet", "seller")
    )
    shifts = load_shifts(spark, odd_dir).withColumn("is_assigned", lit(1))
    for facts in (star_schema.shift_facts(shifts, *dimensions), published_df):
        facts.explain("formatted")
        plan = capsys.readouterr().out
        assert re.findall(r"\) (Exchange|Sort)\nInput .*row_id", plan) == ["Exchange"]
