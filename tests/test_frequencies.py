"""Pre-aggregating by column group gives the same frequencies while exploding far fewer cells."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shiftlens.plans.enrich import load_enriched
from shiftlens.profiling.frequencies import value_frequencies, weighted_cells
from shiftlens.profiling.roster import roster_scopes
from shiftlens.schemas import ENRICHED_COLUMN_GROUPS, ENRICHED_DATA_COLUMNS
from tests.support.compare import assert_same_table


def test_column_grouping_does_not_change_frequencies(spark, odd_dir):
    args = load_enriched(spark, odd_dir), ENRICHED_DATA_COLUMNS, roster_scopes()
    expected = value_frequencies(*args).toArrow()
    for column_groups in (
        ENRICHED_COLUMN_GROUPS,
        [("balance", "shift", "absent"), ("notes",)],
    ):
        assert_same_table(value_frequencies(*args, column_groups).toArrow(), expected)


def test_roster_column_groups_reduce_exploded_cell_count(spark, sample_dir):
    df = load_enriched(spark, sample_dir).select(
        *ENRICHED_DATA_COLUMNS, lit(1).alias("weight")
    )
    cells = weighted_cells(df, ENRICHED_DATA_COLUMNS, ENRICHED_COLUMN_GROUPS)
    exploded_count, total_weight = cells.agg(count("*"), F.sum("weight")).first()
    assert total_weight == df.count() * len(ENRICHED_DATA_COLUMNS) > 10 * exploded_count
