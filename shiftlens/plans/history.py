"""Store a single copy of the full shift history, indexed for fast lookups by date or outlet.

Sorting by date would scatter each outlet across all files, and vice versa. Instead, dates and
outlets are each range-partitioned into slabs, and a block holds rows from one date slab and one
outlet slab. A date maps to one row of this grid and an outlet to one column. A small min/max index
is used to prune blocks, so irrelevant ones are neither listed nor read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from shiftlens.functions.dates import Period
from shiftlens.operators.joins import lookup
from shiftlens.operators.slabs import slab_index, compute_slab_boundaries
from shiftlens.plans.enrich import clean_shifts
from shiftlens.schemas import SHIFT_DETAIL_COLUMNS
from shiftlens.sources.releases import Release, Releases
from shiftlens.sources.tables import build_parquet_writer, read_table
from shiftlens.workspace import materialize, resolve_output_folder

BLOCK_RANGES = ("first_date", "last_date", "first_outlet", "last_outlet")

# Grid cells with more rows than this (e.g. for a skewed outlet) are split into multiple blocks.
MAX_BLOCK_ROWS = 2**23

# Ratio of average rows per block to the number of blocks. Both grow with the square root of the
# row count: 25 blocks for 50,000 rows, 256 for five million, and 3,600 for a billion.
_ROWS_PER_BLOCK_SQUARED = 75


def grid_side(rows: int) -> int:
    """Return the number of slabs per axis (date and outlet) for the given row count."""
    return max(int((rows / _ROWS_PER_BLOCK_SQUARED) ** 0.25), 1)


class ShiftHistory:
    """Cleaned shifts stored in `folder`, in blocks indexed by date and outlet range.

    Regardless of data distribution, a lookup of one date or outlet reads at most
    `1.5 / grid_side(rows)` of all rows in addition to those it returns.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._releases = Releases(spark, folder, "shift_history", "indexed")

    def store(self, raw: DataFrame, max_block_rows: int = MAX_BLOCK_ROWS) -> None:
        """Replace the history with all rows and columns of `raw`, including null dates and outlets.

        The rows are shuffled and written once. Lookups see the previous history until the new one
        and its index are complete.
        """
        row_count = raw.count()
        with_block_ids = _with_block_id(
            clean_shifts(raw), grid_side(row_count), max_block_rows
        )
        partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        shuffled = with_block_ids.repartition(
            max(partitions, row_count // max_block_rows), "block_id"
        )
        with self._releases.publish() as release:
            release.notes["columns"] = with_block_ids.schema.toNullable().toDDL()
            writer = build_parquet_writer(
                shuffled, "block_id", cluster_by=["outlet_code", "shift_date"]
            )
            writer.save(f"{release.path}/rows")
            ranges = F.min("shift_date"), F.max("shift_date")
            ranges += F.min("outlet_code"), F.max("outlet_code")
            block_stats = (
                self._rows(release).groupBy("block_id").agg(count("*"), *ranges)
            )
            block_stats = block_stats.toDF("block_id", "row_count", *BLOCK_RANGES)
            block_stats.write.parquet(f"{release.path}/blocks")

    def find(
        self, period: Period | None = None, outlet_code: int | None = None
    ) -> DataFrame:
        """Return the shifts for a period, an outlet or both, skipping blocks that cannot match."""
        release = self._releases.get()
        overlaps = lit(True)
        row_filter = lit(True)
        if period is not None:
            overlaps &= (col("first_date") <= period.last) & (
                col("last_date") >= period.first
            )
            row_filter &= period.contains(col("shift_date"))
        if outlet_code is not None:
            overlaps &= lit(outlet_code).between(
                col("first_outlet"), col("last_outlet")
            )
            row_filter &= col("outlet_code") == outlet_code
        candidate_blocks = (
            self._blocks(release).filter(overlaps).select("block_id").collect()
        )
        return self._rows(release, [row.block_id for row in candidate_blocks]).filter(
            row_filter
        )

    def blocks(self) -> DataFrame:
        """Return each `block_id` with its `row_count` and `BLOCK_RANGES` (null if no values)."""
        return self._blocks(self._releases.get())

    def rows_with_ranges(self) -> DataFrame:
        """Return every stored row joined to its block's statistics."""
        release = self._releases.get()
        shifts = self._rows(release)
        return lookup(shifts, self._blocks(release), ["block_id"], spread_by=["row_id"])

    def _blocks(self, release: Release) -> DataFrame:
        return self._spark.read.parquet(f"{release.path}/blocks")

    def _rows(self, release: Release, block_ids: list[str] | None = None) -> DataFrame:
        root = f"{release.path}/rows"
        schema = release.notes["columns"]
        if block_ids == []:
            return self._spark.createDataFrame([], schema).limit(0)
        paths = (
            [f"{root}/block_id={block_id}" for block_id in block_ids]
            if block_ids
            else [root]
        )
        return self._spark.read.schema(schema).option("basePath", root).parquet(*paths)


def run_index_shift_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store all shifts in blocks by date and outlet, and return each with its block's ranges."""
    history = ShiftHistory(
        spark, resolve_output_folder(spark, output_dir, "index_shift_history")
    )
    history.store(read_table(spark, data_dir, "shifts"))
    return history.rows_with_ranges().select(
        *SHIFT_DETAIL_COLUMNS, "block_id", *BLOCK_RANGES
    )


def _with_block_id(
    shifts: DataFrame, slabs_per_axis: int, max_block_rows: int
) -> DataFrame:
    """Add a `block_id` built from the date slab, outlet slab and a salt that splits large cells."""
    axes = {"_dates": unix_date("shift_date"), "_outlets": col("outlet_code")}
    bounds = compute_slab_boundaries(shifts, axes, slabs_per_axis)
    with_slabs = shifts.withColumns(
        {name: slab_index(axes[name], bounds[name]) for name in axes}
    )
    num_blocks = ceil(count("*") / max_block_rows).alias("_blocks")
    blocks_per_cell = materialize(with_slabs.groupBy(*axes).agg(num_blocks))
    block_id = concat_ws("-", *axes, pmod(xxhash64("row_id"), "_blocks"))
    joined = lookup(with_slabs, blocks_per_cell, list(axes), spread_by=["row_id"])
    return joined.select(*shifts.columns, block_id.alias("block_id"))
