"""Scan metrics for checking how many rows and files a query reads."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class Scan(NamedTuple):
    returned_rows: int
    read_rows: int
    opened_files: int


def run_scan(df: DataFrame) -> Scan:
    """Run a query and return its Spark scan metrics. It must be a single scan with no shuffle."""
    returned_rows = len(df.collect())
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return Scan(
        returned_rows,
        *(metrics.apply(name).value() for name in ("numOutputRows", "numFiles")),
    )
