"""Column expression helpers for operators implemented with built-in Spark SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark otherwise re-evaluates an expression at every reference in a lambda, for every element.
    """
    return transform(F.array(value), body)[0]


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double, or 0 if the array is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_cumsum(values: Column) -> Column:
    """Return the inclusive cumulative sum of a non-empty integer array.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def prefix_sums(array: Column, initial: Column) -> Column:
        def append_sum(acc: Column, x: Column) -> Column:
            return concat(acc, F.array(element_at(acc, -1) + x))

        return aggregate(array, F.array(initial), append_sum)

    def split_into_blocks(array: Column) -> Column:
        starts = sequence(lit(1), size(array), lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(array, start, _BLOCK_SIZE))

    def cumsum_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: array_sum(block).cast("int"))
        offsets = F.slice(prefix_sums(totals, lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(
                    prefix_sums(block, offset), 2, _BLOCK_SIZE
                ),
            )
        )

    return let(let(values, split_into_blocks), cumsum_blocks)
