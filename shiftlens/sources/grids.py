"""Extract named columns from rows stored as arrays of cell strings.

Headers differ between files, so they are treated as data and never used as column names. Each
header is resolved once per file, and the result is attached to that file's rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from shiftlens.layout import LabelledSheet, RosterSheet


def forward_fill_header(header: Column, column_index: Column) -> Column:
    """Return a header cell, forward-filling from the left if it is empty, as in merged cells."""
    values = F.filter(F.slice(header, 1, column_index + 1), lambda cell: cell != "")
    return try_element_at(values, lit(-1))


def block_start(sheet: RosterSheet, slot: Column) -> Column:
    """Return the index of the first column of block `slot`."""
    return slot * sheet.block_width + sheet.first_block


def block_captions(
    sheet: RosterSheet, caption_row: Column, num_blocks: Column | None = None
) -> Column:
    """Return an array of `shift` and `shift_date` per block; `num_blocks` defaults to the layout's."""

    def build_caption(_: Column, slot: Column) -> Column:
        start = block_start(sheet, slot)
        return struct(
            forward_fill_header(caption_row, start + sheet.shift_offset).alias("shift"),
            forward_fill_header(caption_row, start + sheet.date_offset).alias(
                "shift_date"
            ),
        )

    count = lit(sheet.blocks) if num_blocks is None else num_blocks
    return transform(array_repeat(lit(0), count), build_caption)


def label_positions(label_row: Column, labels: Iterable[str]) -> Column:
    """Return an array with the first column index of each label, or -1 if the label is missing."""
    return array(
        *((array_position(label_row, label) - 1).cast("int") for label in labels)
    )


def unique_labels(label_row: Column, width: Column) -> Column:
    """Return an array of unique names for `width` columns.

    An unlabelled column is named `Unnamed: <index>`. A duplicate label gets the first suffix
    (`.1`, `.2` and so on) that does not collide with another column name.
    """
    base_labels = transform(
        array_repeat(lit(0), width),
        lambda _, i: coalesce(get(label_row, i), format_string("Unnamed: %d", i)),
    )

    def append_unique_label(acc: Column, label: Column) -> Column:
        candidates = transform(
            sequence(lit(1), width), lambda n: concat_ws(".", label, n)
        )
        first_unused = get(array_except(candidates, concat(base_labels, acc)), 0)
        is_duplicate = array_contains(acc, label)
        return concat(acc, array(when(is_duplicate, first_unused).otherwise(label)))

    return aggregate(base_labels, array().cast("array<string>"), append_unique_label)


def select_labelled_cells(names: Iterable[str]) -> list[Column]:
    """Return named columns from `cells` at the indices in `positions`; missing cells are null."""
    return [
        get("cells", get("positions", i)).alias(name) for i, name in enumerate(names)
    ]


def select_outlet_cells(sheet: RosterSheet) -> list[Column]:
    """Return the outlet columns from a roster row's `cells`."""
    return [get("cells", i).alias(name) for i, name in enumerate(sheet.labels)]


def lineage_columns(sheet: RosterSheet | LabelledSheet) -> list[Column]:
    """Return `source_file` and `source_row`, the zero-based row index below the header."""
    return [
        col("source_file"),
        (col("row_no") - (sheet.label_row + 1)).alias("source_row"),
    ]


def unpivot_blocks(
    rows_df: DataFrame, sheet: RosterSheet, carry: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each roster row into one row per block, including empty blocks, without a shuffle.

    `rows_df` must have `source_file`, `row_no`, `cells`, the file's `block_captions` as `captions`,
    and any passthrough columns listed in `carry`. Values remain raw strings.
    """
    start = block_start(sheet, col("slot"))
    return rows_df.select("*", posexplode("captions").alias("slot", "caption")).select(
        *lineage_columns(sheet),
        "slot",
        *carry,
        *select_outlet_cells(sheet),
        "caption.shift",
        "caption.shift_date",
        *(
            get("cells", start + offset).alias(name)
            for name, offset in sheet.block_offsets.items()
        ),
    )
