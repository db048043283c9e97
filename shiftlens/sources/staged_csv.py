"""Read the CSV files staged by legacy single-machine ingestion, one folder per agency.

The files have an unnamed index column and Spanish labels, and column order varies between them.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    size,
    substring_index,
    when,
)

from shiftlens.functions import text
from shiftlens.layout import ASSIGNMENT_LABELS, OUTLET_LABELS, SELLER_LABELS
from shiftlens.operators.reshape import rewrite_columns
from shiftlens.schemas import ASSIGNMENT_COLUMNS, SELLER_COLUMNS, SHIFT_COLUMNS, Columns
from shiftlens.sources import grids
from shiftlens.sources.csv_records import parse_csv_files
from shiftlens.sources.files import list_folder

# The header of `shifts.csv`. Outlet labels combine both header rows, formatted as a tuple.
OUTLET_CAPTION = "GESTIÓN COBERTURA PUNTO DE VENTA"
SHIFT_LABELS = {
    "source_file": "Fichero",
    **{
        name: f"('{OUTLET_CAPTION}', '{label}')"
        for name, label in OUTLET_LABELS.items()
    },
    "shift": "Franja",
    "shift_date": "Fecha",
    "planned_seller": "CodigoPrevisto",
    "start_time": "Inicio",
    "end_time": "Fin",
    "absence_code": "ABS",
    "substitute_seller": "CodigoSustitucion",
    "segment": "SegPV",
}

MISSING_FIELDS = ("", *text.MISSING_MARKERS)


@dataclass(frozen=True)
class CsvSpec:
    """The specification of a staged CSV file: its name, and the label and type of each column."""

    file_name: str
    labels: Mapping[str, str]
    types: Columns

    def only(self, columns: Sequence[str]) -> CsvSpec:
        """Return a copy of this spec restricted to `columns`."""
        if unknown_columns := [name for name in columns if name not in self.labels]:
            raise ValueError(
                f"{self.file_name} has no column {', '.join(unknown_columns)}"
            )
        return replace(self, labels={name: self.labels[name] for name in columns})


SHIFTS = CsvSpec("shifts.csv", SHIFT_LABELS, {"source_file": "string", **SHIFT_COLUMNS})
ASSIGNMENTS = CsvSpec("assignments.csv", ASSIGNMENT_LABELS, ASSIGNMENT_COLUMNS)
SELLERS = CsvSpec("sellers.csv", SELLER_LABELS, SELLER_COLUMNS)
CSV_SPECS = {"shifts": SHIFTS, "assignments": ASSIGNMENTS, "sellers": SELLERS}

_FIELD_PARSERS = {
    "string": lambda field: text.marker_to_null(field, MISSING_FIELDS),
    **text.NUMBER_PARSERS,
}


def list_staged_files(
    spark: SparkSession, folder: str, specs: Iterable[CsvSpec]
) -> DataFrame:
    """Recursively list the files under `folder` that match `specs`."""
    matches_spec = _file_name().isin([spec.file_name for spec in specs])
    return list_folder(spark, folder, recursive=True).filter(matches_spec)


def read_pages(
    spark: SparkSession, folder: str, specs: Collection[CsvSpec]
) -> DataFrame:
    """Recursively read matching files under `folder` into pages, pruned to the columns in `specs`."""
    labels = {"", *(label for spec in specs for label in spec.labels.values())}
    return parse_csv_files(
        list_staged_files(spark, folder, specs), folder, labels=labels
    )


def parse_typed_records(pages_df: DataFrame, spec: CsvSpec) -> DataFrame:
    """Parse the well-formed records of files matching `spec` into its declared schema.

    `row_index` is the unnamed first field. Regardless of its value, `place` increases monotonically
    within each `file_path`. Columns are resolved by label for each file. Missing columns,
    missing-value markers and unparseable numbers become null.
    """
    labels = {"row_index": "", **spec.labels}
    types = {"row_index": "bigint", **spec.types}
    records_df = _explode_records(
        pages_df.filter(_file_name() == spec.file_name).withColumn(
            "positions", grids.label_positions(col("header"), labels.values())
        )
    )
    sort_key = (col("first_byte") + col("record_no")).alias("place")
    cells = grids.select_labelled_cells(labels)
    raw_df = records_df.select("file_path", sort_key, *cells)
    return rewrite_columns(
        raw_df, {name: _FIELD_PARSERS[types[name]] for name in labels}
    )


def malformed_records(pages_df: DataFrame) -> DataFrame:
    """Return the records whose field count differs from the header's, with their file path."""
    return pages_df.select(
        "file_path", "expected_fields", explode("malformed").alias("cells")
    )


def infer_types(pages_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    `leading_zeros` counts codes such as `007`, which a numeric cast would corrupt.
    """
    value = col("value")
    maybe_number = value.between("-", ":")
    type_checks = {
        "bigint": maybe_number & value.rlike(r"\A-?[0-9]{1,18}\z"),
        "double": maybe_number & value.rlike(text.DECIMAL_PATTERN),
        "boolean": value.isin("TRUE", "FALSE"),
    }
    inferred_type = coalesce(
        when(count(value) == 0, "empty"),
        *(
            when(bool_and(condition), type_name)
            for type_name, condition in type_checks.items()
        ),
        lit("string"),
    )
    # Append an all-null record to every page so the columns of header-only files are reported too.
    null_record = array_repeat(lit(None).cast("string"), size("header"))
    label = nullif(get("header", "column_no"), lit(""))
    return (
        _explode_records(
            pages_df.withColumn("records", array_append("records", null_record))
        )
        .select("file_path", "header", posexplode("cells").alias("column_no", "field"))
        .withColumns({"label": label, "value": _FIELD_PARSERS["string"](col("field"))})
        .groupBy("file_path", "column_no", "label")
        .agg(
            inferred_type.alias("inferred_type"),
            count(value).alias("filled"),
            count_if(value.startswith("0") & value.rlike(r"\A0[0-9]+\z")).alias(
                "leading_zeros"
            ),
        )
    )


def _file_name() -> Column:
    return substring_index("file_path", "/", -1)


def _explode_records(pages_df: DataFrame) -> DataFrame:
    return pages_df.select("*", posexplode("records").alias("record_no", "cells")).drop(
        "records"
    )
