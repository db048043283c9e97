"""Schemas for the roster tables."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

LINEAGE_COLUMNS: Columns = {"source_file": "string", "source_row": "bigint"}

OUTLET_COLUMNS: Columns = {
    "outlet_code": "bigint",
    "outlet_name": "string",
    "outlet_type": "string",
    "address": "string",
    "town": "string",
    "postal_code": "string",
    "agency": "string",
    "operating_days": "string",
    "area_m2": "double",
    "footfall": "bigint",
    "balance": "double",
    "notes": "string",
}

# The natural key of a shift and its non-key attributes.
SHIFT_KEY = ("outlet_code", "shift", "shift_date")
SHIFT_FIELDS = (
    "planned_seller",
    "start_time",
    "end_time",
    "absence_code",
    "substitute_seller",
    "segment",
)

# Output columns for shift-level reports.
SHIFT_DETAIL_COLUMNS = ("row_id", "source_file", *SHIFT_KEY, *SHIFT_FIELDS)

SHIFT_COLUMNS: Columns = {
    **OUTLET_COLUMNS,
    **dict.fromkeys(("shift", "shift_date", *SHIFT_FIELDS), "string"),
}
SHIFT_TEXT_COLUMNS = tuple(
    name for name, dtype in SHIFT_COLUMNS.items() if dtype == "string"
)
OUTLET_MEASURES = ("area_m2", "footfall", "balance")
DERIVED_COLUMNS = ("weekday_letter", "is_required", "is_assigned")
ENRICHED_DATA_COLUMNS = (*SHIFT_COLUMNS, *DERIVED_COLUMNS)

# Groups of enriched columns whose values repeat together: outlet, calendar, hours and staffing.
ENRICHED_COLUMN_GROUPS = (
    (*OUTLET_COLUMNS, "is_assigned"),
    ("shift", "shift_date", "weekday_letter", "is_required"),
    ("start_time", "end_time"),
    ("planned_seller", "absence_code", "substitute_seller", "segment"),
)

ASSIGNMENT_COLUMNS: Columns = {
    "seller_code": "string",
    "seller_name": "string",
    "outlet_code": "bigint",
    "assignment_type": "string",
    "assigned_since": "string",
}

SELLER_COLUMNS: Columns = {
    "seller_code": "string",
    "seller_name": "string",
    "agency": "string",
    "town": "string",
    "contract_type": "string",
    "weekly_hours": "string",
    "hired_on": "string",
    "seller_status": "string",
    "can_travel": "string",
    "notes": "string",
}

_ROW_METADATA_COLUMNS: Columns = {"row_id": "bigint", **LINEAGE_COLUMNS}
_ARRIVAL_COLUMNS: Columns = {"received_at": "timestamp_ntz"}

TABLE_SCHEMAS: Mapping[str, Columns] = {
    "shifts": {
        **_ROW_METADATA_COLUMNS,
        "slot": "int",
        **_ARRIVAL_COLUMNS,
        **SHIFT_COLUMNS,
    },
    "assignments": {**_ROW_METADATA_COLUMNS, **_ARRIVAL_COLUMNS, **ASSIGNMENT_COLUMNS},
    "sellers": {**_ROW_METADATA_COLUMNS, **_ARRIVAL_COLUMNS, **SELLER_COLUMNS},
    "workbooks": {"file_path": "string", **_ARRIVAL_COLUMNS, "file_bytes": "binary"},
    "sheet_rows": {
        "source_file": "string",
        "sheet": "string",
        "row_no": "bigint",
        **_ARRIVAL_COLUMNS,
        "cells": "array<string>",
    },
    "staged_csv": {"file_path": "string", "csv_text": "string"},
}

# Schema of stored shifts after cleaning and adding the derived flags.
ENRICHED_COLUMNS: Columns = {
    **_ROW_METADATA_COLUMNS,
    "slot": "int",
    **SHIFT_COLUMNS,
    "shift_date": "date",
    **dict(zip(DERIVED_COLUMNS, ("string", "int", "int"), strict=True)),
}


def to_ddl(columns: Columns) -> str:
    """Convert a column-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
