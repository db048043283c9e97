"""Builders for small test tables that fill unspecified columns with defaults."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shiftlens.layout import DEFAULT_LAYOUT
from shiftlens.plans.enrich import prepare_shifts
from shiftlens.schemas import TABLE_SCHEMAS
from shiftlens.sources.tables import table_path

MONDAY = date(2022, 1, 3)
ARRIVAL = datetime(2022, 1, 10, 9)
ROSTER_SHEET = DEFAULT_LAYOUT.roster.name

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_DEFAULTS = {
    "source_file": "roster_2022_01_03.xlsx",
    "received_at": ARRIVAL,
    "slot": 0,
    "outlet_code": 1,
    "operating_days": "LMXJVSD",
    "shift": "TARDE",
    "shift_date": MONDAY.isoformat(),
    "segment": "A",
    "sheet": ROSTER_SHEET,
}


def day(offset: int) -> str:
    """Return the date `offset` days after `MONDAY` in the ISO format used by rosters."""
    return (MONDAY + timedelta(offset)).isoformat()


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build table `name` with sequential row IDs. Shifts default to required, with no planned seller."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    records = [
        {"row_id": n, "source_row": n, **_DEFAULTS, **row} for n, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    schema = ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_SCHEMAS[name].items()
    )
    return spark.createDataFrame(make_arrow_table(name, rows), schema)


def make_prepared_shifts(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return prepare_shifts(table(spark, "shifts", rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def append_part_file(data_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append a part file to table `name` in `data_dir`, simulating an upstream feed."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), table_dir / f"part-{uuid.uuid4().hex}.parquet"
    )


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def write_files(base_dir: Path, files: Mapping[str, bytes | str]) -> str:
    """Write each file verbatim to its relative path under `base_dir` and return the directory."""
    base_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(base_dir)
