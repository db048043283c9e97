"""The dashboard's star schema: a shift fact table with outlet and SCD Type 2 seller dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    struct,
)

from shiftlens.operators.grouping import count_keys_by_table
from shiftlens.operators.joins import fits_broadcast, lookup, lookup_combinations
from shiftlens.operators.ordering import running_totals
from shiftlens.plans.enrich import (
    flag_assigned,
    load_assignments,
    load_sellers,
    load_shifts,
)
from shiftlens.plans.outlets import outlet_master
from shiftlens.plans.sellers import seller_history
from shiftlens.schemas import SHIFT_KEY
from shiftlens.sources.tables import publish_together, get_published_folder, register
from shiftlens.workspace import materialize, resolve_output_folder

MODEL_NAME = "star_schema"

# Surrogate key of each dimension's unknown member, which unmatched facts reference.
UNKNOWN_MEMBER_KEY = 0

FACT_COLUMNS = (
    "row_id",
    *SHIFT_KEY,
    "planned_seller",
    "absence_code",
    "substitute_seller",
    "segment",
    "is_required",
    "is_assigned",
)

_ROLES = ("planned", "substitute")
_NATURAL_KEYS = ["outlet_code", *(f"{role}_seller" for role in _ROLES)]
_SELLER_DETAILS = {
    "seller_key": "key",
    "version_no": "version",
    "contract_type": "contract",
    "seller_status": "status",
}
_ROW_KEY = ["row_id"]


class StarSchemaError(RuntimeError):
    """Raised on a duplicate dimension key, an orphaned foreign key or a fact row count mismatch."""


class StarSchema(NamedTuple):
    """The fact and dimension tables. Field names are used as the storage and catalog names."""

    shift_facts: DataFrame
    outlet_dimension: DataFrame
    seller_dimension: DataFrame


def build_dimension(
    members: DataFrame, natural_key: Sequence[str], key: str
) -> DataFrame:
    """Assign surrogate keys from 1 in `natural_key` order, and add the unknown member."""
    with_totals = running_totals(
        members.withColumn("_one", lit(1)), [], natural_key, ["_one"]
    )
    keyed_members = with_totals.select(
        (col("_one_before") + 1).alias(key), *members.columns
    )
    unknown_member = members.sparkSession.range(
        UNKNOWN_MEMBER_KEY, UNKNOWN_MEMBER_KEY + 1, numPartitions=1
    ).toDF(key)
    return keyed_members.unionByName(unknown_member, allowMissingColumns=True)


def shift_facts(
    enriched: DataFrame, outlets: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Look up each shift's outlet key and the keys of its two sellers as of the shift date.

    Each seller's versions (at most one per week) are collected into one row, so joins cannot fan
    out. Dimensions are joined to the distinct outlet and seller combinations, so shifts shuffle once.
    """

    def is_valid_on_shift_date(version: Column) -> Column:
        shift_date = col("shift_date")
        valid_to = version["valid_to"]
        return (version["valid_from"] <= shift_date) & (
            valid_to.isNull() | (shift_date < valid_to)
        )

    def join_dimensions(codes: DataFrame) -> DataFrame:
        outlet_keys = outlets.select("outlet_code", "outlet_key")
        joined = lookup(codes, outlet_keys, ["outlet_code"], spread_by=_NATURAL_KEYS)
        versions = collect_list(struct("valid_from", "valid_to", "seller_key"))
        seller_versions = materialize(sellers.groupBy("seller_code").agg(versions))
        can_broadcast = fits_broadcast(seller_versions)
        for role in _ROLES:
            join_key = f"{role}_seller"
            role_versions = seller_versions.toDF(join_key, f"{role}_versions")
            joined = lookup(
                joined,
                role_versions,
                [join_key],
                spread_by=_NATURAL_KEYS,
                table_fits=can_broadcast,
            )
        return joined

    shifts = enriched.select(*FACT_COLUMNS)
    facts = lookup_combinations(
        shifts, _NATURAL_KEYS, join_dimensions, spread_by=_ROW_KEY
    )
    keys = {"outlet_key": col("outlet_key")}
    for role in _ROLES:
        keys[f"{role}_key"] = get(
            F.filter(f"{role}_versions", is_valid_on_shift_date), 0
        )["seller_key"]
    foreign_keys = (
        coalesce(key, lit(UNKNOWN_MEMBER_KEY)).alias(name) for name, key in keys.items()
    )
    return facts.select(*FACT_COLUMNS, *foreign_keys)


def check_star_schema(star: StarSchema, expected_rows: int) -> None:
    """Check fact row count, key uniqueness and referential integrity, or raise `StarSchemaError`."""
    facts = star.shift_facts
    if (actual_rows := facts.count()) != expected_rows:
        raise StarSchemaError(f"{expected_rows} shifts became {actual_rows} facts")
    seller_keys = explode(array(*(f"{role}_key" for role in _ROLES))).alias(
        "seller_key"
    )
    for key, references, members in (
        ("outlet_key", facts, star.outlet_dimension),
        ("seller_key", facts.select(seller_keys), star.seller_dimension),
    ):
        counts = count_keys_by_table({"uses": references, "members": members}, [key])
        if violation := counts.filter(col("members") != 1).first():
            raise StarSchemaError(
                f"{key} {violation[key]} has {violation.members} members"
            )


def publish_star_schema(
    shifts: DataFrame,
    assignments: DataFrame,
    sellers: DataFrame,
    output_dir: str,
    prefix: str = "",
) -> StarSchema:
    """Write and validate the tables, and register each in the catalog as `prefix` plus its name.

    Surrogate keys are regenerated on every run, so the three tables are published together. They
    replace the previous release only if validation passes. Catalog entries then update one by one.
    """
    spark = shifts.sparkSession
    with publish_together(spark, output_dir, MODEL_NAME) as write_table:
        outlet_dim = build_dimension(
            outlet_master(shifts, assignments), ["outlet_code"], "outlet_key"
        )
        outlet_dim = write_table(outlet_dim, "outlet_dimension")
        seller_dim = build_dimension(
            seller_history(sellers), ["seller_code", "version_no"], "seller_key"
        )
        seller_dim = write_table(seller_dim, "seller_dimension")
        facts = shift_facts(flag_assigned(shifts, assignments), outlet_dim, seller_dim)
        star = StarSchema(write_table(facts, "shift_facts"), outlet_dim, seller_dim)
        check_star_schema(star, shifts.count())
    folder = get_published_folder(spark, output_dir, MODEL_NAME)
    for name, table in star._asdict().items():
        register(spark, prefix + name, f"{folder}/{name}", table.schema, "parquet")
    return star


def denormalize_facts(star: StarSchema) -> DataFrame:
    """Join each fact to its outlet's attributes and its sellers' contract and status."""
    outlets = star.outlet_dimension.select(
        "outlet_key", "outlet_name", "outlet_type", "agency"
    )
    sellers = star.seller_dimension.select(*_SELLER_DETAILS)
    dimensions = [outlets] + [
        sellers.toDF(*(f"{role}_{name}" for name in _SELLER_DETAILS.values()))
        for role in _ROLES
    ]
    join_keys = [dim.columns[0] for dim in dimensions]

    def join_dimensions(df: DataFrame) -> DataFrame:
        for dim in dimensions:
            df = lookup(df, dim, dim.columns[:1], spread_by=join_keys)
        return df

    facts = lookup_combinations(
        star.shift_facts, join_keys, join_dimensions, spread_by=_ROW_KEY
    )
    return facts.select(
        *FACT_COLUMNS, *(name for dim in dimensions for name in dim.columns)
    )


def run_publish_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, prefix: str = ""
) -> DataFrame:
    """Publish shift facts with outlet and seller dimensions, and return the denormalized facts."""
    tables = (
        load(spark, data_dir) for load in (load_shifts, load_assignments, load_sellers)
    )
    folder = resolve_output_folder(spark, output_dir, "publish_star_schema")
    return denormalize_facts(publish_star_schema(*tables, folder, prefix))
