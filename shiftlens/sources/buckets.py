"""Large tables bucketed by join key, so they are shuffled once on write instead of on each join."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, concat_ws

from shiftlens.operators.joins import (
    fits_broadcast,
    hot_keys,
    join_on,
    explode_salts,
    with_salt,
)
from shiftlens.sources import storage
from shiftlens.sources.releases import Release, Releases
from shiftlens.sources.tables import quote_sql_literal
from shiftlens.workspace import materialize_as_table

BUCKET_ROWS = 2**23

# Spark's default maximum number of buckets per table.
_MAX_BUCKETS = 100_000

# Maximum lookup rows per bucket for a shuffle hash join, which avoids a sort.
_HASHED_ROWS = 2**19


class BucketedTable:
    """Table `name` in `folder`, bucketed by the integer or string column `key`.

    Hot keys are salted to spread their rows across buckets. The list of hot keys is stored with the
    table, and joins replicate the other side's rows for each salt value. Each write replaces the
    table atomically. The table can be read from any session.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str, key: str):
        self._spark, self._key = spark, key
        self._releases = Releases(spark, folder, name, "bucketed")

    def store(
        self, rows: DataFrame, spread_by: Sequence[str], buckets: int | None = None
    ) -> None:
        """Write `rows`, one file per bucket. The `spread_by` salt inputs must vary within a key."""
        if buckets is None:
            shuffle_partitions = int(
                self._spark.conf.get("spark.sql.shuffle.partitions")
            )
            buckets = min(
                max(shuffle_partitions, rows.count() // BUCKET_ROWS), _MAX_BUCKETS
            )
        with self._releases.publish() as release:
            hot_keys(rows, [self._key], buckets).write.parquet(
                f"{release.path}/hot_keys"
            )
            salted_df = with_salt(rows, self._hot_keys(release), [self._key], spread_by)
            output_df = self._with_piece(salted_df)
            table_name = f"shiftlens_buckets_{uuid.uuid4().hex}"
            writer = output_df.repartition(buckets, "_piece").write.bucketBy(
                buckets, "_piece"
            )
            writer.sortBy(self._key).saveAsTable(
                table_name, "parquet", path=self._location(release)
            )
            release.notes.update(
                table=table_name, buckets=buckets, columns=output_df.schema.toDDL()
            )

    def read(self) -> DataFrame:
        """Read the current release of the table."""
        return self._rows(self._releases.get()).drop("_piece")

    def lookup(
        self, table: DataFrame, how: str, *, nulls_match: bool = False
    ) -> DataFrame:
        """Join to a lookup `table` with few rows per key, without shuffling the bucketed side.

        `how` is `inner`, `left`, `semi` or `anti`. The lookup table is broadcast if it is small
        enough, and is otherwise shuffled to match the bucketing.
        """
        table = materialize_as_table(table)
        release = self._releases.get()
        bucketed_df = self._rows(release)
        join_keys = [self._key]
        if fits_broadcast(table):
            joined_df = join_on(
                bucketed_df, broadcast(table), join_keys, how, nulls_match=nulls_match
            )
            return joined_df.drop("_piece")
        use_hash_join = table.count() <= _HASHED_ROWS * release.notes["buckets"]
        lookup_df = table if nulls_match else table.dropna(subset=join_keys)
        replicated_df = self._with_piece(
            explode_salts(lookup_df, self._hot_keys(release), join_keys)
        )
        right_df = replicated_df.drop(self._key).hint(
            "shuffle_hash" if use_hash_join else "merge"
        )
        return join_on(bucketed_df, right_df, ["_piece"], how).drop("_piece")

    def _with_piece(self, salted_df: DataFrame) -> DataFrame:
        """Add a null-safe salted key, since a bucketed join must use exactly the bucket column."""
        return salted_df.withColumn("_piece", concat_ws(":", "_salt", self._key)).drop(
            "_salt"
        )

    def _hot_keys(self, release: Release) -> DataFrame:
        return self._spark.read.parquet(f"{release.path}/hot_keys")

    def _location(self, release: Release) -> str:
        return storage.qualify_path(self._spark, f"{release.path}/rows")

    def _rows(self, release: Release) -> DataFrame:
        """Read the table, registering it if needed: Spark gets bucket specs only from a catalog."""
        table_name, buckets, schema_ddl = (
            release.notes[name] for name in ("table", "buckets", "columns")
        )
        if not self._spark.catalog.tableExists(table_name):
            location = quote_sql_literal(self._location(release))
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet "
                f"CLUSTERED BY (_piece) INTO {buckets} BUCKETS LOCATION {location}"
            )
        return self._spark.table(table_name)
