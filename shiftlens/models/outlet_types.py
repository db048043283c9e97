"""Cluster outlets by staffing pattern and impute missing priority segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    struct,
    to_json,
    when,
)

from shiftlens.functions.staffing import (
    flag,
    has_substitute,
    is_absent,
    is_required,
    is_unplanned,
)
from shiftlens.operators.grouping import group_sizes, keep_first, top_per_group
from shiftlens.operators.joins import lookup
from shiftlens.plans.enrich import load_shifts
from shiftlens.workspace import materialize

# Grouping keys for similar outlets, from the most specific to a global fallback.
_PEER_GROUPS = (
    ("footfall_step", "outlet_type", "area_band"),
    ("footfall_step", "outlet_type"),
    ("footfall_step",),
    ("footfall_band", "outlet_type"),
    ("footfall_band",),
    (),
)

# Pseudocount added to the vote total, so a tiny unanimous group does not outscore a large one.
_SMOOTHING_COUNT = 4


def cluster_outlets(
    shifts: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster outlets by k-means on their unplanned, absent and substituted shares."""
    share_conditions = {
        "unplanned_share": is_unplanned(),
        "absent_share": is_absent(),
        "substituted_share": has_substitute(),
    }
    outlets = materialize(
        shifts.filter(is_required() & col("outlet_code").isNotNull())
        .groupBy("outlet_code")
        .agg(
            *(
                avg(flag(condition)).alias(name)
                for name, condition in share_conditions.items()
            )
        )
    )
    if outlets.isEmpty():
        return outlets.withColumn("cluster", lit(0))
    features_df = outlets.withColumn(
        "features", array_to_vector(array(*share_conditions))
    )
    model = KMeans(k=num_clusters, seed=seed, tol=1e-3, predictionCol="cluster").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def impute_segment(shifts: DataFrame) -> DataFrame:
    """Return each outlet's most frequent segment and the segment predicted from similar outlets.

    Each outlet belongs to several peer groups, based on footfall, type and area. The prediction is
    the plurality vote of the group with the highest agreement. The outlet's own vote is excluded
    (leave-one-out), so comparing the two columns measures out-of-sample accuracy.
    """
    outlets = materialize(_outlet_features(shifts))
    group_keys = (
        to_json(struct(lit(level).alias("level"), *features))
        for level, features in enumerate(_PEER_GROUPS)
    )
    memberships = outlets.select(
        "outlet_code", "known_segment", explode(array(*group_keys)).alias("peers")
    )
    votes = group_sizes(memberships, ["peers", "known_segment"], "votes")
    votes = votes.withColumnRenamed("known_segment", "predicted_segment")
    vote_totals = votes.groupBy("peers").agg(F.sum("votes").alias("voters"))
    # The top two segments are enough: excluding one vote can only promote the runner-up.
    top_segments = top_per_group(
        votes, ["peers"], [desc("votes"), "predicted_segment"], 2
    )
    peer_votes = materialize(top_segments.join(vote_totals, "peers"))

    other_votes = col("votes") - flag(col("known_segment") == col("predicted_segment"))
    other_voters = col("voters") - flag(isnotnull("known_segment"))
    candidates = lookup(
        memberships, peer_votes, ["peers"], spread_by=["outlet_code"]
    ).withColumn("agreement", other_votes / (other_voters + _SMOOTHING_COUNT))
    best = keep_first(
        candidates, ["outlet_code"], [desc("agreement"), "predicted_segment"]
    )
    prediction = when(col("agreement") > 0, col("predicted_segment"))
    return best.select(
        "outlet_code", "known_segment", prediction.alias("predicted_segment")
    )


def run_cluster_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outlets into four staffing types by their gaps, absences and substitutions."""
    return cluster_outlets(load_shifts(spark, data_dir))


def run_impute_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing priority segments; outlets without one are left out of the coverage report."""
    return impute_segment(load_shifts(spark, data_dir))


def _outlet_features(shifts: DataFrame) -> DataFrame:
    """Build one row per outlet with its modal segment and type, and log-scale size buckets."""
    outlet_shifts = shifts.filter(col("outlet_code").isNotNull())

    def get_mode_per_outlet(column: str) -> DataFrame:
        counts = group_sizes(outlet_shifts, ["outlet_code", column], "rows")
        return keep_first(counts, ["outlet_code"], [desc("rows"), column]).drop("rows")

    avg_log_footfall = avg(log2("footfall"))
    size_buckets = outlet_shifts.groupBy("outlet_code").agg(
        floor(avg_log_footfall * 4).alias("footfall_step"),
        floor(avg_log_footfall).alias("footfall_band"),
        floor(avg(log2("area_m2"))).alias("area_band"),
    )
    return (
        size_buckets.join(get_mode_per_outlet("outlet_type"), "outlet_code", "left")
        .join(get_mode_per_outlet("segment"), "outlet_code", "left")
        .withColumnRenamed("segment", "known_segment")
    )
