"""Two-week forecasts of staffing gaps and absences.

Each model holds out the roster's last two weeks and trains on the earlier days. Holdout
predictions are returned alongside the actual outcomes so that accuracy can be evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    floor,
    isnotnull,
    lit,
    log2,
    max_by,
)

from shiftlens.functions.staffing import flag, is_required, is_unplanned, is_unstaffed
from shiftlens.models.effects import apply_effects, fit_effects, overall_rate
from shiftlens.plans.enrich import flag_assigned, load_assignments, load_shifts
from shiftlens.workspace import materialize

HORIZON_DAYS = 14

# Pseudocounts that shrink an estimate towards that of the wider group.
_SHIFT_PRIOR = 8
_SELLER_PRIOR_DAYS = 10
_AGENCY_PRIOR_DAYS = 1

_HALF_LIFE_DAYS = 42


def with_days_ahead(shifts: DataFrame) -> DataFrame:
    """Add `days_ahead`: 1 to 14 in the roster's last two weeks, and 0 or less before them."""
    max_date = shifts.agg(F.max("shift_date")).first()[0]
    days_to_end = datediff(lit(max_date).cast("date"), "shift_date")
    return shifts.withColumn("days_ahead", HORIZON_DAYS - days_to_end)


def predict_unplanned(shifts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Predict the `probability` that each required shift in the holdout period is unplanned."""
    features = ["segment", "shift", "weekday_letter", "outlet_type", "outlet_code"]
    groupings = (
        ("segment", "is_assigned"),
        ("shift", "weekday_letter", "outlet_type"),
        ("outlet_code",),
    )
    required_shifts = with_days_ahead(shifts).filter(is_required())
    counts = materialize(
        required_shifts.filter(~_is_held_out())
        .groupBy(*features)
        .agg(count("*").alias("trials"), count_if(is_unplanned()).alias("hits"))
    )
    baseline = lit(overall_rate(counts))
    train = materialize(flag_assigned(counts, assignments, row_key=features))
    effects = fit_effects(
        train.withColumn("estimate", baseline), groupings, features, _SHIFT_PRIOR
    )
    holdout = required_shifts.filter(_is_held_out()).select(
        "row_id",
        *features,
        flag(is_unplanned()).alias("is_unplanned"),
        baseline.alias("estimate"),
    )
    scored = apply_effects(
        materialize(flag_assigned(holdout, assignments)), effects, ["row_id"]
    )
    return scored.select("row_id", "is_unplanned", col("estimate").alias("probability"))


def predict_absence(shifts: DataFrame) -> DataFrame:
    """Predict each seller's `probability` of absence per scheduled day in the holdout period.

    The baseline is the seller's own absence rate. The persistence of each absence type is learned
    from a backtest two weeks earlier, where the outcomes are known.
    """
    key = ["planned_seller", "shift_date"]
    seller_days = materialize(
        with_days_ahead(shifts)
        .dropna(subset=key)
        .groupBy(*key, "days_ahead")
        .agg(F.min("absence_code").alias("absence_code"))
        .withColumns({"trials": lit(1), "hits": flag(isnotnull("absence_code"))})
    )
    history = seller_days.filter(~_is_held_out())
    global_rate = overall_rate(history)
    backtest = history.withColumn("days_ahead", col("days_ahead") + HORIZON_DAYS)
    train = _with_seller_features(backtest, global_rate)
    effects = fit_effects(train, [("last_absence", "time_since")], key, _SHIFT_PRIOR)
    return apply_effects(
        _with_seller_features(seller_days, global_rate), effects, key
    ).select(*key, col("hits").alias("is_absent"), col("estimate").alias("probability"))


def forecast_unstaffed_share(shifts: DataFrame) -> DataFrame:
    """Return each agency's actual and forecast daily share of unstaffed required shifts in the
    holdout period. Uses weekday, agency and their interaction, weighting recent days more heavily.
    """
    key = ["agency", "shift_date"]
    agency_days = materialize(
        with_days_ahead(shifts)
        .filter(is_required() & col("agency").isNotNull())
        .groupBy(*key, "weekday_letter", "days_ahead")
        .agg(avg(flag(is_unstaffed())).alias("actual_share"))
    )
    weight = F.pow(2.0, col("days_ahead") / _HALF_LIFE_DAYS)
    train = agency_days.filter(~_is_held_out()).withColumns(
        {"trials": weight, "hits": weight * col("actual_share")}
    )
    baseline = lit(overall_rate(train))
    groupings = (("weekday_letter",), ("agency",), ("agency", "weekday_letter"))
    effects = fit_effects(
        train.withColumn("estimate", baseline), groupings, key, _AGENCY_PRIOR_DAYS
    )
    holdout = agency_days.filter(_is_held_out()).withColumn("estimate", baseline)
    return apply_effects(holdout, effects, key).select(
        *key, "actual_share", col("estimate").alias("forecast_share")
    )


def run_predict_unplanned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how likely a required shift is to be left unplanned."""
    return predict_unplanned(
        load_shifts(spark, data_dir), load_assignments(spark, data_dir)
    )


def run_predict_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each seller's absence risk on upcoming days, so that cover can be arranged early."""
    return predict_absence(load_shifts(spark, data_dir))


def run_forecast_unstaffed_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each agency's daily share of unstaffed shifts two weeks ahead."""
    return forecast_unstaffed_share(load_shifts(spark, data_dir))


def _is_held_out() -> Column:
    return col("days_ahead") > 0


def _with_seller_features(seller_days: DataFrame, global_rate: float) -> DataFrame:
    """Return the holdout rows with features derived from each seller's history.

    Adds the smoothed absence rate as `estimate`, the absence code on the last observed day, and
    the days since then in log2 buckets. Each seller has at most 14 holdout rows.
    """
    rate = (F.sum("hits") + _SELLER_PRIOR_DAYS * global_rate) / (
        count("*") + _SELLER_PRIOR_DAYS
    )
    seller_features = (
        seller_days.filter(~_is_held_out())
        .groupBy("planned_seller")
        .agg(
            rate.alias("estimate"),
            max_by("absence_code", "shift_date").alias("last_absence"),
            F.max("shift_date").alias("last_date"),
        )
    )
    return (
        seller_days.filter(_is_held_out())
        .join(seller_features, "planned_seller", "left")
        .fillna(global_rate, "estimate")
        .withColumn("time_since", floor(log2(datediff("shift_date", "last_date"))))
    )
