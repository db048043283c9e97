"""A multiplicative odds model for rates, with one factor for each group a row belongs to.

Each grouping is fitted with a single aggregation, so even groupings with billions of levels, such
as outlets, cost no more than a count. Factors are stored in DataFrames and applied with joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shiftlens.operators.joins import fits_broadcast, lookup
from shiftlens.workspace import materialize


@dataclass(frozen=True)
class Effect:
    """Odds factors for each combination of `keys` seen in training."""

    keys: Sequence[str]
    factors: DataFrame
    is_small: bool

    def apply(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Scale the odds of `estimate`. Null is its own level, and unseen groups are unchanged."""
        estimate = col("estimate")
        scaled = estimate * coalesce("_factor", lit(1.0))
        joined = lookup(
            df,
            self.factors,
            self.keys,
            spread_by=row_key,
            nulls_match=True,
            table_fits=self.is_small,
        )
        return joined.withColumn("estimate", scaled / (scaled + 1 - estimate)).drop(
            "_factor"
        )


def overall_rate(train_df: DataFrame) -> float:
    """Return total `hits` over total `trials`, with pseudocounts of 0.5 to avoid 0 and 1."""
    hits, trials = train_df.agg(F.sum("hits"), F.sum("trials")).first()
    return ((hits or 0) + 0.5) / ((trials or 0) + 1)


def fit_effects(
    train_df: DataFrame,
    groupings: Sequence[Sequence[str]],
    row_key: Sequence[str],
    prior: float,
) -> list[Effect]:
    """Fit one effect per grouping, each on the residuals of the previous effects.

    `train_df` must have `trials`, `hits` and a baseline `estimate`, and be unique on `row_key`.
    A group's factor is the ratio of its observed to expected odds. Both are smoothed by adding
    `prior` pseudocounts to hits and misses, which shrinks the factors of small groups towards 1.
    """
    hits, trials = F.sum("hits"), F.sum("trials")
    expected_hits = F.sum(col("estimate") * col("trials"))
    observed_odds = (hits + prior) / (trials - hits + prior)
    expected_odds = (expected_hits + prior) / (trials - expected_hits + prior)
    effects: list[Effect] = []
    for keys in groupings:
        train_df = apply_effects(train_df, effects[-1:], row_key)
        factors = materialize(
            train_df.groupBy(*keys).agg(
                (observed_odds / expected_odds).alias("_factor")
            )
        )
        effects.append(Effect(keys, factors, fits_broadcast(factors)))
    return effects


def apply_effects(
    df: DataFrame, effects: Sequence[Effect], row_key: Sequence[str]
) -> DataFrame:
    """Apply `effects` in order, replacing the baseline `estimate` with the model's prediction."""
    for effect in effects:
        df = effect.apply(df, row_key)
    return df
