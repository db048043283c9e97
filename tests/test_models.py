"""Tests for target leakage and edge cases in the forecasting and outlet models."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from shiftlens.models import forecasts, outlet_types
from tests.support.compare import collect_spec_rows, collect_sorted_tuples
from tests.support.rows import day, make_prepared_shifts, write_tables

SHARES = ["unplanned_share", "absent_share", "substituted_share"]


def load_shifts_pdf(data_dir: str) -> pd.DataFrame:
    shifts = pd.DataFrame(collect_spec_rows("enrich_shifts", data_dir), dtype=object)
    dates = pd.to_datetime(shifts.shift_date)
    unplanned = shifts.planned_seller.isna()
    absent = shifts.absence_code.notna()
    substituted = shifts.substitute_seller.notna()
    return shifts.assign(
        held_out=dates > dates.max() - pd.Timedelta(days=14),
        unplanned=unplanned,
        absent=absent,
        substituted=substituted,
        unstaffed=(unplanned | absent) & ~substituted,
    )


@pytest.fixture(scope="module", params=["sample", "odd"])
def case(request) -> tuple[str, pd.DataFrame, bool]:
    """Return a data folder, its shifts, and whether they contain a learnable signal."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    return data_dir, load_shifts_pdf(data_dir), request.param == "sample"


def mean_squared_error(y_true, y_pred) -> float:
    return float(((y_true - y_pred) ** 2).mean())


def roc_auc(y_true: pd.Series, y_score: pd.Series) -> float:
    n_pos, n_neg = y_true.sum(), (1 - y_true).sum()
    return (y_score.rank()[y_true == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.mark.parametrize(
    "query",
    [
        forecasts.run_predict_unplanned,
        forecasts.run_predict_absence,
        forecasts.run_forecast_unstaffed_share,
        outlet_types.run_cluster_outlets,
        outlet_types.run_impute_segment,
    ],
)
def test_empty_roster_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("history_days", [0, 35])
@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (forecasts.run_predict_unplanned, "planned_seller"),
        (forecasts.run_predict_absence, "absence_code"),
        (forecasts.run_forecast_unstaffed_share, "absence_code"),
    ],
)
def test_holdout_labels_do_not_leak_into_forecast(
    spark, tmp_path, query, outcome, history_days
):
    def run_forecast(holdout_value: str | None) -> list[float]:
        rng = random.Random(6)
        rows = [
            {
                "agency": "A1",
                "outlet_code": outlet,
                "shift_date": day(offset),
                "planned_seller": str(outlet),
                outcome: rng.choice(["7", None]) if offset < 0 else holdout_value,
            }
            for outlet in range(3)
            for offset in range(-history_days, 14)
        ]
        return [
            row[-1]
            for row in collect_sorted_tuples(
                query(spark, write_tables(tmp_path, shifts=rows))
            )
        ]

    predictions = run_forecast("7")
    assert predictions and all(0 < prediction < 1 for prediction in predictions)
    assert run_forecast(None) == pytest.approx(predictions)


@pytest.mark.parametrize("own_segment", ["A", "B", "RARE", None])
def test_own_segment_does_not_leak_into_outlet_prediction(spark, own_segment):
    segments = [own_segment, "A", "B"]
    rows = [
        {"outlet_code": code, "segment": segment}
        for code, segment in enumerate(segments)
    ]
    imputed_df = outlet_types.impute_segment(make_prepared_shifts(spark, rows))
    assert collect_sorted_tuples(imputed_df)[0] == (0, own_segment, "A")


def test_sole_labeled_outlet_gets_no_prediction(spark):
    shifts = make_prepared_shifts(
        spark, [{"outlet_code": 1}, {"outlet_code": 2, "segment": None}]
    )
    assert collect_sorted_tuples(outlet_types.impute_segment(shifts)) == [
        (1, "A", None),
        (2, None, "A"),
    ]


def test_identical_outlets_share_a_cluster(spark):
    shifts = make_prepared_shifts(spark, [{"outlet_code": code} for code in range(3)])
    assert set(
        collect_sorted_tuples(outlet_types.cluster_outlets(shifts), "cluster")
    ) == {(0,)}
