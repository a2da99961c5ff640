"""Tests for backtesting the delay tree with monthly retraining."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from coachline.plans.operations.delay_backtest import run_monthly_backtest
from coachline.plans.operations.delay_model import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
)
from coachline.sources.schemas import TRIPS
from coachline.sources.tables import read_table
from tests import brute_force
from tests.support import day, make_dataframe, plans_run


def test_backtest_trains_only_on_earlier_months(spark):
    def make_monthly_trips(first_day, late_km):
        distances = [50] * 40 + [500] * 40
        return [
            {
                "date": day(first_day),
                "distance_km": km,
                "delay_minutes": 30 * (km == late_km),
            }
            for km in distances
        ]

    trips = [
        *make_monthly_trips(1, late_km=500),
        *make_monthly_trips(61, late_km=50)[10:],
    ]
    assert run_monthly_backtest(make_dataframe(spark, TRIPS, trips)).collect() == [
        (day(61), 80, 70, 30, 40, 0, 1.0, 0.0, 40 / 70)
    ]


def test_monthly_trees_are_as_accurate_as_brute_force(spark, larger_dir):
    trips_df = read_table(spark, larger_dir, TRIPS).where("date < '2024-01-01'")
    trips_pdf = trips_df.toArrow().to_pandas()
    results = run_monthly_backtest(trips_df).collect()
    assert [row.month for row in results] == [
        date(2023, month, 1) for month in (10, 11, 12)
    ]
    for row in results:
        train = trips_pdf[trips_pdf.date < row.month]
        numeric_features = np.nan_to_num(
            train[list(NUMERIC_FEATURES)].to_numpy(float), posinf=0, neginf=0
        )
        features = np.column_stack(
            [
                numeric_features,
                pd.get_dummies(train[list(CATEGORICAL_FEATURES)], dummy_na=True),
            ]
        )
        reference_correct = brute_force.count_greedy_tree_correct(
            features, (train.delay_minutes >= 30).to_numpy(int)
        )
        assert (row.train_count, row.train_accuracy) == (
            len(train),
            pytest.approx(reference_correct / len(train), abs=0.01),
        )


def test_training_scan_count_is_independent_of_month_count(spark):
    def count_training_scans(month_count):
        trips = [
            {"date": date(2024, month, 1), "distance_km": km, "delay_minutes": km // 10}
            for month in range(1, month_count + 1)
            for km in [50, 500] * 40
        ]
        with plans_run(spark) as plans:
            results = run_monthly_backtest(
                make_dataframe(spark, TRIPS, trips)
            ).collect()
        assert [(row.train_count, row.accuracy) for row in results] == [
            (80 * n, 1.0) for n in range(1, month_count)
        ]
        return sum("ExistingRDD" in plan and "_class" in plan for plan in plans)

    assert 0 < count_training_scans(3) == count_training_scans(6)


@pytest.mark.parametrize("trips", [[], [{}, {"date": None}]])
def test_backtest_is_empty_with_fewer_than_two_months(spark, trips):
    assert run_monthly_backtest(make_dataframe(spark, TRIPS, trips)).collect() == []
