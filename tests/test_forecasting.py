"""Tests for Holt-Winters fitting, forecasting and backtesting."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from coachline.models import holt_winters
from coachline.plans.operations import demand_sql, forecast
from coachline.plans.operations.demand import SERIES_KEYS
from coachline.sources.schemas import TRIPS
from tests import brute_force
from tests.support import day, make_dataframe, collect_rows, run_sql

WEEKLY_SEASONALITY = [0, 4, -3, 9, 20, 31, -12]


def trend_with_seasonality(day_number):
    return 100 + 2 * day_number + WEEKLY_SEASONALITY[day_number % 7]


def make_trip_rows(route_id, tickets_by_day, **overrides):
    base_row = {
        "route_id": route_id,
        "route_name": "name",
        "departure_slot": "Dawn",
        "capacity_seats": 32,
    }
    return [
        base_row | {"date": day(n), "tickets_sold": sold} | overrides
        for n, sold in tickets_by_day.items()
    ]


def group_by_route(rows):
    rows_by_route = defaultdict(list)
    for row in rows:
        rows_by_route[row["route_id"]].append(row)
    return rows_by_route


def load_gap_filled_series(data_dir):
    series = defaultdict(list)
    for row in (
        run_sql(demand_sql.DEMAND_SERIES_FILLED, data_dir).sort_by("date").to_pylist()
    ):
        series[tuple(row[key] for key in SERIES_KEYS)].append(row["tickets_sold"])
    return {
        key: values
        for key, values in series.items()
        if len(values) >= 28 and len(set(values)) > 1
    }


@pytest.fixture(scope="module")
def trips(spark):
    rows = [
        *make_trip_rows(
            "seasonal", {n: trend_with_seasonality(n) for n in range(1, 41)}
        ),
        *make_trip_rows("just long enough", {1: 10, 28: 37}),
        *make_trip_rows("a day short", {1: 10, 27: 36}),
        *make_trip_rows("constant", dict.fromkeys(range(1, 41), 33)),
        *make_trip_rows("dying out", {1: 62, 32: 0}),
        *make_trip_rows("gap", {1: 10, 4: 40}, capacity_seats=0),
    ]
    return make_dataframe(spark, TRIPS, rows)


@pytest.fixture(scope="module")
def report(trips):
    return forecast.ForecastDemand(trips)


@pytest.fixture(scope="module")
def forecasts(report):
    return group_by_route(collect_rows(report.table))


def test_forecast_extrapolates_trend_and_weekly_seasonality(forecasts):
    assert [row["forecast_date"] for row in forecasts["seasonal"]] == [
        day(n) for n in range(41, 48)
    ]
    predicted = [row["predicted_tickets_sold"] for row in forecasts["seasonal"]]
    assert predicted == pytest.approx(
        [trend_with_seasonality(n) for n in range(41, 48)], abs=0.01
    )


def test_holt_winters_skips_short_and_constant_series(forecasts):
    fitted_routes = {
        route
        for route, rows in forecasts.items()
        if rows[0]["model_method"] == "holt_winters"
    }
    assert fitted_routes == {"seasonal", "just long enough", "dying out"}


def test_demand_and_departures_are_never_negative(forecasts):
    assert {
        (row["predicted_tickets_sold"], row["recommended_frequency_python"])
        for row in forecasts["dying out"]
    } == {(0.0, 0)}


def test_departures_are_rounded_up_and_null_for_zero_capacity(forecasts):
    assert forecasts["constant"][0]["recommended_frequency_python"] == 2
    assert forecasts["gap"][0]["predicted_tickets_sold"] == 25.0
    assert forecasts["gap"][0]["recommended_frequency_python"] is None


def test_departures_are_null_without_capacity_column(trips):
    forecast_df = forecast.ForecastDemand(
        trips.drop("capacity_seats"), use_models=False
    ).table
    assert forecast_df.select(
        "avg_capacity_seats", "recommended_frequency_python"
    ).distinct().collect() == [(None, None)]


def test_headline_counts_series_by_method(report, trips):
    value, notes = report.headline()
    assert value == pytest.approx(0, abs=1e-6)
    assert notes == "3 series forecast by Holt-Winters, 3 by rolling average."
    assert forecast.ForecastDemand(trips, False).headline() == (
        None,
        "All 6 series forecast by rolling average.",
    )


def test_failed_fit_returns_null_without_affecting_other_series(spark):
    valid_values = [float(trend_with_seasonality(n)) for n in range(30)]
    series_df = spark.createDataFrame(
        [(valid_values,), ([1e308, -1e308] * 15,), ([math.nan] * 30,)],
        "values array<double>",
    )
    models_df = series_df.coalesce(1).select(holt_winters.fit("values").alias("model"))
    assert [row["model"] is None for row in collect_rows(models_df)] == [
        False,
        True,
        True,
    ]


def test_failed_fit_falls_back_to_rolling_average(trips, monkeypatch):
    original_fit = holt_winters.fit
    monkeypatch.setattr(
        holt_winters,
        "fit",
        lambda values: original_fit(F.transform(values, lambda x: x * math.nan)),
    )
    assert collect_rows(forecast.ForecastDemand(trips).table) == collect_rows(
        forecast.ForecastDemand(trips, False).table
    )


def test_fits_multi_year_series(spark):
    noise = np.random.default_rng(3).normal(size=20_000)
    values = (50 + np.resize(WEEKLY_SEASONALITY, len(noise)) + noise).tolist()
    series_df = spark.createDataFrame([(values,)], "values array<double>")
    sse = (
        holt_winters.smooth(series_df, "values", holt_winters.fit("values"))
        .first()
        .state.sse
    )
    assert sse <= np.square(noise).sum()


def test_backtest_excludes_holdout_week_from_training(spark):
    tickets = (
        {n: trend_with_seasonality(n) for n in range(1, 29)}
        | dict.fromkeys(range(29, 35), 1000)
        | {35: 0}
    )
    series_df = forecast.build_demand_series(
        make_dataframe(spark, TRIPS, make_trip_rows("jump", tickets))
    )
    rows = collect_rows(forecast.backtest(series_df).orderBy("date"))
    assert [row["predicted"] for row in rows] == pytest.approx(
        [trend_with_seasonality(n) for n in range(29, 36)], abs=0.01
    )
    assert rows[0]["series_mape"] == pytest.approx(
        np.mean([1 - trend_with_seasonality(n) / 1000 for n in range(29, 35)])
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_fitted_sse_matches_reference_and_is_no_worse_than_grid_search(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    series = load_gap_filled_series(data_dir)
    models = collect_rows(forecast.holt_winters_fit(spark, data_dir))
    assert len(models) == len(series) > 0
    for model in models:
        values = series[tuple(model[key] for key in SERIES_KEYS)]
        errors = brute_force.smoothing_errors(
            values, *(model[name] for name in holt_winters.MODEL_FIELDS)
        )
        grid = product((0.1, 0.3, 0.5, 0.7, 0.9), (0, 0.1), (0, 0.1))
        assert model["day_count"] == len(values)
        assert model["sse"] == pytest.approx(np.square(errors).sum(), abs=1e-9)
        assert (
            model["sse"]
            <= min(brute_force.min_sum_squared_errors(values, *w) for w in grid)
            * 1.000001
            + 1e-6
        )


def test_backtest_rows_match_gap_filled_series(spark, awkward_dir):
    series = load_gap_filled_series(awkward_dir)
    rows_by_series = defaultdict(list)
    for row in collect_rows(
        forecast.holdout_backtest(spark, awkward_dir).orderBy("date")
    ):
        rows_by_series[tuple(row[key] for key in SERIES_KEYS)].append(row)
    assert rows_by_series.keys() == series.keys()
    for key, rows in rows_by_series.items():
        assert [row["actual"] for row in rows] == pytest.approx(series[key][-7:])
        assert rows[0]["rolling_predicted"] == pytest.approx(
            np.mean(series[key][-14:-7])
        )
        for prediction_col, mape_col in (
            ("predicted", "series_mape"),
            ("rolling_predicted", "rolling_mape"),
        ):
            errors = [
                abs(1 - row[prediction_col] / row["actual"])
                for row in rows
                if abs(row["actual"]) > 1e-9
            ]
            assert [row[mape_col] for row in rows] == [
                pytest.approx(np.mean(errors)) if errors else None
            ] * 7
