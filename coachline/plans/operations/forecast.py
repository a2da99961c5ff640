"""Seven-day ticket demand forecasts, required departures and forecast accuracy."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.execution import materialize
from coachline.functions.labels import first_match
from coachline.functions.numeric import (
    clip,
    round_for_comparison,
    mape,
    round_half_even,
    safe_ceil,
    tail_mean,
)
from coachline.models import holt_winters
from coachline.operators import timeseries
from coachline.operators.grouping import aggregate_by_keys
from coachline.plans.operations.demand import (
    ROLLING_WINDOW_DAYS,
    SERIES_KEYS,
    daily_demand,
    interpolate_daily_demand,
)
from coachline.plans.report import HeadlineMetric, Report
from coachline.sources.schemas import TRIPS
from coachline.sources.tables import read_table

HORIZON_DAYS = 7
HOLDOUT_DAYS = 7
MIN_MODEL_DAYS = 28
HOLT_WINTERS = "holt_winters"
ROLLING_AVERAGE = "rolling_average"

_SLOT_KEYS = ["route_id", "departure_slot"]


def build_demand_series(trips: DataFrame) -> DataFrame:
    """Return one row per demand series, with its ``last_date`` and interpolated daily ticket sales as ``values``."""
    return timeseries.collect_series_arrays(
        interpolate_daily_demand(trips), SERIES_KEYS, "tickets_sold"
    )


def is_model_eligible() -> Column:
    """Check that a `build_demand_series` row is non-constant and long enough for Holt-Winters.

    Interpolated days count towards the minimum length.
    """
    return (F.size("values") >= MIN_MODEL_DAYS) & (
        F.array_min("values") < F.array_max("values")
    )


def with_capacity(
    series: DataFrame, trips: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``capacity``, the mean seat count per route id and slot, ignoring route name; null if never recorded."""
    join_keys = [*within, *_SLOT_KEYS]
    return series.join(
        aggregate_by_keys(trips, join_keys, capacity=F.avg("capacity_seats")),
        join_keys,
        "left",
    )


def departures_needed(demand: Column) -> Column:
    """Return the number of departures needed to meet daily demand; null unless ``capacity`` is positive."""
    capacity = F.col("capacity")
    return F.when(capacity > 0, safe_ceil(round_for_comparison(demand / capacity)))


def backtest(series: DataFrame) -> DataFrame:
    """Backtest Holt-Winters and the rolling average, holding out the last week of each eligible series."""
    train_df = series.filter(is_model_eligible()).withColumn(
        "past", F.slice("values", 1, F.size("values") - HOLDOUT_DAYS)
    )
    predictions = holt_winters.smooth(
        train_df, "past", holt_winters.fit("past")
    ).select(
        *SERIES_KEYS,
        F.sequence(F.date_sub("last_date", HOLDOUT_DAYS - 1), "last_date").alias(
            "date"
        ),
        F.slice("values", -HOLDOUT_DAYS, HOLDOUT_DAYS).alias("actual"),
        F.array(
            *(holt_winters.forecast(F.lit(day)) for day in range(1, HOLDOUT_DAYS + 1))
        ).alias("predicted"),
        tail_mean("past", ROLLING_WINDOW_DAYS).alias("rolling_predicted"),
    )
    error_metrics = {
        "series_mape": mape("actual", "predicted"),
        "rolling_mape": mape(
            "actual", F.array_repeat("rolling_predicted", HOLDOUT_DAYS)
        ),
    }
    exploded_days = F.inline(F.arrays_zip("date", "actual", "predicted"))
    return predictions.withColumns(error_metrics).select(
        *SERIES_KEYS, exploded_days, "rolling_predicted", *error_metrics
    )


def compute_departure_gaps(trips: DataFrame) -> DataFrame:
    """Compare the departures required by each series' rolling forecast with its latest scheduled frequency."""
    daily = daily_demand(trips, scheduled=F.avg("current_frequency"))
    last_scheduled = F.max_by(
        "scheduled", F.when(F.isnotnull("scheduled"), F.col("date"))
    )
    daily = daily.withColumn(
        "current_frequency", last_scheduled.over(Window.partitionBy(*SERIES_KEYS))
    )
    forecast = timeseries.forecast_rolling_mean(
        daily, [*SERIES_KEYS, "current_frequency"], "tickets_sold", ROLLING_WINDOW_DAYS
    )
    needed_frequency = departures_needed(F.col("forecast"))
    gap = needed_frequency - F.col("current_frequency")
    return with_capacity(forecast, trips).select(
        *SERIES_KEYS,
        "last_date",
        needed_frequency.alias("needed_frequency"),
        "current_frequency",
        gap.alias("frequency_gap"),
        first_match({"add": gap > 0, "cut": gap < 0, "keep": gap == 0}).alias("advice"),
    )


class ForecastDemand(Report):
    """Forecast of ticket sales and required departures for the seven days after each series' last date."""

    code = "I1.1"
    title = "forecast_demand"
    source = TRIPS
    method = "Forecasting"
    metric_name = "MAPE"
    key = ("forecast_date", *SERIES_KEYS)
    optional_inputs = ("current_frequency",)

    @cached_property
    def series(self) -> DataFrame:
        """One row per series with its rolling ``forecast``, its ``model_method`` and any fitted ``state``."""
        if not self.use_models:
            daily = daily_demand(self.records, self.within)
            baseline = timeseries.forecast_rolling_mean(
                daily, [*self.within, *SERIES_KEYS], "tickets_sold", ROLLING_WINDOW_DAYS
            )
            return baseline.withColumn("model_method", F.lit(ROLLING_AVERAGE))
        model = holt_winters.fit(F.when(is_model_eligible(), F.col("values")))
        fitted = holt_winters.smooth(build_demand_series(self.records), "values", model)
        method = F.when(
            holt_winters.forecast(F.lit(1)).isNotNull(), HOLT_WINTERS
        ).otherwise(ROLLING_AVERAGE)
        return materialize(
            fitted.withColumns(
                {
                    "forecast": tail_mean("values", ROLLING_WINDOW_DAYS),
                    "model_method": method,
                }
            )
        )

    def data_allows_model(self) -> bool:
        return not self.series.filter(is_model_eligible()).isEmpty()

    def build(self) -> DataFrame:
        demand = F.col("forecast")
        if self.use_models:
            demand = F.when(
                F.col("model_method") == HOLT_WINTERS, holt_winters.forecast("horizon")
            ).otherwise(demand)
        forecast_days = timeseries.explode_forecast_dates(
            with_capacity(self.series, self.records, self.within), HORIZON_DAYS
        )
        return forecast_days.select(
            *self.within,
            *self.key,
            round_half_even(clip(demand, lower=0.0), 2).alias("predicted_tickets_sold"),
            round_half_even("capacity", 2).alias("avg_capacity_seats"),
            departures_needed(demand).alias("recommended_frequency_python"),
            "model_method",
        ).orderBy(*self.within, "forecast_date", *_SLOT_KEYS, "route_name")

    def headline(self) -> HeadlineMetric:
        if not self.use_models:
            return HeadlineMetric(
                None,
                f"All {self.table_rows // HORIZON_DAYS} series forecast by rolling average.",
            )
        counts = dict(self.series.groupBy("model_method").count().collect())
        notes = (
            f"{counts.get(HOLT_WINTERS, 0)} series forecast by Holt-Winters, "
            f"{counts.get(ROLLING_AVERAGE, 0)} by rolling average."
        )
        # Every series has the same number of rows, so this is the unweighted mean over series.
        return HeadlineMetric(
            backtest(self.series).agg(F.avg("series_mape")).first()[0], notes
        )


@job
def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's ticket sales and departures per route and slot, using Holt-Winters where eligible."""
    return ForecastDemand(read_table(spark, data_dir, TRIPS)).table


@job
def forecast_demand_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's ticket sales and departures per route and slot, using the last week's daily average."""
    return ForecastDemand(read_table(spark, data_dir, TRIPS), use_models=False).table


@job
def forecast_method_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast method that each series qualifies for, with its observed data coverage."""
    coverage = timeseries.compute_series_coverage(
        daily_demand(read_table(spark, data_dir, TRIPS)), SERIES_KEYS, "tickets_sold"
    )
    is_eligible = (F.col("day_count") >= MIN_MODEL_DAYS) & ~F.col("is_constant")
    return coverage.withColumn(
        "model_method", first_match({HOLT_WINTERS: is_eligible}, ROLLING_AVERAGE)
    )


@job
def holt_winters_fixed(
    spark: SparkSession,
    data_dir: str,
    alpha: float = 0.3,
    beta: float = 0.05,
    gamma: float = 0.2,
) -> DataFrame:
    """Forecast one week for each series with enough history, using fixed Holt-Winters smoothing parameters."""
    series = build_demand_series(read_table(spark, data_dir, TRIPS)).filter(
        F.size("values") >= MIN_MODEL_DAYS
    )
    smoothed = holt_winters.smooth(
        series, "values", holt_winters.build_fixed_model("values", alpha, beta, gamma)
    )
    forecast_days = timeseries.explode_forecast_dates(smoothed, HORIZON_DAYS)
    return forecast_days.select(
        *SERIES_KEYS,
        "horizon",
        "forecast_date",
        holt_winters.forecast("horizon").alias("forecast"),
    )


@job
def holt_winters_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Holt-Winters to each eligible series and return its smoothing parameters, initial state and SSE."""
    series = build_demand_series(read_table(spark, data_dir, TRIPS)).filter(
        is_model_eligible()
    )
    fitted = holt_winters.smooth(series, "values", holt_winters.fit("values"))
    return fitted.select(
        *SERIES_KEYS,
        F.size("values").cast("bigint").alias("day_count"),
        "model.*",
        "state.sse",
    )


@job
def holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest Holt-Winters and the rolling average on the last week of each eligible series."""
    return backtest(build_demand_series(read_table(spark, data_dir, TRIPS)))


@job
def rolling_origin_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling average's MAPE per series and horizon, using every past day as a forecast origin."""
    interpolated = interpolate_daily_demand(read_table(spark, data_dir, TRIPS))
    return timeseries.compute_rolling_origin_errors(
        interpolated, SERIES_KEYS, "tickets_sold", ROLLING_WINDOW_DAYS, HORIZON_DAYS
    )


@job
def departure_gap_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend where to add, cut or keep departures, given recent demand and the current timetable."""
    return compute_departure_gaps(read_table(spark, data_dir, TRIPS))
