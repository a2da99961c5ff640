"""Operators for daily time series, stored as one row per series and ``date``.

Inputs are already aggregated by day, so window size is bounded by the number of days regardless of the
number of source records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachline.functions.columns import named
from coachline.functions.labels import first_match
from coachline.functions.numeric import percentage_error, tail_mean
from coachline.operators.grouping import aggregate_by_keys, tail_per_group

OBSERVED = "observed"
INTERPOLATED = "interpolated"
EDGE = "edge"
NO_VALUE = "none"


def fill_daily_gaps(
    daily: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Fill in ``value_column`` for every day from each series' first date to its last.

    ``source`` records the fill method: "observed"; "interpolated" (linear, between the nearest observations);
    "edge" (forward or backward fill when only one side has an observation); or "none".
    """
    date_window = Window.partitionBy(*keys).orderBy("date")
    observation = F.when(
        F.isnotnull(value_column),
        F.struct("date", F.col(value_column).cast("double").alias("value")),
    )
    gaps = daily.withColumn("_reading", observation).select(
        *keys,
        "date",
        F.coalesce(F.date_sub(F.lead("date").over(date_window), 1), "date").alias(
            "until"
        ),
        F.last("_reading", ignorenulls=True)
        .over(date_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("before"),
        F.expr("lead(_reading) IGNORE NULLS").over(date_window).alias("after"),
    )
    date_spine = gaps.select(
        *keys, F.explode(F.sequence("date", "until")).alias("date"), "before", "after"
    )
    previous_value = F.col("before.value")
    next_value = F.col("after.value")
    interpolated = previous_value + (next_value - previous_value) * F.datediff(
        "date", "before.date"
    ) / F.datediff("after.date", "before.date")
    edge_value = F.coalesce(previous_value, next_value)
    source = first_match(
        {
            OBSERVED: F.expr("date = before.date"),
            INTERPOLATED: interpolated.isNotNull(),
            EDGE: edge_value.isNotNull(),
        },
        NO_VALUE,
    )
    return date_spine.select(
        *keys,
        "date",
        F.coalesce(interpolated, edge_value).alias(value_column),
        source.alias("source"),
    )


def trailing_mean(keys: Sequence[str], value_column: str, window_days: int) -> Column:
    """Return the moving average of a gap-free series over up to ``window_days`` days, ending on the current day."""
    return F.avg(value_column).over(
        Window.partitionBy(*keys).orderBy("date").rowsBetween(1 - window_days, 0)
    )


def compute_rolling_origin_errors(
    filled: DataFrame,
    keys: Sequence[str],
    value_column: str,
    window_days: int,
    horizon: int,
) -> DataFrame:
    """Backtest the rolling forecast from each day of a gap-free series, giving ``pair_count`` and ``mape`` per horizon."""
    date_window = Window.partitionBy(*keys).orderBy("date")
    actuals = F.array(
        *(
            F.lead(value_column, step).over(date_window)
            for step in range(1, horizon + 1)
        )
    )
    origins = filled.select(
        *keys,
        trailing_mean(keys, value_column, window_days).alias("forecast"),
        actuals.alias("later"),
    )
    errors = [
        percentage_error(F.col("later")[step], "forecast") for step in range(horizon)
    ]
    horizon_metrics = [
        F.struct(
            F.lit(step).alias("horizon"),
            F.count(error).alias("pair_count"),
            F.avg(error).alias("mape"),
        )
        for step, error in enumerate(errors, start=1)
    ]
    summary = aggregate_by_keys(origins, keys, horizons=F.array(*horizon_metrics))
    return summary.select(*keys, F.inline("horizons")).filter("pair_count > 0")


def compute_series_coverage(
    daily: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each series' date range, observed day count, longest gap and whether its value is constant."""
    previous_date = F.lag("date").over(Window.partitionBy(*keys).orderBy("date"))
    return aggregate_by_keys(
        daily.withColumn(
            "_gap", F.coalesce(F.datediff("date", previous_date) - 1, F.lit(0))
        ),
        keys,
        first_date=F.min("date"),
        last_date=F.max("date"),
        day_count=F.count("date") + F.sum("_gap"),
        observed_days=F.count("date"),
        longest_gap_days=F.max("_gap").cast("bigint"),
        is_constant=F.min(value_column) == F.max(value_column),
    )


def aggregate_state_intervals(
    daily: DataFrame, keys: Sequence[str], state_column: str, /, **measures: Column
) -> DataFrame:
    """Aggregate ``measures`` over each run of consecutive rows in the same state. States carry across date gaps.

    ``opened_on`` is the run's start date. ``closed_on`` is the next run's start date, or null for the last run.
    """
    date_window = Window.partitionBy(*keys).orderBy("date")
    state_changed = ~F.col(state_column).eqNullSafe(
        F.lag(state_column).over(date_window)
    )
    with_changes = daily.withColumns(
        {"_changed": state_changed, "_next": F.lead("date").over(date_window)}
    )
    runs = with_changes.withColumn("_run", F.count_if("_changed").over(date_window))
    bounds = {"opened_on": F.min("date"), "closed_on": F.max_by("_next", "date")}
    return (
        runs.groupBy(*keys, "_run", state_column)
        .agg(*named(bounds | measures))
        .drop("_run")
    )


def collect_series_arrays(
    filled: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return one row per gap-free series with its ``last_date`` and an array of daily ``values``, oldest first."""
    ordered_values = F.sort_array(F.collect_list(F.struct("date", value_column)))[
        value_column
    ]
    return filled.groupBy(*keys).agg(
        F.max("date").alias("last_date"), ordered_values.alias("values")
    )


def forecast_rolling_mean(
    daily: DataFrame, keys: Sequence[str], value_column: str, window_days: int
) -> DataFrame:
    """Return each series' ``last_date`` and a flat ``forecast``: the mean of its last ``window_days`` filled values."""
    # The last N observations span at least N days, so older rows do not need gap filling.
    recent = collect_series_arrays(
        fill_daily_gaps(
            tail_per_group(daily, keys, ["date"], window_days), keys, value_column
        ),
        keys,
        value_column,
    )
    return recent.select(
        *keys, "last_date", tail_mean("values", window_days).alias("forecast")
    )


def explode_forecast_dates(series: DataFrame, horizon: int) -> DataFrame:
    """Explode each row into steps 1..``horizon``, with a ``forecast_date`` that many days after ``last_date``."""
    exploded = series.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    return exploded.withColumn("forecast_date", F.date_add("last_date", "horizon"))
