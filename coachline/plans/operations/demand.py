"""Daily ticket demand. Each time series is keyed by route ID, route name and departure slot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.functions.aggregates import finite_mean, row_count, total
from coachline.operators.grouping import aggregate_by_keys
from coachline.operators.timeseries import OBSERVED, fill_daily_gaps, trailing_mean
from coachline.sources.schemas import TRIPS
from coachline.sources.tables import read_table

SERIES_KEYS = ("route_id", "route_name", "departure_slot")
ROLLING_WINDOW_DAYS = 7


def daily_demand(
    trips: DataFrame, within: Sequence[str] = (), /, **measures: Column
) -> DataFrame:
    """Aggregate trip count, tickets sold and any extra ``measures`` per series for each day with trips."""
    return aggregate_by_keys(
        trips,
        [*within, *SERIES_KEYS, "date"],
        trip_count=row_count(),
        tickets_sold=total("tickets_sold"),
        **measures,
    )


def interpolate_daily_demand(trips: DataFrame) -> DataFrame:
    """Return daily ticket sales per series. Days without trips are missing data, so are interpolated, not set to 0."""
    return fill_daily_gaps(daily_demand(trips), SERIES_KEYS, "tickets_sold")


@job
def daily_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tickets sold, mean occupancy and mean current and recommended frequency per route, slot and day."""
    return daily_demand(
        read_table(spark, data_dir, TRIPS),
        occupancy_rate=finite_mean("occupancy_rate"),
        current_frequency=F.avg("current_frequency"),
        recommended_frequency_actual=F.avg("recommended_frequency"),
    )


@job
def demand_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily ticket sales per route and slot with a 7-day trailing mean, for charts and models."""
    return interpolate_daily_demand(read_table(spark, data_dir, TRIPS)).select(
        *SERIES_KEYS,
        "date",
        (F.col("source") == OBSERVED).alias("observed"),
        "tickets_sold",
        trailing_mean(SERIES_KEYS, "tickets_sold", ROLLING_WINDOW_DAYS).alias(
            "trailing_mean"
        ),
    )
