"""Route profitability reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.functions.aggregates import (
    most_frequent,
    finite_mean,
    pooled_mean,
    row_count,
    total,
)
from coachline.functions.columns import month_start
from coachline.functions.labels import first_match
from coachline.functions.numeric import round_for_comparison, finite
from coachline.operators.grouping import aggregate_by_keys
from coachline.operators.ranking import dense_rank
from coachline.plans.operations.delays import is_high_delay
from coachline.plans.report import HeadlineMetric, Report
from coachline.sources.schemas import FINANCE, TRIPS
from coachline.sources.tables import read_table

# Profitability status labels used by the finance office: loss, thin margin, profit.
LOSS = "Rugi"
THIN_MARGIN = "Margin Tipis"
PROFIT = "Untung"
HEALTHY_MARGIN = 0.1
ROUTE_KEYS = ("route_id", "route_name")

EARNINGS_COLUMNS = (
    "trip_count",
    "net_revenue",
    "net_profit",
    "avg_profit_margin",
    "profitability_status",
)
# `route_totals` sums the amount columns and averages the ratio columns.
AMOUNT_COLUMNS = ("tickets_sold", "net_revenue", "total_operational_cost", "net_profit")
RATIO_COLUMNS = ("profit_margin", "break_even_load_factor")


def margin_status(margin_column: str) -> Column:
    """Map a mean margin to a profitability status. A null margin defaults to `PROFIT`."""
    rounded = round_for_comparison(margin_column)
    return first_match(
        {LOSS: rounded < 0, THIN_MARGIN: rounded < HEALTHY_MARGIN}, PROFIT
    )


def route_totals(finance: DataFrame, keys: Sequence[str] = ROUTE_KEYS) -> DataFrame:
    """Compute sums, means and profitability status grouped by ``keys``.

    The status is based on the unweighted mean of trip margins, so a route that makes a profit on a few
    full trips but a loss on most others is marked as a loss.
    """
    sums = {name: total(name) for name in AMOUNT_COLUMNS}
    means = {f"avg_{name}": finite_mean(name) for name in RATIO_COLUMNS}
    totals = aggregate_by_keys(finance, keys, trip_count=row_count(), **sums, **means)
    return totals.withColumn("profitability_status", margin_status("avg_profit_margin"))


def rank_by_profit(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``profit_rank``, a dense rank by descending net profit, to the output of `route_totals`."""
    return dense_rank(totals, "net_profit", "profit_rank", ROUTE_KEYS, within)


def compute_monthly_profit(finance: DataFrame) -> DataFrame:
    """Compute earnings and rank per route id and month, with the profit change from the previous calendar month."""
    keys = ["route_id", "month"]
    monthly_totals = route_totals(
        finance.withColumn("month", month_start("date")), keys
    ).select(*keys, *EARNINGS_COLUMNS)
    route_window = Window.partitionBy("route_id").orderBy("month")
    is_consecutive_month = F.lag("month").over(route_window) == F.add_months(
        "month", -1
    )
    change = F.when(
        is_consecutive_month,
        F.col("net_profit") - F.lag("net_profit").over(route_window),
    )
    ranked = dense_rank(
        monthly_totals.withColumn("profit_change", change),
        "net_profit",
        "profit_rank",
        keys,
        within=["month"],
    )
    return ranked.select(*keys, *EARNINGS_COLUMNS, "profit_rank", "profit_change")


def build_route_scorecard(trips: DataFrame, finance: DataFrame) -> DataFrame:
    """Return one row per route id in either table. Both are aggregated by route before the full outer join."""
    occupancy = finite("occupancy_rate")
    rating = finite("passenger_rating")
    category_totals = trips.groupBy("route_id", "complaint_category").agg(
        row_count().alias("trips"),
        F.sum(occupancy).alias("occupancy_sum"),
        F.count(occupancy).alias("occupancies"),
        F.sum(rating).alias("rating_sum"),
        F.count(rating).alias("ratings"),
        F.count_if(is_high_delay()).alias("late_trips"),
        F.count("delay_minutes").alias("timed_trips"),
    )
    service_metrics = aggregate_by_keys(
        category_totals,
        ["route_id"],
        trip_count=F.sum("trips"),
        avg_occupancy_rate=pooled_mean("occupancy_sum", "occupancies"),
        avg_passenger_rating=pooled_mean("rating_sum", "ratings"),
        high_delay_share=pooled_mean("late_trips", "timed_trips"),
        main_complaint_category=most_frequent("complaint_category", "trips"),
    )
    earnings = route_totals(finance, ["route_id"]).select("route_id", *EARNINGS_COLUMNS)
    scorecard = service_metrics.join(
        earnings.withColumnRenamed("trip_count", "booking_count"), "route_id", "full"
    )
    return scorecard.fillna(
        0, ["trip_count", "booking_count", "net_revenue", "net_profit"]
    )


class RouteProfitability(Report):
    """Earnings by route id and name, sorted by descending profit. A renamed route has one row per name."""

    code = "I3.2"
    title = "route_profitability"
    source = FINANCE
    method = "Estimation"
    metric_name = "Loss Route Count"
    key = ROUTE_KEYS
    optional_inputs = ("break_even_load_factor",)

    def build(self) -> DataFrame:
        totals = route_totals(self.records, [*self.within, *ROUTE_KEYS])
        return rank_by_profit(totals, self.within).orderBy(
            *self.within, "profit_rank", *ROUTE_KEYS
        )

    def flagged(self) -> DataFrame:
        return self.table.filter(F.col("profitability_status") == LOSS)

    def headline(self) -> HeadlineMetric:
        return HeadlineMetric(
            self.flagged().count(),
            "Routes whose trips have a negative margin on average.",
        )


@job
def route_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's revenue, cost, profit, profitability status and profit rank."""
    return RouteProfitability(read_table(spark, data_dir, FINANCE)).table


@job
def monthly_route_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's monthly profit, status, rank and month-over-month profit change."""
    return compute_monthly_profit(read_table(spark, data_dir, FINANCE))


@job
def route_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per route with its occupancy, punctuality, ratings, revenue and profit."""
    return build_route_scorecard(
        read_table(spark, data_dir, TRIPS), read_table(spark, data_dir, FINANCE)
    )
