"""Vehicle health and usage over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.functions.aggregates import (
    most_frequent,
    finite_mean,
    last_row,
    row_count,
    total,
)
from coachline.functions.columns import named
from coachline.functions.numeric import finite
from coachline.operators.grouping import (
    aggregate_by_keys,
    latest_per_key,
    tail_per_group,
)
from coachline.operators.joins import as_of_join
from coachline.operators.timeseries import fill_daily_gaps
from coachline.plans.maintenance import rules
from coachline.plans.operations.delays import is_high_delay
from coachline.sources.schemas import MAINTENANCE, TRIPS
from coachline.sources.tables import read_table

RECENT_INSPECTION_COUNT = 7

_EXTREME_SCORE_THRESHOLD = 1e6
_STATUS_COUNTS = {
    "unfit_count": rules.UNFIT,
    "service_count": rules.NEEDS_SERVICE,
    "ready_count": rules.READY,
}


def compare_recent_inspections(
    maintenance: DataFrame, num_recent: int = RECENT_INSPECTION_COUNT
) -> DataFrame:
    """Compare each vehicle's latest ``num_recent`` inspections with all its earlier ones.

    The full history and the recent records are each aggregated per vehicle, and the "earlier" metrics are derived by
    subtraction. This avoids a record-level join and ranking a vehicle's full history in a single task.
    """
    health = finite("health_score")
    # Sum extreme scores separately so that subtracting a recent outlier cannot lose the normal scores to rounding.
    scores = {
        "usual": F.when(F.abs(health) <= _EXTREME_SCORE_THRESHOLD, health),
        "absurd": F.when(F.abs(health) > _EXTREME_SCORE_THRESHOLD, health),
    }

    def build_aggregates(prefix: str) -> dict[str, Column]:
        totals = {
            f"{prefix}_{bucket}": total(score) for bucket, score in scores.items()
        }
        return {
            f"{prefix}_count": row_count(),
            f"{prefix}_scored": F.count(health),
            **totals,
        }

    recent = aggregate_by_keys(
        tail_per_group(maintenance, ["fleet_id"], rules.INSPECTION_ORDER, num_recent),
        ["fleet_id"],
        **build_aggregates("recent"),
        recent_since=F.min("date"),
        recent_health=F.avg(health),
        recent_downtime_hours=total(finite("downtime_hours")),
        recent_recurring_count=F.count_if(rules.has_recurring_issue()),
    )
    earlier_sum = "(all_usual - recent_usual) + (all_absurd - recent_absurd)"
    return recent.join(
        aggregate_by_keys(maintenance, ["fleet_id"], **build_aggregates("all")),
        "fleet_id",
    ).selectExpr(
        "fleet_id",
        "recent_count",
        "all_count - recent_count AS earlier_count",
        "recent_since",
        "recent_health",
        f"try_divide({earlier_sum}, all_scored - recent_scored) AS earlier_health",
        "recent_downtime_hours",
        "recent_recurring_count",
    )


def count_daily_fleet_status(maintenance: DataFrame) -> DataFrame:
    """Count vehicles by status for each day, carrying forward the status from each vehicle's latest inspection.

    Uses a running sum of status transitions to avoid generating a row per vehicle and calendar day.
    """
    with_status = maintenance.withColumn("status", rules.status_by_rules())
    daily_status = latest_per_key(
        with_status, ["fleet_id", "date"], ["maintenance_id"], ["status"]
    )
    transitions = daily_status.withColumn(
        "before", F.lag("status").over(Window.partitionBy("fleet_id").orderBy("date"))
    )
    deltas = {
        name: (F.col("status") == status).cast("int")
        - F.col("before").eqNullSafe(status).cast("int")
        for name, status in _STATUS_COUNTS.items()
    }
    date_spine = maintenance.select(
        F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date")
    )
    padded_deltas = transitions.select("date", *named(deltas)).unionByName(
        date_spine, allowMissingColumns=True
    )
    daily_deltas = aggregate_by_keys(
        padded_deltas, ["date"], **{name: total(name) for name in deltas}
    )
    # An unpartitioned window is safe here: there is one row per calendar day, regardless of fleet size.
    cumulative = Window.orderBy("date")
    return daily_deltas.withColumns(
        {name: F.sum(name).over(cumulative) for name in deltas}
    )


def find_unfit_vehicle_trips(trips: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Find trips whose vehicle was unroadworthy or uncertified, based on its latest inspection as of the trip date."""
    flagged = maintenance.withColumns(
        {"checked_on": F.col("date"), "not_roadworthy": rules.not_roadworthy()}
    )
    inspection_columns = [
        "maintenance_id",
        "not_roadworthy",
        "kir_status",
        "days_to_kir_expiry",
    ]
    inspections = latest_per_key(
        flagged, ["fleet_id", "checked_on"], ["maintenance_id"], inspection_columns
    )
    may_be_unfit = F.col("not_roadworthy") | rules.certificate_invalid(
        F.datediff("valid_until", "checked_on")
    )
    trip_columns = ["operational_id", "date", "route_id", "fleet_id"]
    days_since_inspection = F.datediff("date", "checked_on")
    return (
        as_of_join(
            trips.select(*trip_columns),
            inspections,
            "fleet_id",
            "date",
            "checked_on",
            keep=may_be_unfit,
        )
        .select(
            *trip_columns,
            "maintenance_id",
            days_since_inspection.alias("days_since_check"),
            "not_roadworthy",
            rules.certificate_invalid(days_since_inspection).alias(
                "certificate_invalid"
            ),
        )
        .filter("not_roadworthy OR certificate_invalid")
    )


def build_vehicle_scorecard(trips: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Return one row of metrics per vehicle in either table, aggregating both by vehicle before the full outer join."""
    per_route = trips.groupBy("fleet_id", "route_id").agg(
        row_count().alias("trips"),
        F.sum("distance_km").alias("km"),
        F.count_if(is_high_delay()).alias("late"),
    )
    trip_stats = aggregate_by_keys(
        per_route,
        ["fleet_id"],
        trip_count=F.sum("trips"),
        distance_km=F.sum("km"),
        high_delay_count=F.sum("late"),
        main_route_id=most_frequent("route_id", "trips"),
    )
    maintenance_stats = aggregate_by_keys(
        maintenance.withColumn("status", rules.status_by_rules()),
        ["fleet_id"],
        check_count=row_count(),
        downtime_hours=F.sum(finite("downtime_hours")),
        last_check_date=F.max("date"),
        predicted_fleet_status=last_row(["status"], rules.INSPECTION_ORDER)["status"],
    )
    additive_columns = [
        "trip_count",
        "distance_km",
        "high_delay_count",
        "check_count",
        "downtime_hours",
    ]
    return trip_stats.join(maintenance_stats, "fleet_id", "full").fillna(
        0, additive_columns
    )


def compute_daily_health(maintenance: DataFrame) -> DataFrame:
    """Compute each vehicle's daily mean health score, filling gaps for days without a score."""
    daily_scores = aggregate_by_keys(
        maintenance, ["fleet_id", "date"], health_score=finite_mean("health_score")
    )
    return fill_daily_gaps(daily_scores, ["fleet_id"], "health_score")


@job
def vehicle_health_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's gap-filled daily health scores and their source, from first to last inspection."""
    return compute_daily_health(read_table(spark, data_dir, MAINTENANCE))


@job
def recent_vehicle_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's latest seven inspections with all earlier ones to identify declining health."""
    return compare_recent_inspections(read_table(spark, data_dir, MAINTENANCE))


@job
def fleet_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles that were unfit, due for service and ready on each day of the maintenance history."""
    return count_daily_fleet_status(read_table(spark, data_dir, MAINTENANCE))


@job
def trips_on_unfit_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trips made while the vehicle was recorded as unroadworthy or had no valid certificate."""
    return find_unfit_vehicle_trips(
        read_table(spark, data_dir, TRIPS), read_table(spark, data_dir, MAINTENANCE)
    )


@job
def vehicle_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, distance, delays, inspections, downtime and status per vehicle."""
    return build_vehicle_scorecard(
        read_table(spark, data_dir, TRIPS), read_table(spark, data_dir, MAINTENANCE)
    )
