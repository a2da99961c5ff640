"""Service urgency scores from 0 to 100 for each vehicle, relative to the rest of the fleet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.execution import materialize
from coachline.functions.columns import month_start
from coachline.functions.labels import HIGH, bin_label
from coachline.functions.numeric import clean_numeric, clip, finite, round_half_even
from coachline.operators.grouping import latest_per_key, table_stats
from coachline.operators.scaling import min_max_scale
from coachline.plans.maintenance.rules import (
    INSPECTION_ORDER,
    has_recurring_issue,
    latest_checks,
)
from coachline.plans.report import HeadlineMetric, Report
from coachline.sources.schemas import MAINTENANCE
from coachline.sources.tables import read_table

# Weight of each component in the score.
WEIGHTS = {
    "km_since_service": 0.25,
    "days_to_service_pressure": 0.20,
    "health_gap": 0.25,
    "downtime_hours": 0.15,
    "recurring_issue_flag": 0.15,
}
# Inclusive upper bounds for Low and Medium priority.
PRIORITY_THRESHOLDS = (35, 65)
SCORE_COLUMN = "service_priority_score"

_INPUT_COLUMNS = (
    "km_since_service",
    "days_to_service",
    "health_score",
    "downtime_hours",
    "recurring_issue",
)


def urgency_components() -> dict[str, Column]:
    """Return the unscaled score components. Higher values are more urgent."""
    return {
        "km_since_service": F.col("km_since_service"),
        "days_to_service_pressure": clip(30 - finite("days_to_service"), lower=0.0),
        "health_gap": clip(100 - finite("health_score"), lower=0.0),
        "downtime_hours": F.col("downtime_hours"),
        "recurring_issue_flag": has_recurring_issue().cast("int"),
    }


def score_urgency(inspections: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the urgency score and its ``scaled_<name>`` components, min-max scaled per ``within`` group."""
    scaled = min_max_scale(
        inspections,
        {f"scaled_{name}": expr for name, expr in urgency_components().items()},
        within,
    )
    weighted_sum = sum(
        F.col(f"scaled_{name}") * weight for name, weight in WEIGHTS.items()
    )
    return scaled.withColumn(SCORE_COLUMN, round_half_even(weighted_sum, 2))


def explain_urgency(maintenance: DataFrame) -> DataFrame:
    """Return one row per vehicle and component, with its contribution to the current score."""
    scored = score_urgency(materialize(latest_checks(maintenance, _INPUT_COLUMNS)))
    component_structs = [
        F.struct(
            F.lit(name).alias("component"),
            clean_numeric(expr).alias("raw_value"),
            F.col(f"scaled_{name}").alias("scaled_value"),
            (F.col(f"scaled_{name}") * WEIGHTS[name]).alias("points"),
        )
        for name, expr in urgency_components().items()
    ]
    return scored.select("fleet_id", F.inline(F.array(*component_structs)))


def score_month_end_urgency(maintenance: DataFrame) -> DataFrame:
    """Score the fleet as of each month end, forward-filling months without an inspection."""
    inspections = maintenance.withColumn("checked_in", month_start("date"))
    monthly_latest = latest_per_key(
        inspections,
        ["fleet_id", "checked_in"],
        INSPECTION_ORDER,
        ["maintenance_id", *_INPUT_COLUMNS],
    )
    next_inspection = F.lead("checked_in").over(
        Window.partitionBy("fleet_id").orderBy("checked_in")
    )
    max_month = table_stats(inspections, month=F.max("checked_in"))["month"]
    intervals = materialize(
        monthly_latest.withColumn(
            "until", F.coalesce(F.add_months(next_inspection, -1), max_month)
        )
    )
    snapshots = intervals.withColumn(
        "month", F.expr("explode(sequence(checked_in, until, INTERVAL 1 MONTH))")
    )
    return score_urgency(snapshots, within=["month"]).select(
        "month",
        "fleet_id",
        "maintenance_id",
        SCORE_COLUMN,
        bin_label(SCORE_COLUMN, PRIORITY_THRESHOLDS).alias("priority"),
    )


class ServicePriority(Report):
    """Report of each vehicle's latest record and urgency score, sorted by descending score."""

    code = "I2.2"
    title = "service_priority"
    source = MAINTENANCE
    method = "Risk Scoring"
    metric_name = "High Priority Fleet Count"
    key = ("fleet_id",)
    optional_inputs = ("fleet_type", "bus_class", "action_recommendation")

    def build(self) -> DataFrame:
        vehicle_cols = ["fleet_type", "bus_class"]
        metric_cols = [
            "km_since_service",
            "days_to_service",
            "health_score",
            "risk_score",
            "downtime_hours",
        ]
        note_cols = ["recurring_issue", "maintenance_priority"]
        latest = latest_checks(
            self.records,
            ["date", *vehicle_cols, *metric_cols, *note_cols, "action_recommendation"],
            self.within,
        )
        latest = latest.withColumns(
            {name: finite(name) for name in ("health_score", "downtime_hours")}
        )
        priority = bin_label(SCORE_COLUMN, PRIORITY_THRESHOLDS).alias(
            "service_priority_python"
        )
        return (
            score_urgency(materialize(latest), self.within)
            .select(
                *self.within,
                "date",
                "fleet_id",
                *vehicle_cols,
                *metric_cols,
                *note_cols,
                SCORE_COLUMN,
                priority,
                "action_recommendation",
            )
            .orderBy(*self.within, F.desc(SCORE_COLUMN), "fleet_id")
        )

    def flagged(self) -> DataFrame:
        return self.table.filter(F.col("service_priority_python") == HIGH)

    def headline(self) -> HeadlineMetric:
        flagged_count = self.flagged().count()
        return HeadlineMetric(
            flagged_count,
            f"Vehicles whose service urgency is above {PRIORITY_THRESHOLDS[-1]} of 100.",
        )


@job
def service_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vehicle's service urgency from its mileage, due date, health, downtime and recurring issues."""
    return ServicePriority(read_table(spark, data_dir, MAINTENANCE)).table


@job
def service_score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each vehicle's service urgency score into its five weighted components."""
    return explain_urgency(read_table(spark, data_dir, MAINTENANCE))


@job
def service_priority_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's point-in-time service urgency score for every month end."""
    return score_month_end_urgency(read_table(spark, data_dir, MAINTENANCE))
