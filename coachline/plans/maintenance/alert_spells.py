"""Reconstruct spare part and certificate alert intervals from the maintenance history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.functions.aggregates import row_count
from coachline.operators.grouping import aggregate_by_keys, table_stats
from coachline.operators.timeseries import aggregate_state_intervals
from coachline.plans.maintenance import rules
from coachline.plans.maintenance.alerts import (
    CERTIFICATE_ALERT,
    ENTITY_KEYS,
    PART_KEYS,
    PART_ALERT,
    partial_stock_aggregates,
)
from coachline.sources.schemas import MAINTENANCE
from coachline.sources.tables import read_table


def daily_part_levels(maintenance: DataFrame) -> DataFrame:
    """Return each spare part's end-of-day alert level for days with records, based on cumulative stock metrics."""
    cumulative = (
        Window.partitionBy(*PART_KEYS)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_means = {
        f"avg_{name}": F.try_divide(
            F.sum(f"{name}_sum").over(cumulative),
            F.sum(f"{name}_count").over(cumulative),
        )
        for name in rules.STOCK_LEVEL_COLUMNS
    }
    daily_stats = aggregate_by_keys(
        maintenance, [*PART_KEYS, "date"], **partial_stock_aggregates()
    )
    running_stats = daily_stats.withColumns(
        {"min_stock_qty": F.min("lowest").over(cumulative), **running_means}
    )
    entity = (
        value.alias(name)
        for name, value in zip(
            ENTITY_KEYS, (F.lit(PART_ALERT), *map(F.col, PART_KEYS)), strict=True
        )
    )
    return running_stats.select(
        *entity, "date", "records", rules.stock_alert().alias("alert_level")
    )


def daily_certificate_levels(maintenance: DataFrame) -> DataFrame:
    """Return the certificate alert level from the latest inspection per vehicle and day."""
    level = F.max_by(rules.certificate_alert(), "maintenance_id")
    return aggregate_by_keys(
        maintenance, ["fleet_id", "date"], records=row_count(), alert_level=level
    ).select(
        F.lit(CERTIFICATE_ALERT).alias("alert_type"),
        F.col("fleet_id").alias("entity_id"),
        F.col("fleet_id").alias("entity_name"),
        F.lit(None).cast("string").alias("spare_part_category"),
        "date",
        "records",
        "alert_level",
    )


def compute_alert_intervals(maintenance: DataFrame) -> DataFrame:
    """Return one row per contiguous date interval in which a part or vehicle had an open alert at the same level.

    Levels change only on days with records, so no rows are generated for the days in between. ``closed_on`` is the
    exclusive end date. It is null for open alerts, whose ``days_open`` is counted through the table's latest date.
    """
    part_intervals, certificate_intervals = (
        aggregate_state_intervals(
            get_levels(maintenance),
            ENTITY_KEYS,
            "alert_level",
            record_count=F.sum("records"),
        )
        for get_levels in (daily_part_levels, daily_certificate_levels)
    )
    default_end_date = table_stats(maintenance, day=F.date_add(F.max("date"), 1))["day"]
    days_open = F.datediff(F.coalesce("closed_on", default_end_date), "opened_on").cast(
        "bigint"
    )
    alerts = part_intervals.unionByName(certificate_intervals).filter(
        F.col("alert_level") != rules.OK
    )
    return alerts.select(
        *ENTITY_KEYS,
        "alert_level",
        "opened_on",
        "closed_on",
        days_open.alias("days_open"),
        "record_count",
    )


@job
def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when each spare part and certificate alert opened, changed level and closed, with its duration."""
    return compute_alert_intervals(read_table(spark, data_dir, MAINTENANCE))
