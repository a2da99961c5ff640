"""Alerts for low spare part stock and invalid or expiring roadworthiness certificates (KIR)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.functions.aggregates import most_frequent, pooled_mean, row_count, total
from coachline.functions.columns import (
    ColumnOrName,
    as_column,
    month_start,
    named,
    all_not_null,
)
from coachline.functions.labels import equals_ignore_case
from coachline.functions.numeric import round_half_even
from coachline.operators.grouping import aggregate_by_keys
from coachline.plans.maintenance import rules
from coachline.plans.report import HeadlineMetric, Report
from coachline.sources.schemas import MAINTENANCE
from coachline.sources.tables import read_table

PART_ALERT = "Spare Part"
CERTIFICATE_ALERT = "KIR"
PART_KEYS = ("spare_part_id", "spare_part_name", "spare_part_category")
ENTITY_KEYS = ("alert_type", "entity_id", "entity_name", "spare_part_category")

# Placeholder for null values in the dashboard's alert messages.
_NULL_PLACEHOLDER = "nan"


def partial_stock_aggregates() -> dict[str, Column]:
    """Return partial aggregates that can be merged to compute a part's stock metrics at a coarser grain."""
    return {
        "records": row_count(),
        "lowest": F.min("stock_qty"),
        **{
            f"{name}_sum": F.sum(F.col(name).cast("double"))
            for name in rules.STOCK_LEVEL_COLUMNS
        },
        **{f"{name}_count": F.count(name) for name in rules.STOCK_LEVEL_COLUMNS},
    }


def build_part_alerts(maintenance: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build alerts for spare parts that are Critical or due for reorder, based on their full history."""
    # Pre-aggregate by reorder status so the same scan also yields each part's most frequent status.
    keys = [*within, *PART_KEYS]
    per_status = (
        maintenance.filter(all_not_null(keys))
        .groupBy(*keys, "reorder_status")
        .agg(*named(partial_stock_aggregates()))
    )
    parts = aggregate_by_keys(
        per_status,
        keys,
        min_stock_qty=F.min("lowest"),
        **{
            f"avg_{name}": pooled_mean(f"{name}_sum", f"{name}_count")
            for name in rules.STOCK_LEVEL_COLUMNS
        },
        critical_records=total(
            F.when(
                equals_ignore_case("reorder_status", rules.CRITICAL), F.col("records")
            )
        ),
        reorder_status=most_frequent("reorder_status", "records"),
    )
    detail = _format_message(
        "Stock min %s; avg stock %s; reorder point %s",
        "min_stock_qty",
        _format_one_decimal("avg_stock_qty"),
        _format_one_decimal("avg_reorder_point"),
    )
    stock_columns = [
        "avg_stock_qty",
        "min_stock_qty",
        "avg_min_stock",
        "avg_reorder_point",
    ]
    extra_columns = [
        "spare_part_category",
        *stock_columns,
        "critical_records",
        "reorder_status",
    ]
    entity = ("spare_part_id", "spare_part_name")
    return _select_alerts(
        parts,
        PART_ALERT,
        rules.stock_alert(),
        entity,
        detail,
        [*extra_columns, *within],
    )


def build_certificate_alerts(
    maintenance: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Build alerts for vehicles whose certificate was invalid or expiring within 30 days at their latest inspection."""
    extra_columns = [
        "kir_expiry_date",
        "days_to_kir_expiry",
        "kir_status",
        "inspection_result",
        "action_recommendation",
    ]
    detail = _format_message(
        "KIR status %s; expires in %s days", "kir_status", "days_to_kir_expiry"
    )
    latest = rules.latest_checks(maintenance, extra_columns, within)
    entity = ("fleet_id", "fleet_id")
    return _select_alerts(
        latest,
        CERTIFICATE_ALERT,
        rules.certificate_alert(),
        entity,
        detail,
        [*extra_columns, *within],
    )


def compute_monthly_stock(maintenance: DataFrame) -> DataFrame:
    """Compute stock metrics and the alert level per spare part and month, using only that month's records."""
    closing_stock = F.max_by(
        "stock_qty", F.when(F.isnotnull("stock_qty"), F.struct(*rules.INSPECTION_ORDER))
    )
    monthly_stock = aggregate_by_keys(
        maintenance.withColumn("month", month_start("date")),
        ["spare_part_id", "month"],
        record_count=row_count(),
        **rules.stock_aggregates(),
        closing_stock_qty=closing_stock,
    )
    return monthly_stock.withColumn("alert_level", rules.stock_alert())


def _select_alerts(
    df: DataFrame,
    alert_type: str,
    level: Column,
    entity: tuple[str, str],
    detail: Column,
    extra_columns: list[str],
) -> DataFrame:
    """Select the common alert columns, followed by ``extra_columns``, for rows whose ``level`` is not OK."""
    entity_id, entity_name = entity
    return df.select(
        F.lit(alert_type).alias("alert_type"),
        level.alias("alert_level"),
        F.col(entity_id).alias("entity_id"),
        F.col(entity_name).alias("entity_name"),
        detail.alias("alert_detail"),
        *extra_columns,
    ).filter(F.col("alert_level") != rules.OK)


def _format_message(template: str, *values: ColumnOrName) -> Column:
    return F.format_string(
        template,
        *(
            F.coalesce(as_column(x).cast("string"), F.lit(_NULL_PLACEHOLDER))
            for x in values
        ),
    )


def _format_one_decimal(name: str) -> Column:
    return F.when(F.isnotnull(name), F.format_string("%.1f", round_half_even(name, 1)))


class PartAndCertificateAlerts(Report):
    """Combined part and certificate alerts, sorted by type (parts first), level and descending critical record count."""

    code = "I2.3"
    title = "sparepart_kir_alerts"
    source = MAINTENANCE
    method = "Association / Rule-Based Alert"
    metric_name = "Critical Part Count"
    key = ENTITY_KEYS
    optional_inputs = (
        "action_recommendation",
        "spare_part_category",
        "kir_expiry_date",
    )

    def build(self) -> DataFrame:
        parts = build_part_alerts(self.records, self.within)
        certificates = build_certificate_alerts(self.records, self.within)
        alerts = parts.unionByName(certificates, allowMissingColumns=True)
        tiebreakers = ["entity_id", "entity_name", "spare_part_category"]
        return alerts.orderBy(
            *self.within,
            F.desc("alert_type"),
            "alert_level",
            F.desc("critical_records"),
            *tiebreakers,
        )

    def flagged(self) -> DataFrame:
        return self.table.filter(F.col("alert_level") == rules.CRITICAL)

    def headline(self) -> HeadlineMetric:
        return HeadlineMetric(
            self.flagged().count(),
            "Spare parts whose stock has fallen to their minimum at some time.",
        )


@job
def sparepart_kir_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List alerts for low-stock spare parts and invalid or expiring certificates."""
    return PartAndCertificateAlerts(read_table(spark, data_dir, MAINTENANCE)).table


@job
def spare_part_monthly_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock and alert level per spare part and month to distinguish current shortages from past ones."""
    return compute_monthly_stock(read_table(spark, data_dir, MAINTENANCE))
