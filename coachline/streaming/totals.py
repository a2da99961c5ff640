"""Streaming aggregations that are updated incrementally as records arrive.

No watermark is set because records can arrive weeks late and must still be counted. The state store
therefore holds one small row per output row.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.execution import resolve_output_dir
from coachline.functions.aggregates import finite_mean, last_row, row_count
from coachline.operators.changes import IncrementalSummary
from coachline.operators.grouping import aggregate_by_keys
from coachline.plans.finance.settlements import (
    SETTLEMENT_COLUMNS,
    merge_partial_totals,
    reconcile,
    settlement_totals,
)
from coachline.plans.maintenance import rules
from coachline.plans.operations.delays import is_high_delay
from coachline.plans.operations.demand import SERIES_KEYS, daily_demand
from coachline.sources.schemas import FINANCE, FINANCE_UPDATES, MAINTENANCE, TRIPS
from coachline.sources.stored import StoredTable, block_by_day
from coachline.sources.tables import read_table, stream_table
from coachline.streaming.running import run_stream

# Smaller blocks mean less recomputation per correction, but more subtotals to merge in every micro-batch.
_ID_BLOCK_BITS = 18


def upsert_stream_aggregates(
    aggregates_df: DataFrame, keys: list[str], folder: str, every: str | None = None
) -> StoredTable:
    """Upsert the results of a streaming aggregation into a stored table.

    Each micro-batch merges the new values of the groups it changed, so replaying a batch is idempotent.
    """
    block = block_by_day("date") if "date" in keys else None
    table = StoredTable(
        aggregates_df.sparkSession,
        f"{folder}/table",
        aggregates_df.schema,
        keys,
        block,
        aligned=block is None,
    )
    writer = aggregates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
    run_stream(writer, folder, every)
    return table


def aggregate_daily_service(trips: DataFrame) -> DataFrame:
    """Aggregate ticket sales, occupancy and delays by demand series and day."""
    return daily_demand(
        trips,
        occupancy_rate=finite_mean("occupancy_rate"),
        avg_delay_minutes=F.avg("delay_minutes"),
        high_delay_count=F.count_if(is_high_delay()),
    )


def aggregate_vehicle_alerts(maintenance: DataFrame) -> DataFrame:
    """Return each vehicle's record count, with the status and certificate alert of its latest record."""
    alert_columns = {
        "predicted_fleet_status": rules.status_by_rules(),
        "kir_alert_level": rules.certificate_alert(),
    }
    latest = last_row([*rules.INSPECTION_ORDER, *alert_columns], rules.INSPECTION_ORDER)
    vehicles = aggregate_by_keys(
        maintenance.withColumns(alert_columns),
        ["fleet_id"],
        record_count=row_count(),
        latest=latest,
    )
    return vehicles.select("*", "latest.*").select(
        "fleet_id", "maintenance_id", "date", "record_count", *alert_columns
    )


def reconcile_settlement_stream(
    finance: DataFrame, updates: DataFrame, folder: str, every: str | None = None
) -> StoredTable:
    """Maintain the settlement reconciliation of ``finance`` in a stored table as ``updates`` arrive.

    A correction can retract a group's maximum discrepancy, which a running aggregate cannot undo, and nearly
    every micro-batch touches every group. Subtotals are therefore stored per block of consecutive IDs. Each
    micro-batch recomputes the affected blocks, then the subtotals are merged to produce the reconciliation.
    """
    block = F.shiftright(FINANCE.id_column, _ID_BLOCK_BITS)
    subtotals = IncrementalSummary(
        finance.select(FINANCE.id_column, "date", *SETTLEMENT_COLUMNS).withColumn(
            "id_block", block
        ),
        FINANCE.id_column,
        ["id_block"],
        partial(settlement_totals, within=["id_block"]),
        f"{folder}/subtotals",
        F.col("id_block"),
    )

    def build_reconciliation() -> DataFrame:
        return reconcile(merge_partial_totals(subtotals.table.read()))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        subtotals.apply(batch_df.withColumn("id_block", block))
        table.replace(build_reconciliation())

    table = StoredTable(
        finance.sparkSession, f"{folder}/table", build_reconciliation().schema
    )
    run_stream(updates.writeStream.foreachBatch(process_batch), folder, every)
    if not table.exists():
        table.replace(build_reconciliation())
    return table


@job
def stream_daily_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update daily ticket sales and delays per route and slot as trips arrive, with no limit on late data."""
    folder = resolve_output_dir(spark, out_dir, "live_daily_demand")
    return upsert_stream_aggregates(
        aggregate_daily_service(stream_table(spark, data_dir, TRIPS)),
        [*SERIES_KEYS, "date"],
        folder,
        every,
    ).read()


@job
def stream_vehicle_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each vehicle's status and certificate alert as maintenance records arrive, in any order."""
    folder = resolve_output_dir(spark, out_dir, "live_vehicle_alerts")
    return upsert_stream_aggregates(
        aggregate_vehicle_alerts(stream_table(spark, data_dir, MAINTENANCE)),
        ["fleet_id"],
        folder,
        every,
    ).read()


@job
def stream_settlement_recon(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the settlement reconciliation from finance corrections, which may be duplicated or out of order."""
    folder = resolve_output_dir(spark, out_dir, "live_settlement_recon")
    updates = stream_table(spark, data_dir, FINANCE_UPDATES)
    return reconcile_settlement_stream(
        read_table(spark, data_dir, FINANCE), updates, folder, every
    ).read()
