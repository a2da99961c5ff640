"""Incremental updates of stored tables from corrected and late-arriving records.

Each job creates its stored table on the first run in an output folder. Later runs in the same folder
apply only new updates from the feed, so they are idempotent and safe to rerun after an interruption.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.execution import run_concurrently, resolve_output_dir
from coachline.functions.labels import first_match
from coachline.functions.numeric import finite
from coachline.operators.changes import (
    IncrementalSummary,
    is_valid_update,
    get_newer_versions,
    with_null_version,
)
from coachline.plans.finance.routes import (
    AMOUNT_COLUMNS,
    EARNINGS_COLUMNS,
    RATIO_COLUMNS,
    ROUTE_KEYS,
    rank_by_profit,
    route_totals,
)
from coachline.plans.maintenance.rules import latest_checks
from coachline.plans.operations.demand import SERIES_KEYS, daily_demand
from coachline.sources.schemas import (
    FINANCE,
    FINANCE_UPDATES,
    MAINTENANCE,
    MAINTENANCE_UPDATES,
    TRIP_UPDATES,
    TRIPS,
)
from coachline.sources.stored import StoredTable, block_by_day, block_by_id
from coachline.sources.tables import read_table


def upsert(
    records: DataFrame, updates: DataFrame, id_column: str, folder: str
) -> StoredTable:
    """Upsert ``updates`` into a stored copy of ``records``, quarantining those without an id or date.

    The table tracks each row's version, so the result does not depend on the order in which batches arrive.
    """
    spark = records.sparkSession
    initial_records = with_null_version(records)
    table = StoredTable(
        spark,
        f"{folder}/records",
        initial_records.schema,
        [id_column],
        block_by_id(id_column),
    )
    quarantine = StoredTable(
        spark,
        f"{folder}/quarantine",
        updates.schema,
        ["update_id"],
        block_by_id("update_id"),
    )

    def merge_valid_updates() -> None:
        if not table.exists():
            table.replace(initial_records)
        table.merge(get_newer_versions(updates, table.read_around(updates), id_column))

    invalid_updates = (
        updates.filter(~is_valid_update(id_column))
        .distinct()
        .join(quarantine.read(), "update_id", "left_anti")
    )
    run_concurrently(
        spark, [merge_valid_updates, partial(quarantine.merge, invalid_updates)]
    )
    return table


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the latest record per vehicle and assign each vehicle a ``change_type``."""
    previous_id = F.col("previous_maintenance_id")
    current_id = F.col("maintenance_id")
    change_conditions = {
        "added": previous_id.isNull(),
        "removed": current_id.isNull(),
        "replaced": previous_id != current_id,
        "corrected": F.isnotnull("update_id"),
    }
    vehicles = before.select(
        "fleet_id", current_id.alias("previous_maintenance_id")
    ).join(after, "fleet_id", "full")
    return vehicles.select(
        "fleet_id",
        previous_id,
        current_id,
        "date",
        finite("health_score").alias("health_score"),
        "risk_score",
        "fleet_status",
        "kir_status",
        first_match(change_conditions, "kept").alias("change_type"),
    )


def compute_restated_profit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rank the corrected route totals and join each route's previous profit and rank."""
    snapshots = [
        before.select(*ROUTE_KEYS, "net_profit"),
        after.select(*ROUTE_KEYS, *EARNINGS_COLUMNS),
    ]
    previous, current = run_concurrently(
        after.sparkSession, [partial(rank_by_profit, totals) for totals in snapshots]
    )
    column_renames = {
        name: f"previous_{name}" for name in ("net_profit", "profit_rank")
    }
    return current.join(
        previous.withColumnsRenamed(column_renames), list(ROUTE_KEYS), "left"
    )


@job
def upsert_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert corrected and late-arriving trips into a stored copy and return each trip with its last update id."""
    trips = read_table(spark, data_dir, TRIPS)
    updates = read_table(spark, data_dir, TRIP_UPDATES)
    table = upsert(
        trips,
        updates,
        TRIPS.id_column,
        resolve_output_dir(spark, out_dir, "merged_trips"),
    )
    return (
        table.read().drop("changed_at").withColumnRenamed("update_id", "last_update_id")
    )


@job
def daily_demand_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the stored daily demand with corrected and late-arriving trips, recomputing only the affected dates."""
    folder = resolve_output_dir(spark, out_dir, "daily_demand")
    trips = read_table(spark, data_dir, TRIPS).select(
        TRIPS.id_column, "date", *SERIES_KEYS, "tickets_sold"
    )
    demand = IncrementalSummary(
        trips, TRIPS.id_column, ["date"], daily_demand, folder, block_by_day("date")
    )
    demand.apply(read_table(spark, data_dir, TRIP_UPDATES))
    return (
        demand.table.read()
        .withColumn("refreshed", F.col("revision") > 0)
        .drop("revision")
    )


@job
def fleet_snapshot_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge maintenance corrections into the stored snapshot and return each vehicle's latest record and change type.

    A correction can backdate a record or reassign it to another vehicle, so an older record may become the latest.
    """
    folder = resolve_output_dir(spark, out_dir, "fleet_snapshot")
    records = read_table(spark, data_dir, MAINTENANCE)
    snapshot = IncrementalSummary(
        records, MAINTENANCE.id_column, ["fleet_id"], latest_checks, folder
    )
    snapshot.apply(read_table(spark, data_dir, MAINTENANCE_UPDATES))
    return diff_snapshots(snapshot.table.read_original(), snapshot.table.read())


@job
def route_profitability_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply finance corrections to the stored route totals and return them with each route's original profit and rank."""
    folder = resolve_output_dir(spark, out_dir, "route_totals")
    finance = read_table(spark, data_dir, FINANCE).select(
        FINANCE.id_column, "date", *ROUTE_KEYS, *AMOUNT_COLUMNS, *RATIO_COLUMNS
    )
    totals = IncrementalSummary(
        finance, FINANCE.id_column, ROUTE_KEYS, route_totals, folder
    )
    totals.apply(read_table(spark, data_dir, FINANCE_UPDATES))
    return compute_restated_profit(totals.table.read_original(), totals.table.read())
