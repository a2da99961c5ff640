"""Tests that stored tables match a full rebuild regardless of how corrections are batched, replayed or interrupted."""

import pyarrow.parquet as pq
import pytest

from coachline.plans.intake import corrections, corrections_sql
from coachline.sources.schemas import TRIP_UPDATES, TRIPS
from coachline.sources.stored import StoredTable
from coachline.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_same_rows,
    day,
    make_dataframe,
    plans_run,
    read_rows,
    run_sql,
    stop_at_merge,
    update,
    write_tables,
)


def run_incremental_and_rebuilds(spark, folder, job, feed, rebuild_sql):
    """Run ``job`` on a partial feed, then on the full feed with an injected failure and a retry.

    Return the final result and the full rebuilds after the first and second batches.
    """
    tables = generate_edge_case_tables(seed=2)
    data_dir = write_tables(folder / "data", **tables | {feed: tables[feed][:50]})
    out_dir = str(folder / "out")
    job(spark, data_dir, out_dir)
    first_rebuild = run_sql(rebuild_sql, data_dir)
    add_file(data_dir, feed, tables[feed][50:])
    with stop_at_merge("corrections"):
        job(spark, data_dir, out_dir)
    return job(spark, data_dir, out_dir), first_rebuild, run_sql(rebuild_sql, data_dir)


@pytest.mark.parametrize(
    ("job", "feed", "rebuild"),
    [
        (
            corrections.fleet_snapshot_merge,
            "maintenance_updates",
            corrections_sql.FLEET_SNAPSHOT_MERGE,
        ),
        (
            corrections.route_profitability_refresh,
            "finance_updates",
            corrections_sql.ROUTE_PROFITABILITY_REFRESH,
        ),
    ],
    ids=["vehicles", "routes"],
)
def test_second_batch_is_applied_exactly_once_after_failure(
    spark, tmp_path, job, feed, rebuild
):
    result_df, _, expected = run_incremental_and_rebuilds(
        spark, tmp_path, job, feed, rebuild
    )
    assert_same_rows(result_df, expected)


def test_successive_backfills_match_rebuild_and_flag_all_affected_dates(
    spark, tmp_path
):
    job = corrections.daily_demand_backfill
    rebuild_sql = corrections_sql.DAILY_DEMAND_BACKFILL
    result_df, first_rebuild, final_rebuild = run_incremental_and_rebuilds(
        spark, tmp_path, job, "trip_updates", rebuild_sql
    )
    affected_dates = {
        row["date"]
        for row in [*first_rebuild.to_pylist(), *final_rebuild.to_pylist()]
        if row["refreshed"]
    }
    refreshed_flags = [
        row["date"] in affected_dates for row in final_rebuild.to_pylist()
    ]
    assert_same_rows(
        result_df,
        final_rebuild.drop_columns("refreshed").append_column(
            "refreshed", [refreshed_flags]
        ),
    )


def test_backfill_is_idempotent_and_writes_only_affected_dates(spark, tmp_path):
    base_trip = {
        "route_id": "R",
        "route_name": "r",
        "departure_slot": "Dawn",
        "tickets_sold": 10,
    }
    data_dir = write_tables(
        tmp_path / "data",
        trips=[base_trip | {"date": day(n)} for n in (1, 2, 3)],
        trip_updates=[update(1, **base_trip, operational_id=1, date=day(2))],
    )
    for _ in range(2):
        demand_df = corrections.daily_demand_backfill(spark, data_dir, str(tmp_path))
        daily_rows = sorted(
            demand_df.select("date", "tickets_sold", "refreshed").collect()
        )
        assert daily_rows == [(day(2), 20, True), (day(3), 10, False)]
    (changes_path,) = tmp_path.glob("daily_demand/summary/*-changes")
    assert set(pq.read_table(changes_path)["date"].to_pylist()) == {day(1), day(2)}


def test_single_row_correction_avoids_full_scan(
    spark, larger_dir, tmp_path, monkeypatch
):
    trips = read_rows(larger_dir, "trips")
    data_dir = write_tables(tmp_path / "data", trips=trips)
    corrections.daily_demand_backfill(spark, data_dir, str(tmp_path))
    add_file(
        data_dir, "trip_updates", [update(1, **trips[100] | {"tickets_sold": 999})]
    )
    original_scan = StoredTable._scan
    scanned_paths = []
    monkeypatch.setattr(
        StoredTable,
        "_scan",
        lambda table, paths, schema: scanned_paths.extend(paths)
        or original_scan(table, paths, schema),
    )
    with plans_run(spark) as plans:
        demand_df = corrections.daily_demand_backfill(spark, data_dir, str(tmp_path))
    assert "/trips.parquet" not in "".join(plans)
    scanned_row_count = sum(
        pq.read_table(path).num_rows
        for path in scanned_paths
        if "/summary/" not in path
    )
    assert 0 < scanned_row_count < len(trips) / 5
    assert_same_rows(
        demand_df, run_sql(corrections_sql.DAILY_DEMAND_BACKFILL, data_dir)
    )


def test_superseded_update_from_failed_run_leaves_no_stale_rows(spark, tmp_path):
    trip = {
        "operational_id": 1,
        "route_id": "R",
        "route_name": "r",
        "departure_slot": "Dawn",
    }
    data_dir = write_tables(
        tmp_path / "data", trips=[trip], trip_updates=[update(1, **trip, date=day(2))]
    )
    with stop_at_merge("corrections"):
        corrections.daily_demand_backfill(spark, data_dir, str(tmp_path))
    add_file(data_dir, "trip_updates", [update(2, **trip, date=day(3))])
    demand_df = corrections.daily_demand_backfill(spark, data_dir, str(tmp_path))
    assert demand_df.select("date", "trip_count").collect() == [(day(3), 1)]


def test_fleet_snapshot_merge_classifies_every_change_type(spark, tmp_path):
    inspections = [
        ("kept", 1),
        ("corrected", 1),
        ("removed", 1),
        ("replaced", 5),
        ("replaced", 9),
    ]
    data_dir = write_tables(
        tmp_path,
        maintenance=[
            {"fleet_id": fleet_id, "date": day(n)} for fleet_id, n in inspections
        ],
        maintenance_updates=[
            update(1, maintenance_id=2, fleet_id="corrected", date=day(1)),
            update(2, maintenance_id=3, fleet_id="added", date=day(1)),
            update(3, maintenance_id=5, fleet_id="replaced", date=day(2)),
        ],
    )
    vehicles = corrections.fleet_snapshot_merge(spark, data_dir).collect()
    assert len(vehicles) == 5 and all(
        row.change_type == row.fleet_id for row in vehicles
    )


def test_upsert_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    trips_df = read_table(spark, awkward_dir, TRIPS)
    updates = read_rows(awkward_dir, "trip_updates")
    updates_desc = sorted(updates, key=lambda row: row["changed_at"], reverse=True)
    for batch in (updates_desc[30:60], updates_desc[:30], updates_desc[20:]):
        table = corrections.upsert(
            trips_df,
            make_dataframe(spark, TRIP_UPDATES, batch),
            "operational_id",
            str(tmp_path),
        )
    merged_df = (
        table.read().drop("changed_at").withColumnRenamed("update_id", "last_update_id")
    )
    assert_same_rows(merged_df, run_sql(corrections_sql.UPSERT_TRIPS, awkward_dir))
    quarantine_df = StoredTable(
        spark, f"{tmp_path}/quarantine", TRIP_UPDATES.schema, ["update_id"]
    ).read()
    invalid_updates_sql = "SELECT DISTINCT * FROM trip_updates WHERE operational_id IS NULL OR date IS NULL"
    assert_same_rows(quarantine_df, run_sql(invalid_updates_sql, awkward_dir))
