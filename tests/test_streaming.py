"""Streaming jobs resume from their checkpoints and match the batch result over the same input."""

from bisect import bisect_left

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coachline.execution import OUTPUT_DIR_KEY
from coachline.plans.operations import delay_model
from coachline.sources.schemas import MAINTENANCE, RECORD_TABLES
from coachline.sources.stored import StoredTable
from coachline.sources.tables import stream_table
from coachline.streaming import ingest, results_sql, scoring, totals
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_same_rows,
    day,
    read_rows,
    collect_rows,
    run_sql,
    settings,
    stop_at_merge,
    update,
    write_tables,
)


class TwoBatchSource:
    """Test input in which the ``feed`` table is written in two batches."""

    def __init__(self, folder, feed):
        tables = generate_edge_case_tables(seed=3)
        self.feed = feed
        self.second_half = tables[feed][1::2]
        self.data_dir = write_tables(
            folder / "data", **tables | {feed: tables[feed][::2]}
        )
        self.folders = (self.data_dir, str(folder / "out"))

    def send_the_rest(self):
        add_file(self.data_dir, self.feed, self.second_half)


@pytest.mark.parametrize(
    ("job", "feed", "stopped_table", "batch_result"),
    [
        (totals.stream_daily_demand, "trips", "table", results_sql.STREAM_DAILY_DEMAND),
        (
            totals.stream_vehicle_alerts,
            "maintenance",
            "table",
            results_sql.STREAM_VEHICLE_ALERTS,
        ),
        (
            totals.stream_settlement_recon,
            "finance_updates",
            "corrections",
            results_sql.STREAM_SETTLEMENT_RECON,
        ),
    ],
    ids=["demand", "vehicles", "settlements"],
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, tmp_path, job, feed, stopped_table, batch_result
):
    source = TwoBatchSource(tmp_path, feed)
    job(spark, *source.folders)
    source.send_the_rest()
    with stop_at_merge(stopped_table, after_writing=True):
        job(spark, *source.folders)
    assert_same_rows(
        job(spark, *source.folders), run_sql(batch_result, source.data_dir)
    )


def test_stream_resumes_from_configured_output_dir(spark, tmp_path):
    source = TwoBatchSource(tmp_path, "maintenance")
    with settings(spark, {OUTPUT_DIR_KEY: str(tmp_path / "out")}):
        totals.stream_vehicle_alerts(spark, source.data_dir)
        source.send_the_rest()
        alerts = totals.stream_vehicle_alerts(spark, source.data_dir)
    assert_same_rows(
        alerts, run_sql(results_sql.STREAM_VEHICLE_ALERTS, source.data_dir)
    )
    assert [
        path.name.split("-")[-1] for path in sorted(tmp_path.glob("out/*/table/*"))
    ] == ["full", "changes"]


def test_micro_batches_match_batch_result_after_compaction(spark, tmp_path):
    records = generate_edge_case_tables(seed=4)["maintenance"]
    data_dir = write_tables(tmp_path / "data")
    for start in range(18):
        add_file(
            data_dir,
            "maintenance",
            [*records[start::18], {"maintenance_id": -1 - start, "fleet_id": "busy"}],
        )
    alerts = totals.aggregate_vehicle_alerts(
        stream_table(spark, data_dir, MAINTENANCE, files_per_batch=1)
    )
    table = totals.upsert_stream_aggregates(alerts, ["fleet_id"], str(tmp_path / "out"))
    assert table.superseded()
    assert_same_rows(table.read(), run_sql(results_sql.STREAM_VEHICLE_ALERTS, data_dir))


def test_vehicle_batch_writes_one_file_per_partition(spark, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    for day_number, partitions in ((1, "5"), (2, "3")):
        add_file(
            data_dir,
            "maintenance",
            [{"fleet_id": f"V{n}", "date": day(day_number)} for n in range(200)],
        )
        with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            alerts = totals.stream_vehicle_alerts(spark, str(data_dir), str(out_dir))
    assert [
        len(list(path.rglob("*.parquet"))) for path in out_dir.glob("*/table/*")
    ] == [5, 5]
    assert_same_rows(alerts, run_sql(results_sql.STREAM_VEHICLE_ALERTS, data_dir))


def test_unaligned_vehicle_table_keeps_its_layout_on_resume(
    spark, tmp_path, monkeypatch
):
    source = TwoBatchSource(tmp_path, "maintenance")
    with monkeypatch.context() as patch:
        patch.setattr(totals, "StoredTable", lambda *args, aligned: StoredTable(*args))
        totals.stream_vehicle_alerts(spark, *source.folders)
    source.send_the_rest()
    alerts = totals.stream_vehicle_alerts(spark, *source.folders)
    assert_same_rows(
        alerts, run_sql(results_sql.STREAM_VEHICLE_ALERTS, source.data_dir)
    )
    version_dirs = sorted(path.name for path in tmp_path.glob("out/*/table/*"))
    assert version_dirs == ["0000000001-of-16-full", "0000000002-of-16-changes"]


def test_vehicle_alerts_drop_null_fleet_ids_and_count_duplicates(spark, tmp_path):
    records = [
        {"maintenance_id": 7, "fleet_id": fleet_id}
        for fleet_id in ("V1", "V1", "", None)
    ]
    assert sorted(
        totals.stream_vehicle_alerts(
            spark, write_tables(tmp_path, maintenance=records)
        ).collect()
    ) == [
        ("", 7, day(1), 1, "Tidak Layak Jalan", "Expired/Invalid"),
        ("V1", 7, day(1), 2, "Tidak Layak Jalan", "Expired/Invalid"),
    ]


def test_replayed_sheet_batch_is_loaded_exactly_once(spark, tmp_path, monkeypatch):
    source = TwoBatchSource(tmp_path, "sheet_rows")
    ingest_batch = ingest.ingest_batch

    def ingest_then_fail(*args):
        ingest_batch(*args)
        raise OSError("power cut")

    ingest.stream_sheet_ingest(spark, *source.folders)
    source.send_the_rest()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(ingest, "ingest_batch", ingest_then_fail)
        ingest.stream_sheet_ingest(spark, *source.folders)
    expected = run_sql(results_sql.STREAM_SHEET_INGEST, source.data_dir)
    assert_same_rows(ingest.stream_sheet_ingest(spark, *source.folders), expected)

    folder = tmp_path / "out" / "live_sheets"
    loaded_count = sum(len(read_rows(folder, table.name)) for table in RECORD_TABLES)
    quarantine = pq.read_table(folder / "quarantine.parquet")
    assert loaded_count == sum(expected["loaded_rows"].to_pylist())
    assert quarantine.num_rows == sum(expected["quarantined_rows"].to_pylist())
    assert set(quarantine["reason"].to_pylist()) == {"bad_id", "bad_date"}


def test_budget_updates_are_scored_once_against_initial_baseline(spark, tmp_path):
    source = TwoBatchSource(tmp_path, "finance_updates")
    scoring.stream_budget_scoring(spark, *source.folders)
    source.send_the_rest()
    expected = run_sql(results_sql.STREAM_BUDGET_SCORING, source.data_dir)
    add_file(source.data_dir, "finance", [{"budget_usage_pct": 1e9}])
    assert_same_rows(scoring.stream_budget_scoring(spark, *source.folders), expected)


def test_trip_updates_are_scored_once_with_saved_model(
    spark, sample_dir, tmp_path, monkeypatch
):
    trips = read_rows(sample_dir, "trips")
    updates = [
        update(update_id, **trip | {"delay_minutes": None})
        for update_id, trip in enumerate(trips)
    ]
    folders = write_tables(
        tmp_path / "data", trips=trips, trip_updates=updates[:900]
    ), str(tmp_path / "out")
    scoring.stream_delay_scoring(spark, *folders)
    add_file(
        folders[0],
        "trip_updates",
        [*updates[800:], update(-1, route_name="a new route")],
    )
    monkeypatch.delattr(scoring, "fit_delay_model")
    scored = collect_rows(scoring.stream_delay_scoring(spark, *folders))

    batch_scores = delay_model.trip_delay_probabilities(spark, sample_dir)
    expected = dict(batch_scores.select("operational_id", "probability").collect())
    actual = {row["operational_id"]: row["probability"] for row in scored}
    assert len(scored) == len(updates) + 1
    assert actual.pop(None) in expected.values()
    assert actual == expected
    for row in scored:
        assert (
            row["risk_category"]
            == ("Low", "Medium", "High")[bisect_left((0.33, 0.66), row["probability"])]
        )


@pytest.mark.parametrize(
    ("job", "feed", "is_empty"),
    [
        (totals.stream_daily_demand, "trips", True),
        (totals.stream_vehicle_alerts, "maintenance", True),
        (totals.stream_settlement_recon, "finance_updates", False),
        (scoring.stream_budget_scoring, "finance_updates", True),
        (ingest.stream_sheet_ingest, "sheet_rows", True),
    ],
)
def test_stream_handles_empty_source_directory(spark, tmp_path, job, feed, is_empty):
    add_file(
        tmp_path, "finance", [{"sales_channel": "Web", "settlement_status": "Cocok"}]
    )
    add_file(tmp_path, "sheet_headers", [])
    (tmp_path / f"{feed}.parquet").mkdir()
    assert job(spark, str(tmp_path)).isEmpty() == is_empty
