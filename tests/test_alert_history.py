"""Tests for alert history against alert snapshots recomputed for each day."""

from datetime import timedelta

from coachline.plans.maintenance import alerts_sql
from coachline.plans.maintenance.alert_spells import (
    alert_history,
    compute_alert_intervals,
)
from coachline.plans.maintenance.alerts import ENTITY_KEYS
from coachline.sources.schemas import MAINTENANCE
from tests.support import (
    add_file,
    day,
    make_dataframe,
    read_rows,
    collect_rows,
    run_sql,
)


def test_open_alerts_match_daily_snapshots(spark, awkward_dir, tmp_path):
    records = read_rows(awkward_dir, "maintenance")
    history = collect_rows(alert_history(spark, awkward_dir))

    def normalize_alerts(rows):
        return sorted(
            repr([row[name] for name in (*ENTITY_KEYS, "alert_level")]) for row in rows
        )

    for as_of_date in {record["date"] for record in records}:
        add_file(
            tmp_path / str(as_of_date),
            "maintenance",
            [record for record in records if record["date"] <= as_of_date],
        )
        expected_alerts = run_sql(
            alerts_sql.SPAREPART_KIR_ALERTS, tmp_path / str(as_of_date)
        ).to_pylist()
        open_alerts = [
            row
            for row in history
            if timedelta(0)
            <= as_of_date - row["opened_on"]
            < timedelta(row["days_open"])
        ]
        assert normalize_alerts(open_alerts) == normalize_alerts(expected_alerts)


def test_certificate_alert_opens_escalates_closes_and_reopens(spark):
    inspections = [(1, 90), (3, 30), (4, 29), (6, 20), (6, 0), (9, 365), (12, 5)]
    rows = [
        {
            "fleet_id": "V",
            "date": day(n),
            "kir_status": "Aktif",
            "days_to_kir_expiry": days_to_expiry,
        }
        for n, days_to_expiry in inspections
    ]
    history_df = compute_alert_intervals(
        make_dataframe(spark, MAINTENANCE, [*rows, {"date": day(20)}])
    ).orderBy("opened_on")
    assert history_df.drop(*ENTITY_KEYS).collect() == [
        ("Due <= 30 Days", day(3), day(6), 3, 2),
        ("Expired/Invalid", day(6), day(9), 3, 2),
        ("Due <= 30 Days", day(12), None, 9, 1),
    ]
