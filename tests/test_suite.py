"""End-to-end tests for the dashboard report suite, from input files to CSV exports."""

import csv
from pathlib import Path

import pandas as pd
import pytest

from coachline.plans import suite
from coachline.plans.finance import budget_sql, routes_sql, settlements_sql
from coachline.plans.maintenance import alerts_sql, health_sql, service_sql
from coachline.plans.operations import delays_sql, feedback_sql, forecast, forecast_sql
from coachline.sources.schemas import FINANCE
from coachline.sources.violations import InvalidInput
from tests.support import (
    add_file,
    make_dataframe,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)

# Reference SQL and sort keys for each export. A leading minus means descending.
REPORTS = {
    "I1_1_forecast_demand": (
        forecast_sql.FORECAST_DEMAND_RULES,
        "forecast_date route_id departure_slot",
    ),
    "I1_2_delay_risk": (delays_sql.DELAY_RISK_RULES, "risk_rank"),
    "I1_3_feedback_clusters": (feedback_sql.FEEDBACK_CLUSTERS_RULES, "-feedback_count"),
    "I2_1_fleet_health": (health_sql.FLEET_HEALTH_RULES, "-risk_score health_score"),
    "I2_2_service_priority": (service_sql.SERVICE_PRIORITY, "-service_priority_score"),
    "I2_3_sparepart_kir_alerts": (
        alerts_sql.SPAREPART_KIR_ALERTS,
        "-alert_type alert_level -critical_records",
    ),
    "I3_1_settlement_recon": (
        settlements_sql.SETTLEMENT_RECON,
        "-avg_abs_settlement_diff",
    ),
    "I3_2_route_profitability": (routes_sql.ROUTE_PROFITABILITY, "-net_profit"),
    "I3_3_budget_anomalies": (
        budget_sql.BUDGET_ANOMALIES_RULES,
        "anomaly_flag -avg_budget_usage_pct",
    ),
}


def read_export(out_dir, name, folder="dashboard"):
    """Read a CSV export as a list of dicts with string values, in file order."""
    rows = []
    for part_file in sorted(Path(out_dir, folder, f"{name}.csv").glob("*.csv")):
        with open(part_file, newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_manifest(out_dir, folder="dashboard"):
    return {
        row["item"]: row["value"] for row in read_export(out_dir, "manifest", folder)
    }


@pytest.fixture(scope="module")
def rules_run(spark, sample_dir, tmp_path_factory):
    """Run the rule-based suite with multi-file exports, overwriting partial output from an interrupted run."""
    out_dir = tmp_path_factory.mktemp("rules")
    stale_dir = out_dir / "dashboard" / "I1_2_delay_risk.csv"
    stale_dir.mkdir(parents=True)
    (stale_dir / "part-stale.csv").write_text("route_id\nhalf writ")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    overview = collect_rows(suite.report_suite_rules(session, sample_dir, str(out_dir)))
    return out_dir, {row["report_name"]: row for row in overview}


@pytest.mark.parametrize("name", REPORTS)
def test_report_export_is_complete_and_sorted(rules_run, sample_dir, name):
    (out_dir, overview), (sql, sort_order) = rules_run, REPORTS[name]
    actual = pd.DataFrame(read_export(out_dir, name))
    expected = run_sql(sql, sample_dir).to_pandas()
    assert actual.columns.tolist() == expected.columns.tolist()
    assert (
        actual.shape
        == expected.shape
        == (overview[name]["row_count"], overview[name]["column_count"])
    )
    sort_keys = {key.lstrip("-"): not key.startswith("-") for key in sort_order.split()}
    expected = expected.sort_values(list(sort_keys), ascending=list(sort_keys.values()))
    for key in sort_keys:
        if pd.api.types.is_numeric_dtype(expected[key]):
            assert pd.to_numeric(actual[key]).tolist() == pytest.approx(
                expected[key].tolist(), nan_ok=True
            )
        else:
            assert actual[key].tolist() == expected[key].astype(str).tolist()


def test_headline_metrics_count_flagged_rows(rules_run, sample_dir):
    out_dir, overview = rules_run

    def count_matching(name, column, value):
        return run_sql(REPORTS[name][0], sample_dir)[column].to_pylist().count(value)

    expected_counts = [
        count_matching("I2_2_service_priority", "service_priority_python", "High"),
        count_matching("I2_3_sparepart_kir_alerts", "alert_level", "Critical"),
        sum(
            (row["settlement_status"] or "").lower() != "cocok"
            for row in read_rows(sample_dir, "finance")
        ),
        count_matching("I3_2_route_profitability", "profitability_status", "Rugi"),
        count_matching("I3_3_budget_anomalies", "anomaly_flag", "Anomaly"),
    ]
    assert [overview[name]["metric_value"] for name in REPORTS] == [
        None
    ] * 4 + expected_counts
    exported_metrics = [
        row["metric_value"] for row in read_export(out_dir, "model_metrics")
    ]
    assert exported_metrics == ["Not available"] * 4 + [str(n) for n in expected_counts]


def test_manifest_records_run_metadata(rules_run, sample_dir):
    manifest = read_manifest(rules_run[0])
    expected = {
        "source_dataset": sample_dir,
        "forecast_horizon_days": "7",
        "method": "rules",
        "status": "complete",
    }
    assert expected.items() <= manifest.items() and pd.Timestamp(
        manifest["generated_at"]
    )
    assert all(Path(manifest[f"csv_{name}"], "_SUCCESS").exists() for name in REPORTS)


def test_model_run_reports_evaluation_metrics(spark, sample_dir, tmp_path):
    overview = collect_rows(suite.report_suite(spark, sample_dir, str(tmp_path)))
    assert [row["info_code"] for row in overview if row["used_model"]] == [
        "I1.1",
        "I1.2",
        "I1.3",
        "I2.1",
        "I3.3",
    ]
    assert all(
        row["row_count"] == len(read_export(tmp_path, row["report_name"])) > 0
        for row in overview
    )
    metrics = [
        row["metric_value"]
        for row in collect_rows(suite.model_metrics(spark, sample_dir))
    ]
    assert metrics == [
        float(row["metric_value"]) for row in read_export(tmp_path, "model_metrics")
    ]
    assert metrics[0] == round(
        forecast.holdout_backtest(spark, sample_dir).toPandas().series_mape.mean(), 4
    )


def test_invalid_input_writes_nothing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        trips=[{"date": None}],
        finance=[{"finance_id": 1}, {"finance_id": 1}],
    )
    with pytest.raises(InvalidInput, match="(?s)bad_date.*duplicate_id"):
        suite.report_suite(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_department_run_requires_only_its_table_and_exports_empty_reports(
    spark, tmp_path
):
    add_file(tmp_path / "data", "finance", [])
    overview = suite.report_suite(
        spark, str(tmp_path / "data"), str(tmp_path), department="finance"
    )
    assert overview.select("info_code", "row_count").collect() == [
        ("I3.1", 0),
        ("I3.2", 0),
        ("I3.3", 0),
    ]
    (part_file,) = tmp_path.glob("dashboard_finance/I3_2_route_profitability.csv/*.csv")
    assert part_file.read_text().startswith("route_id,route_name,")


@pytest.mark.parametrize("kept", [False, True])
def test_settlements_with_null_channel_or_status_count_only_in_headline_metric(
    spark, kept
):
    non_null_keys = [
        ("Web", "Beda"),
        ("Web", "Beda"),
        ("Web", "COCOK"),
        ("Web", ""),
        ("", "Beda"),
    ]
    null_keys = [("Web", None), (None, "Beda"), (None, "Cocok"), (None, None)]
    records = [
        {
            "finance_id": 1,
            "sales_channel": channel,
            "settlement_status": status,
            "settlement_diff": diff,
        }
        for group_keys, diff in ((non_null_keys, 5), (null_keys, -(2**63)))
        for channel, status in group_keys
    ]
    report = suite.SettlementRecon(make_dataframe(spark, FINANCE, records))
    report_df = report.keep_table() if kept else report.table
    diffs = report_df.select(*report.key, "total_settlement_diff").collect()
    assert diffs == [
        ("", "Beda", 5),
        ("Web", "", 5),
        ("Web", "Beda", 10),
        ("Web", "COCOK", 5),
    ]
    assert (report.table_rows, report.headline().value) == (4, 7)


def test_failed_run_leaves_manifest_status_running(
    spark, empty_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(suite.SettlementRecon, "build", lambda report: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        suite.report_suite_rules(spark, empty_dir, str(tmp_path), department="finance")
    assert read_manifest(tmp_path, "dashboard_finance")["status"] == "running"
