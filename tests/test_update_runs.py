"""Test the dashboard refresh and per-depot reports against reference tables built in Python and reports in SQL."""

import csv
import re
from collections import Counter
from operator import itemgetter
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coachline.execution import run_concurrently
from coachline.plans import depots, refresh
from coachline.plans.finance import budget_sql, routes_sql, settlements_sql
from coachline.plans.intake import sheets_sql
from coachline.plans.maintenance import alerts_sql, health_sql, service_sql
from coachline.plans.operations import delays_sql, feedback_sql, forecast_sql
from coachline.plans.suite import REPORTS
from coachline.sources.schemas import RECORD_TABLES, UPDATE_FEEDS
from coachline.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    plans_run,
    read_rows,
    run_sql,
    settings,
    write_tables,
)

REPORT_SQL = {
    "I1.1": forecast_sql.FORECAST_DEMAND_RULES,
    "I1.2": delays_sql.DELAY_RISK_RULES,
    "I1.3": feedback_sql.FEEDBACK_CLUSTERS_RULES,
    "I2.1": health_sql.FLEET_HEALTH_RULES,
    "I2.2": service_sql.SERVICE_PRIORITY,
    "I2.3": alerts_sql.SPAREPART_KIR_ALERTS,
    "I3.1": settlements_sql.SETTLEMENT_RECON,
    "I3.2": routes_sql.ROUTE_PROFITABILITY,
    "I3.3": budget_sql.BUDGET_ANOMALIES_RULES,
}
METRIC_FILTERS = {
    "I2.2": ("service_priority_python", "High"),
    "I2.3": ("alert_level", "Critical"),
    "I3.2": ("profitability_status", "Rugi"),
    "I3.3": ("anomaly_flag", "Anomaly"),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write edge-case tables where stored rows, sheets and updates share ids, and workbooks span multiple depots."""
    tables = generate_edge_case_tables(seed=2)
    for table, feed in UPDATE_FEEDS.items():
        for record_id, record in enumerate(tables[table.name][:8]):
            record[table.id_column] = record_id
        for update in tables[feed.name]:
            if update["update_id"] < 12:
                update[table.id_column] = 6 + update["update_id"] % 4
    for sheet in tables["sheet_headers"]:
        sheet["depot"] = (
            "Rejected"
            if sheet["workbook_id"] == 1
            else ["North", "north", None][sheet["sheet_id"] % 3]
        )
        if sheet["workbook_id"] == 1:
            sheet["sheet_name"] = "notes"
    return write_tables(tmp_path_factory.mktemp("deliveries"), **tables)


def get_first_delivered_records(data_dir, table, workbook_ids=None):
    rejected_ids = set(
        run_sql(sheets_sql.VALIDATE_INPUT, data_dir)["workbook_id"].to_pylist()
    )
    rows = run_sql(
        f"WITH {sheets_sql.SHEET_RECORDS_CTES} FROM typed_{table.name}", data_dir
    ).to_pylist()
    latest_first = sorted(
        rows, key=itemgetter("received_at", "sheet_id", "row_no"), reverse=True
    )
    valid_rows = [
        row
        for row in latest_first
        if row["workbook_id"] not in rejected_ids and row[table.id_column] is not None
    ]
    return {
        row[table.id_column]: row
        for row in valid_rows
        if workbook_ids is None or row["workbook_id"] in workbook_ids
    }


def get_expected_report_and_metric(report_cls, data_dir):
    rows = run_sql(REPORT_SQL[report_cls.code], data_dir).to_pylist()
    if report_cls.code == "I3.1":
        return rows, sum(
            (row["settlement_status"] or "").lower() != "cocok"
            for row in read_rows(data_dir, "finance")
        )
    return rows, (
        sum(METRIC_FILTERS[report_cls.code] in row.items() for row in rows)
        if report_cls.code in METRIC_FILTERS
        else None
    )


def read_export(folder, name):
    rows = []
    for part_file in sorted((folder / f"{name}.csv").glob("*.csv")):
        with open(part_file, newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_refresh_rerun_after_failure_reports_on_merged_tables(
    spark, data_dir, tmp_path
):
    merged = {}
    for table, feed in UPDATE_FEEDS.items():
        updates = sorted(
            read_rows(data_dir, feed.name), key=itemgetter("changed_at", "update_id")
        )
        versions = [
            row | {"origin": "stored"} for row in read_rows(data_dir, table.name)
        ]
        versions += [
            row | {"origin": "sheet"}
            for row in get_first_delivered_records(data_dir, table).values()
        ]
        versions += [
            row | {"origin": "update"}
            for row in updates
            if None not in (row[table.id_column], row["date"])
        ]
        merged[table.name] = list(
            {row[table.id_column]: row for row in versions}.values()
        )
    merged_dir = write_tables(tmp_path / "expected", **merged)

    with patch.object(refresh, "run_suite", side_effect=OSError), pytest.raises(
        OSError
    ):
        refresh.dashboard_refresh(spark, data_dir, str(tmp_path))
    with settings(spark, NO_BROADCAST_CONF):
        overview = refresh.dashboard_refresh(spark, data_dir, str(tmp_path)).collect()

    for report_cls, row in zip(REPORTS, overview, strict=True):
        (after, metric), (before, previous_metric) = (
            get_expected_report_and_metric(report_cls, snapshot)
            for snapshot in (merged_dir, data_dir)
        )
        new_keys, old_keys = (
            set(map(itemgetter(*report_cls.key), snapshot))
            for snapshot in (after, before)
        )
        origin_counts = Counter(
            record["origin"] for record in merged[report_cls.source.name]
        )
        assert row[:4] == (
            report_cls.code,
            origin_counts.total(),
            origin_counts["update"],
            origin_counts["sheet"],
        )
        assert row[4:] == (
            len(after),
            len(before),
            len(new_keys - old_keys),
            len(old_keys - new_keys),
            metric,
            previous_metric,
        )
        name = f"{report_cls.code.replace('.', '_')}_{report_cls.title}"
        assert len(read_export(tmp_path / "refresh/dashboard", name)) == len(after)
        assert len(read_export(tmp_path / "refresh/changes", name)) == len(
            new_keys ^ old_keys
        )
    invalid_updates = [
        row
        for row in read_rows(data_dir, "trip_updates")
        if None in (row["operational_id"], row["date"])
    ]
    reasons = {
        row["update_id"]: "bad_id" if row["operational_id"] is None else "bad_date"
        for row in invalid_updates
    }
    quarantined_rows = read_rows(tmp_path / "refresh/set_aside", "trips")
    assert sorted(map(itemgetter("update_id", "reason"), quarantined_rows)) == sorted(
        reasons.items()
    )


def test_refresh_computes_counts_without_extra_scans(spark, data_dir, tmp_path):
    with plans_run(spark) as plans:
        refresh.dashboard_refresh(spark, data_dir, str(tmp_path))
    assert not re.search("ReadSchema: .*origin:", "".join(plans))
    assert sum(
        bool(re.search(r"Left keys \[1\]: \[_key#", plan)) for plan in plans
    ) == len(REPORTS)
    # Expect five scans: the merge or input validation, settlements, routes, budget baseline and budget scores.
    for folder in (data_dir, tmp_path / "refresh/tables"):
        assert (
            len(re.findall(f"Location: .*{folder}/finance.parquet", "".join(plans)))
            == 5
        )


def test_refresh_returns_zero_counts_for_empty_tables(spark, empty_dir, tmp_path):
    metrics = dict.fromkeys([*METRIC_FILTERS, "I3.1"], 0)
    expected = [
        (report_cls.code, *[0] * 7, *[metrics.get(report_cls.code)] * 2)
        for report_cls in REPORTS
    ]
    assert (
        refresh.dashboard_refresh(spark, empty_dir, str(tmp_path)).collect() == expected
    )


def test_depot_reports_use_only_their_own_valid_workbooks(spark, data_dir, tmp_path):
    sheets = sorted(
        read_rows(data_dir, "sheet_headers"), key=itemgetter("sheet_id"), reverse=True
    )
    depot_by_workbook = {sheet["workbook_id"]: sheet["depot"] for sheet in sheets}
    rejected_ids = set(
        run_sql(sheets_sql.VALIDATE_INPUT, data_dir)["workbook_id"].to_pylist()
    )
    expected = []
    for index, depot in enumerate(["North", "north", None, "Rejected"]):
        workbook_ids = {
            workbook_id
            for workbook_id, source_depot in depot_by_workbook.items()
            if source_depot == depot
        }
        tables = {
            table.name: list(
                get_first_delivered_records(data_dir, table, workbook_ids).values()
            )
            for table in RECORD_TABLES
        }
        depot_dir = write_tables(tmp_path / f"depot{index}", **tables)
        for report_cls in REPORTS:
            rows, metric = get_expected_report_and_metric(report_cls, depot_dir)
            counts = (
                len(workbook_ids),
                len(workbook_ids & rejected_ids),
                len(tables[report_cls.source.name]),
                len(rows),
            )
            expected.append((depot, report_cls.code, *counts, metric))
    assert Counter(
        map(tuple, depots.depot_reports(spark, data_dir, str(tmp_path)).collect())
    ) == Counter(expected)
    route_counts = Counter(
        row["depot"] or None
        for row in read_export(tmp_path / "depots", "I3_2_route_profitability")
    )
    assert route_counts == Counter(
        {row[0]: row[5] for row in expected if row[1] == "I3.2"}
    )
    metrics = [
        row["metric_value"] for row in read_export(tmp_path / "depots", "model_metrics")
    ]
    assert (len(metrics), metrics.count("Not available")) == (36, 16)


def test_grouped_report_matches_separate_report_per_group(spark, awkward_dir, tmp_path):
    def build_report_task(report_cls):
        group = F.pmod(report_cls.source.id_column, F.lit(3))
        records = read_table(spark, awkward_dir, report_cls.source).withColumn(
            "group", group
        )
        return lambda: report_cls(
            records, use_models=False, within=["group"]
        ).table.toArrow()

    with settings(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        reports = run_concurrently(
            spark, [build_report_task(report_cls) for report_cls in REPORTS]
        )
    for group in range(3):
        group_tables = {
            table.name: [
                row
                for row in read_rows(awkward_dir, table.name)
                if row[table.id_column] % 3 == group
            ]
            for table in RECORD_TABLES
        }
        group_dir = write_tables(tmp_path / str(group), **group_tables)
        for report_cls, report in zip(REPORTS, reports, strict=True):
            rows = report.filter(
                pa.array(report["group"].to_numpy() == group)
            ).drop_columns("group")
            assert_same_rows(rows, run_sql(REPORT_SQL[report_cls.code], group_dir))
