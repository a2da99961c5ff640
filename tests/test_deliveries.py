"""Tests for per-report delivery validation and CSV ingestion. The malformed text and IDs are synthetic."""

import csv
import math
from datetime import datetime

import pytest

from coachline.operators.profiling import profile_columns
from coachline.plans.finance import routes_sql
from coachline.plans.intake import delivery, readiness
from coachline.plans.suite import get_report_class
from coachline.sources.csv import write_export
from coachline.sources.schemas import FINANCE, RECORD_TABLES, TRIPS
from coachline.sources.tables import read_table
from coachline.sources.violations import InvalidInput, Violation
from tests.support import (
    add_file,
    assert_same_rows,
    day,
    make_dataframe,
    plans_run,
    read_rows,
    run_sql,
    write_tables,
)

EDGE_CASE_TEXTS = [
    " a ",
    "  ",
    'say "hi", \\',
    '\\"',
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "#x",
    "NULL",
    "座位👍",
    "\t",
]


def write_csv(folder, name, header, rows):
    with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])


def test_readiness_distinguishes_missing_columns_invalid_ids_and_duplicate_ids(
    spark, tmp_path
):
    base_header = {"workbook_id": 1, "received_at": datetime(2024, 9, 1)}
    headers = [
        base_header
        | {
            "sheet_id": 1,
            "sheet_name": "finance",
            "column_names": [*FINANCE.required, None],
        },
        base_header
        | {"sheet_id": 2, "sheet_name": "trips", "column_names": TRIPS.columns},
        base_header
        | {"sheet_id": 3, "sheet_name": "trips", "column_names": TRIPS.columns[2:]},
    ]
    ids = ["OP-001", "OP-001", "7", " 7.0", " ", None, "8"]
    rows = [
        {"sheet_id": s, "row_no": n, "cells": [raw_id, "2024/01/01"]}
        for s in (2, 3)
        for n, raw_id in enumerate(ids)
    ]
    rows.append({"sheet_id": 2, "row_no": 9, "cells": ["9"]})
    data_dir = write_tables(tmp_path, sheet_headers=headers, sheet_rows=rows)
    actual = {
        row[1:3]: row[3:]
        for row in readiness.report_readiness(spark, data_dir).collect()
    }
    assert len(actual) == 12
    assert actual["I1.1", 2] == ([], 1, 2, 2, False)
    assert actual["I1.1", 3] == (["date", "operational_id"], 0, 0, 0, False)
    assert actual["I3.1", 1] == ([], 0, 0, 0, True)
    assert actual["I3.2", 1] == (["break_even_load_factor"], 0, 0, 0, False)
    assert [len(actual[code, None][0]) for code in ("I2.1", "I2.2", "I2.3")] == [
        27,
        23,
        23,
    ]
    assert readiness.report_readiness(spark, data_dir, "I3.1").collect() == [
        (1, "I3.1", 1, [], 0, 0, 0, True)
    ]


def test_validates_single_table_for_single_report(spark):
    finance = make_dataframe(spark, FINANCE, [{}]).drop("break_even_load_factor")
    assert (
        readiness.validate_report_input(finance, get_report_class("settlement_recon"))
        == []
    )
    expected_violation = Violation(
        "finance", "missing_column", "break_even_load_factor"
    )
    assert readiness.validate_report_input(finance, get_report_class("I3.2")) == [
        expected_violation
    ]


@pytest.mark.parametrize(
    "texts",
    [
        EDGE_CASE_TEXTS,
        [text for text in EDGE_CASE_TEXTS if text.splitlines() == [text]],
    ],
)
def test_csv_round_trip_preserves_text(spark, tmp_path, texts):
    trips = [
        {"feedback_text_clean": text, "occupancy_rate": math.inf, "demand_index": 1e-7}
        for text in [*texts, ""]
    ]
    for table in RECORD_TABLES:
        write_export(
            make_dataframe(spark, table, trips if table is TRIPS else []),
            str(tmp_path),
            table.name,
        )
    assert delivery.store_delivery(spark, str(tmp_path), str(tmp_path)).count() == 71
    stored = sorted(
        read_rows(tmp_path / "stored_delivery", "trips"),
        key=lambda row: row["operational_id"],
    )
    assert [row["feedback_text_clean"] for row in stored] == [*texts, None]
    assert {
        (row["date"], row["occupancy_rate"], row["demand_index"]) for row in stored
    } == {(day(1), None, 1e-7)}


def test_csv_ingestion_writes_only_target_tables(spark, tmp_path):
    for table in RECORD_TABLES:
        write_export(make_dataframe(spark, table, [{}, {}]), str(tmp_path), table.name)
    with plans_run(spark) as plans:
        delivery.store_delivery(spark, str(tmp_path), str(tmp_path))
    write_plans = [
        plan for plan in plans if "InsertIntoHadoopFsRelationCommand" in plan
    ]
    assert ["/stored_delivery/" in plan for plan in write_plans] == [True] * 3


def test_header_mismatch_leaves_stored_tables_unchanged(spark, tmp_path):
    for table in RECORD_TABLES:
        write_export(make_dataframe(spark, table, [{}]), str(tmp_path), table.name)
    delivery.store_delivery(spark, str(tmp_path), str(tmp_path))
    write_csv(
        tmp_path / "trips.csv",
        "more",
        [*TRIPS.columns[:2], *reversed(TRIPS.columns[2:])],
        [[2, day(1)]],
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        delivery.store_delivery(spark, str(tmp_path), str(tmp_path))
    assert [
        row["operational_id"]
        for row in read_rows(tmp_path / "stored_delivery", "trips")
    ] == [1]


def test_invalid_delivery_reports_all_violations_and_writes_nothing(spark, tmp_path):
    rows = [["2024-01-01", "OP-001"], ["2024-02-30", "OP-001"], ["2024-01-01", " "]]
    write_csv(
        tmp_path, "trips", ["date", "operational_id", *list(TRIPS.required)[3:]], rows
    )
    with pytest.raises(InvalidInput) as exc_info:
        delivery.store_delivery(spark, str(tmp_path), str(tmp_path))
    assert list(map(str, exc_info.value.violations)) == [
        "trips: missing_column route_id",
        "trips: bad_date date (1 rows)",
        "trips: bad_id operational_id (2 rows)",
        "maintenance: missing_table",
        "finance: missing_table",
    ]
    assert not (tmp_path / "stored_delivery").exists()


def test_duplicate_csv_columns_resolve_to_first_case_sensitive_match(spark, tmp_path):
    other_columns = list(FINANCE.required)[3:]
    header = [
        "ROUTE_ID",
        "finance_id",
        "date",
        "route_id",
        "route_id",
        "",
        "a.b",
        *other_columns,
    ]
    write_csv(
        tmp_path, "finance", header, [["upper", "1", "2024/01/01", "first", "second"]]
    )
    assert read_table(spark, str(tmp_path), FINANCE).first()[:3] == (1, day(1), "first")


def test_report_runs_from_csv_of_its_source_table_only(spark, sample_dir, tmp_path):
    finance = read_table(spark, sample_dir, FINANCE)
    write_export(
        finance.selectExpr("'x' AS extra", *reversed(finance.columns)),
        str(tmp_path),
        "finance",
    )
    expected = run_sql(routes_sql.ROUTE_PROFITABILITY, sample_dir)
    assert_same_rows(
        delivery.checked_report(spark, str(tmp_path), "route_profitability"), expected
    )


def test_profile_scans_once_and_includes_nulls_and_duplicate_ids(spark, tmp_path):
    for route in ("R1", "R1", "", None):
        add_file(tmp_path, "finance", [{"finance_id": 7, "route_id": route}])
    with plans_run(spark) as plans:
        profile = profile_columns(read_table(spark, str(tmp_path), FINANCE)).collect()
    assert "".join(plans).count("ReadSchema:") == 1
    assert {
        ("finance_id", 4, 0, 1, None),
        ("route_id", 4, 1, 2, 4),
        ("route_name", 4, 4, 0, 0),
    } < set(profile)


def test_profile_compares_strings_exactly_and_numbers_by_value(spark):
    df = spark.createDataFrame(
        [("a", 0.0), ("a", -0.0), ("A👍", None), (None, None)], "text string, x double"
    )
    assert sorted(profile_columns(df).collect()) == [
        ("text", 4, 1, 2, 4),
        ("x", 4, 2, 1, None),
    ]
