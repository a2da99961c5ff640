"""Tests for input loading and validation, CSV exports and stored tables."""

import csv
import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coachline.plans.finance.routes import RouteProfitability, route_profitability
from coachline.plans.maintenance.health import fleet_health_rules
from coachline.plans.operations.forecast import forecast_demand_rules
from coachline.sources.csv import read_export, write_export
from coachline.sources.schemas import FINANCE, MAINTENANCE, TRIPS
from coachline.sources.stored import StoredTable
from coachline.sources.validation import load_validated_tables
from coachline.sources.violations import InvalidInput, Violation
from tests.support import make_arrow_table, assert_same_rows, day


def test_all_violations_are_reported_together(spark, tmp_path):
    trips = make_arrow_table(
        TRIPS, [{"operational_id": None}, {"operational_id": None}, {"date": None}]
    )
    pq.write_table(
        trips.drop_columns(["route_id", "fleet_id"]), tmp_path / "trips.parquet"
    )
    pq.write_table(
        make_arrow_table(FINANCE, [{}, {}]).drop_columns(["date", "finance_id"]),
        tmp_path / "finance.parquet",
    )
    (tmp_path / "maintenance.parquet" / "_temporary").mkdir(parents=True)
    with pytest.raises(
        InvalidInput, match="trips: duplicate_id operational_id"
    ) as exc_info:
        load_validated_tables(spark, str(tmp_path))
    assert exc_info.value.violations == [
        Violation("trips", "missing_column", "fleet_id"),
        Violation("trips", "missing_column", "route_id"),
        Violation("trips", "bad_date", "date", 1),
        Violation("trips", "duplicate_id", "operational_id", 1),
        Violation("maintenance", "missing_table"),
        Violation("finance", "missing_column", "date"),
        Violation("finance", "missing_column", "finance_id"),
    ]


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (fleet_health_rules, MAINTENANCE, "inspection_result"),
        (route_profitability, FINANCE, "profit_margin"),
    ],
)
def test_report_job_rejects_missing_required_column(
    spark, tmp_path, job, table, column
):
    pq.write_table(
        make_arrow_table(table, [{}]).drop_columns(column),
        tmp_path / f"{table.name}.parquet",
    )
    with pytest.raises(InvalidInput) as exc_info:
        job(spark, str(tmp_path))
    assert exc_info.value.violations == [
        Violation(table.name, "missing_column", column)
    ]


def test_report_validates_dataframe_input(spark):
    with pytest.raises(InvalidInput, match="missing_column profit_margin"):
        RouteProfitability(spark.range(1))


def test_report_job_allows_missing_optional_column(spark, tmp_path):
    trips = make_arrow_table(
        TRIPS,
        [
            {
                "route_id": "R",
                "route_name": "r",
                "departure_slot": "Dawn",
                "tickets_sold": 5,
            }
        ],
    )
    pq.write_table(trips.drop_columns("capacity_seats"), tmp_path / "trips.parquet")
    forecast_df = forecast_demand_rules(spark, str(tmp_path))
    assert (
        forecast_df.select("predicted_tickets_sold", "avg_capacity_seats").collect()
        == [(5, None)] * 7
    )


def test_report_job_reads_csv(spark, sample_dir, tmp_path):
    write_export(
        spark.read.parquet(f"{sample_dir}/finance.parquet"), str(tmp_path), "finance"
    )
    assert_same_rows(
        route_profitability(spark, str(tmp_path)),
        route_profitability(spark, sample_dir),
    )


def test_non_numeric_ids_are_reported_as_invalid_not_duplicate(spark, tmp_path):
    trips = make_arrow_table(TRIPS, [{}] * 4).set_column(
        0, "operational_id", [["OP-001", "OP-002", "7", None]]
    )
    pq.write_table(trips, tmp_path / "trips.parquet")
    with pytest.raises(InvalidInput) as exc_info:
        load_validated_tables(spark, str(tmp_path), [TRIPS])
    assert exc_info.value.violations == [
        Violation("trips", "bad_id", "operational_id", 2)
    ]


def test_parquet_with_mismatched_types_and_extra_columns_is_conformed_to_schema(
    spark, tmp_path
):
    columns = {name: [1.0] for name in MAINTENANCE.required} | {
        "date": [datetime(2024, 1, 2, 23, 30)],
        "extra": ["x"],
    }
    pq.write_table(pa.table(columns), tmp_path / "maintenance.parquet")
    loaded_df = load_validated_tables(spark, str(tmp_path), [MAINTENANCE])[
        "maintenance"
    ]
    assert loaded_df.schema.simpleString() == MAINTENANCE.schema.simpleString()
    assert loaded_df.select("maintenance_id", "date", "fleet_type").collect() == [
        (1, day(2), None)
    ]


def test_csv_columns_are_matched_to_schema_by_name(spark, tmp_path):
    with open(tmp_path / "trips.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, sorted(TRIPS.required))
        writer.writeheader()
        writer.writerow(
            {
                "operational_id": "7.0",
                "date": "2024/01/03",
                "tickets_sold": 4,
                "route_name": 'a,\n"b"',
            }
        )
    loaded_df = load_validated_tables(spark, str(tmp_path), [TRIPS])["trips"]
    assert loaded_df.select(
        "operational_id", "date", "tickets_sold", "route_name"
    ).first() == (7, day(3), 4, 'a,\n"b"')


def test_export_round_trips_strings_and_numbers(spark, tmp_path):
    # Synthetic strings that exercise CSV writer edge cases.
    texts = [
        " pad ",
        " ",
        'say "hi"',
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "end\\",
        '\\"',
    ]
    texts += ["#1", "\\N", "é👍", "\ufeffmark", "nul\x00l", "\t", "long " * 20_000]
    doubles = [0.1 + 0.2, 1e-300, 1.7976931348623157e308, 5e-324, -123456789.125]
    rows = [(text, 2**63 - 1 - n, doubles[n % 5], text) for n, text in enumerate(texts)]
    original_df = spark.createDataFrame(
        rows, "first string, whole bigint, real double, last string"
    ).coalesce(1)
    path = write_export(original_df, str(tmp_path), "export")
    assert_same_rows(
        read_export(spark, path, original_df.schema), original_df, tolerance=0
    )
    with open(next(Path(path).glob("*.csv")), newline="", encoding="utf-8") as file:
        header, *csv_rows = csv.reader(file)
    assert header == original_df.columns
    assert [
        (first, int(int_text), float(float_text), last)
        for first, int_text, float_text, last in csv_rows
    ] == rows


def test_export_writes_iso_dates_and_blanks_non_finite_values(spark, tmp_path):
    columns = {
        "day": [day(1)],
        "at": [datetime(2024, 1, 2, 8)],
        "inf": [-math.inf],
        "nan": [math.nan],
        "text": [""],
    }
    write_export(spark.range(9), str(tmp_path), "export")
    path = write_export(
        spark.createDataFrame(pa.table(columns)), str(tmp_path), "export"
    )
    (part_file,) = Path(path).glob("*.csv")
    assert part_file.read_text() == "day,at,inf,nan,text\n2024-01-01,2024-01-02,,,\n"


class TestStoredTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: spark.createDataFrame(
            pa.table(list(zip(*pairs)), ["key", "value"])
        )

    @pytest.fixture
    def stored(self, spark, rows, tmp_path):
        initial_df = rows((1, "a"), (1, "b"), (2, "c"), (3, "d"))
        table = StoredTable(
            spark,
            str(tmp_path / "table"),
            initial_df.schema,
            ["key"],
            F.col("key"),
            compact_after=3,
        )
        assert not table.exists() and table.read().isEmpty()
        table.merge(initial_df)
        return table

    def test_merge_upserts_deletes_and_reinserts_by_key(self, stored, rows):
        stored.merge(rows((1, "e"), (4, "f")), cleared=rows((1, ""), (2, ""), (3, "")))
        stored.merge(rows((2, "g"), (4, "h")))
        assert sorted(stored.read().collect()) == [(1, "e"), (2, "g"), (4, "h")]

    def test_repeated_merges_rewrite_only_affected_partition(self, stored, rows):
        for i in range(20):
            stored.merge(rows((1, str(i))))
        initial_dir, *later_dirs = sorted(Path(stored.folder).iterdir())
        assert {
            partition.name for path in later_dirs for partition in path.glob("*=*")
        } == {"stored_part=1"}
        compacted_dir = max(Path(stored.folder).glob("*-compacted"))
        assert pq.read_table(compacted_dir)["value"].to_pylist() == ["17"]
        assert sorted(stored.read().collect()) == [(1, "19"), (2, "c"), (3, "d")]
        assert (
            stored.read_original().count() == pq.read_table(initial_dir).num_rows == 4
        )
        assert stored.superseded() == [
            f"{path}/stored_part=1" for path in later_dirs if path < compacted_dir
        ]

    def test_empty_merge_writes_nothing(self, stored, rows):
        stored.merge(rows((1, "x")).limit(0))
        assert len(list(Path(stored.folder).iterdir())) == stored.version() == 1

    def test_read_around_prunes_partitions_by_key(self, stored, rows):
        pruned_df = stored.read_around(rows((2, "")))
        assert pruned_df.collect() == [(2, "c")] and len(pruned_df.inputFiles()) == 1

    def test_read_ignores_incomplete_writes(self, stored, rows):
        with pytest.raises(Exception, match="power cut"):
            stored.replace(
                rows((1, "x")).withColumn(
                    "value", F.raise_error("power cut").cast("string")
                )
            )
        incomplete_dir = Path(stored.folder) / "0000000007-of-16-full"
        incomplete_dir.mkdir()
        pq.write_table(
            pa.table({"key": [9], "value": ["lost"]}), incomplete_dir / "part-0.parquet"
        )
        assert stored.read().count() == 4
        stored.merge(rows((1, "x")))
        assert sorted(stored.read().collect()) == [(1, "x"), (2, "c"), (3, "d")]
