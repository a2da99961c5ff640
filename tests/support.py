"""Helpers for building test tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from coachline.sources import schemas
from coachline.sources.stored import StoredTable

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.Table)
}
NO_BROADCAST_CONF = {
    "spark.coachline.broadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def day(day_number):
    """Return the date for a day number, where day 1 is 1 January 2024."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def update(update_id, **columns):
    """Build an update feed row with a default ``changed_at`` timestamp."""
    return {"update_id": update_id, "changed_at": datetime(2024, 9, 1)} | columns


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts. Missing columns are null, but record tables get a default ID and date."""
    if table in schemas.RECORD_TABLES:
        rows = [
            {table.id_column: record_id, "date": day(1)} | row
            for record_id, row in enumerate(rows, start=1)
        ]
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def add_file(data_dir, name, rows):
    """Append a Parquet file to a table to simulate a new batch arriving."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLES[name], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir, **rows_by_table):
    """Write every table to ``data_dir`` and return its path. Tables are empty unless rows are provided."""
    for name in TABLES:
        add_file(data_dir, name, rows_by_table.get(name, []))
    return str(data_dir)


def write_equal_sized_files(data_dir):
    """Write 40 minimal records across four files for each record table and return the data directory."""
    for table in schemas.RECORD_TABLES:
        for start_id in range(10, 50, 10):
            add_file(
                data_dir,
                table.name,
                [{table.id_column: start_id + offset} for offset in range(10)],
            )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_column(df, column):
    return df.select(column).toArrow().column(0).to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that schemas and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _is_close(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), f"got {actual_row}\nwanted {expected_row}"


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def plans_run(spark):
    """Yield a list that is populated on exit with the physical plan of every query executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        count = status_store.executionsCount()
        return (
            status_store.executionsList(count - 1, 1).last().executionId()
            if count
            else -1
        )

    baseline_id = get_latest_execution_id()
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "100000",
        },
    ):
        yield plans
    executions = (
        status_store.execution(execution_id)
        for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


@contextmanager
def stop_at_merge(table_name, after_writing=False):
    """Inject a failure when merging into the named stored table, and assert that the block raises it."""
    original_merge = StoredTable.merge

    def merge_or_fail(table, *args, **kwargs):
        should_fail = table.folder.endswith(f"/{table_name}")
        if after_writing or not should_fail:
            original_merge(table, *args, **kwargs)
        if should_fail:
            raise OSError("power cut")

    with patch.object(StoredTable, "merge", merge_or_fail), pytest.raises(
        Exception, match="power cut"
    ):
        yield


def _get_schema_signature(table):
    return [
        (
            f.name,
            f"list<{f.type.value_type}>" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sorted_rows(table):
    sort_columns = [
        f.name
        for f in table.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
    ]
    return sorted(
        table.to_pylist(), key=lambda row: [repr(row[name]) for name in sort_columns]
    )


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
