"""Load input sheets into typed tables, keeping either fully valid workbooks or all valid rows.

Each job writes Parquet tables to its own subfolder of the output folder and overwrites them on a rerun.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coachline.catalog import job
from coachline.execution import cached, run_concurrently, resolve_output_dir
from coachline.functions.aggregates import row_count
from coachline.functions.labels import first_match
from coachline.operators.grouping import aggregate_by_keys
from coachline.operators.joins import LookupTable
from coachline.plans.intake.checks import read_sheets, workbook_violations
from coachline.sources.inline import create_small_dataframe
from coachline.sources.schemas import RECORD_TABLES, TRIPS, Table
from coachline.sources.sheets import (
    DELIVERY_ORDER,
    ROW_KEY,
    align_rows,
    cell_sql,
    is_record_sheet,
    select_typed_rows,
)
from coachline.sources.tables import write_table
from coachline.sources.violations import BAD_DATE, BAD_ID, DUPLICATE_ID, MISSING_COLUMN

ACCEPTED = "accepted"

_PARSE_STATS_SCHEMA = "table_name string, column_name string, row_count bigint, null_count bigint, unparsed_count bigint"


def get_valid_workbook_rows(
    layouts: DataFrame, rows: DataFrame, rejected: DataFrame, *layout_columns: str
) -> DataFrame:
    """Return aligned record sheet rows with the given ``layout_columns``, excluding ``rejected`` workbooks."""
    valid_layouts = layouts.filter(is_record_sheet()).join(
        rejected, "workbook_id", "left_anti"
    )
    return align_rows(
        rows,
        valid_layouts.select("sheet_id", "sheet_name", "positions", *layout_columns),
    )


def load_valid_workbooks(layouts: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows of valid workbooks and the violations of rejected ones, and return per-column parse statistics."""
    spark = rows.sparkSession
    rejected = write_table(
        workbook_violations(layouts, rows), folder, "rejected_workbooks"
    )
    with cached(get_valid_workbook_rows(layouts, rows, rejected)) as aligned:
        parse_stats = run_concurrently(
            spark,
            [partial(_load_table, aligned, table, folder) for table in RECORD_TABLES],
        )
    return create_small_dataframe(
        spark,
        [row for table_rows in parse_stats for row in table_rows],
        _PARSE_STATS_SCHEMA,
    )


def _load_table(
    aligned: DataFrame, table: Table, folder: str
) -> list[tuple[str, str, int, int, int]]:
    """Write one table and return the per-column row, null and parse failure counts observed during the write."""
    metric_exprs = ["count(1) AS rows"]
    for index, (name, data_type) in enumerate(table.types.items()):
        metric_exprs.append(f"count_if({name} IS NULL) AS null_{name}")
        if data_type != StringType():
            metric_exprs.append(
                f"count_if({name} IS NULL AND trim({cell_sql(index)}) <> '') AS unparsed_{name}"
            )
    observation = Observation()
    typed = select_typed_rows(aligned, table, *ROW_KEY, "cells", "positions").observe(
        observation, *map(F.expr, metric_exprs)
    )
    write_table(typed.drop("cells", "positions"), folder, table.name)
    counts = observation.get
    return [
        (
            table.name,
            name,
            counts["rows"],
            counts[f"null_{name}"],
            counts.get(f"unparsed_{name}", 0),
        )
        for name in table.columns
    ]


def validate_rows(aligned: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each row's validation result. Among valid duplicates, accept the first delivered."""
    violation_conditions = {
        MISSING_COLUMN: F.size("absent_columns") > 0,
        BAD_ID: F.isnull("record_id"),
        BAD_DATE: F.isnull("record_date"),
    }
    delivery_order = F.struct(*DELIVERY_ORDER)
    keys = ["sheet_name", "record_id"]
    valid = aligned.filter(first_match(violation_conditions).isNull())
    duplicates = (
        aggregate_by_keys(valid, keys, first=F.min(delivery_order), rows=row_count())
        .filter("rows > 1")
        .drop("rows")
    )
    verdict = first_match(
        {**violation_conditions, DUPLICATE_ID: delivery_order > F.col("first")},
        ACCEPTED,
    )
    with_first_delivery = LookupTable(duplicates, keys).join(aligned, "left", ROW_KEY)
    return with_first_delivery.withColumn("verdict", verdict).drop("first")


def load_valid_rows(layouts: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """Write accepted rows to their tables and rejected rows to ``quarantine``, and return each row's validation result."""
    verdict_columns = [*ROW_KEY, "sheet_name", "record_id", "record_date", "verdict"]

    def write_accepted(validated: DataFrame, table: Table) -> DataFrame:
        typed = select_typed_rows(
            validated.filter(F.col("verdict") == ACCEPTED), table, *ROW_KEY
        )
        written = write_table(typed, folder, table.name)
        return written.select(
            *ROW_KEY, F.lit(table.name), table.id_column, "date", F.lit(ACCEPTED)
        )

    def write_quarantine(validated: DataFrame) -> DataFrame:
        rejected = validated.filter(F.col("verdict") != ACCEPTED).select(
            *verdict_columns, "cells"
        )
        return write_table(rejected, folder, "quarantine").drop("cells")

    with cached(align_rows(rows, layouts.filter(is_record_sheet()))) as aligned:
        validated = validate_rows(aligned)
        tasks = [
            partial(write_quarantine, validated),
            *(partial(write_accepted, validated, table) for table in RECORD_TABLES),
        ]
        return reduce(DataFrame.union, run_concurrently(rows.sparkSession, tasks))


@job
def load_trip_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all trip sheet rows into one typed table without validation. Unparseable numbers and dates become null."""
    layouts, rows = read_sheets(spark, data_dir)
    typed = select_typed_rows(
        align_rows(rows, layouts.filter(F.col("sheet_name") == TRIPS.name)),
        TRIPS,
        *ROW_KEY,
    )
    return write_table(
        typed, resolve_output_dir(spark, out_dir, "unchecked_sheets"), TRIPS.name
    )


@job
def load_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid workbooks into three typed tables, reject invalid ones entirely, and return parse statistics."""
    folder = resolve_output_dir(spark, out_dir, "sound_workbooks")
    return load_valid_workbooks(*read_sheets(spark, data_dir), folder)


@job
def quarantine_sheet_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all valid sheet rows, even from invalid workbooks, and quarantine the rest with a rejection reason."""
    folder = resolve_output_dir(spark, out_dir, "usable_rows")
    return load_valid_rows(*read_sheets(spark, data_dir), folder)
