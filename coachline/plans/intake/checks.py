"""Validation of the workbooks submitted by depots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.execution import materialize, resolve_output_dir
from coachline.functions.aggregates import row_count
from coachline.functions.columns import constant
from coachline.operators.grouping import aggregate_by_keys
from coachline.sources.csv import write_export
from coachline.sources.schemas import RECORD_TABLES, SHEET_HEADERS, SHEET_ROWS
from coachline.sources.sheets import (
    align_rows,
    is_record_sheet,
    resolve_sheet_layouts,
    typed_column_exprs,
)
from coachline.sources.tables import read_table
from coachline.sources.validation import count_row_violations
from coachline.sources.violations import (
    BAD_DATE,
    DUPLICATE_ID,
    MISSING_COLUMN,
    MISSING_SHEET,
    InvalidInput,
    Violation,
)

_VIOLATION_KEY = ("workbook_id", "sheet_name", "violation", "column_name")
_MAX_VIOLATIONS_IN_MESSAGE = 1000


def read_sheets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the layouts and rows of all delivered sheets."""
    return resolve_sheet_layouts(
        read_table(spark, data_dir, SHEET_HEADERS)
    ), read_table(spark, data_dir, SHEET_ROWS)


def workbook_violations(layouts: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return one row per violation: a missing sheet or required column, or a sheet with invalid dates or duplicate ids."""
    expected_sheets = constant([table.name for table in RECORD_TABLES], "array<string>")
    actual_sheets = F.collect_set(F.when(is_record_sheet(), F.col("sheet_name")))
    missing_sheets = aggregate_by_keys(
        layouts, ["workbook_id"], absent=F.array_except(expected_sheets, actual_sheets)
    ).select(
        "workbook_id",
        F.explode("absent").alias("sheet_name"),
        F.lit(MISSING_SHEET).alias("violation"),
    )

    record_sheets = layouts.filter(is_record_sheet())
    missing_columns = record_sheets.select(
        "workbook_id",
        "sheet_name",
        F.lit(MISSING_COLUMN).alias("violation"),
        F.explode("absent_columns").alias("column_name"),
    )

    id_column_by_sheet = constant(
        {table.name: table.id_column for table in RECORD_TABLES}, "map<string, string>"
    )
    aligned = align_rows(sheet_rows, record_sheets.select("sheet_id", "positions"))
    violation_counts = count_row_violations(
        aligned, "record_id", "record_date", by=["sheet_id"]
    )
    row_violations = (
        violation_counts.filter(f"{BAD_DATE} + {DUPLICATE_ID} > 0")
        .join(
            record_sheets.withColumn(
                "id_column", id_column_by_sheet[F.col("sheet_name")]
            ),
            "sheet_id",
        )
        .selectExpr(
            "*",
            f"stack(2, '{BAD_DATE}', 'date', {BAD_DATE}, '{DUPLICATE_ID}', id_column, {DUPLICATE_ID})"
            " AS (violation, column_name, bad_rows)",
        )
        .filter("bad_rows > 0 AND NOT array_contains(absent_columns, column_name)")
        .select(*_VIOLATION_KEY, "bad_rows")
    )

    violations = row_violations.unionByName(missing_columns, allowMissingColumns=True)
    violations = violations.unionByName(missing_sheets, allowMissingColumns=True)
    # Merge violations from sheets that share a name within a workbook.
    return violations.groupBy(*_VIOLATION_KEY).agg(F.sum("bad_rows").alias("bad_rows"))


def raise_on_violations(violations: DataFrame, out_dir: str) -> None:
    """If there are violations, export them all and raise `InvalidInput` with the full set as its ``table``."""
    count = violations.count()
    if count:
        sorted_violations = violations.orderBy(*_VIOLATION_KEY)
        path = write_export(sorted_violations, out_dir, "workbook_violations")
        reported_violations = [
            Violation(f"workbook {workbook}, sheet {sheet}", *details)
            for workbook, sheet, *details in sorted_violations.take(
                _MAX_VIOLATIONS_IN_MESSAGE
            )
        ]
        raise InvalidInput(
            reported_violations,
            f"The workbooks have {count} violations, all listed in {path}",
            count,
            sorted_violations,
        )


def find_duplicate_record_ids(layouts: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return duplicate record ids with their row, workbook and distinct version counts."""
    aligned = align_rows(sheet_rows, layouts.filter(is_record_sheet()))
    # Hash each record's content so that long text fields do not inflate the shuffle.
    when_clauses = (
        f"WHEN '{table.name}' THEN to_json(struct({', '.join(typed_column_exprs(table))}))"
        for table in RECORD_TABLES
    )
    return aggregate_by_keys(
        aligned.withColumn(
            "content",
            F.expr(f"sha2(CASE sheet_name {' '.join(when_clauses)} END, 256)"),
        ),
        ["sheet_name", "record_id"],
        row_count=row_count(),
        workbook_count=F.count_distinct("workbook_id"),
        version_count=F.count_distinct("content"),
    ).filter("row_count > 1")


@job
def validate_input(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate the delivered workbooks and return all violations. In strict mode, any violation fails the job."""
    violations = workbook_violations(*read_sheets(spark, data_dir))
    if strict:
        violations = materialize(violations)
        raise_on_violations(
            violations, resolve_output_dir(spark, out_dir, "input_check")
        )
    return violations


@job
def duplicate_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate record ids within or across workbooks, and report whether their contents conflict."""
    return find_duplicate_record_ids(*read_sheets(spark, data_dir))
