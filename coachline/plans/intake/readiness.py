"""Check that input data has the columns, valid dates and valid ids that each report requires."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.functions.columns import constant
from coachline.plans.report import Report
from coachline.plans.suite import REPORTS, get_report_class
from coachline.sources.schemas import SHEET_HEADERS, SHEET_ROWS
from coachline.sources.sheets import (
    align_rows,
    has_unparseable_id,
    is_record_sheet,
    resolve_sheet_layouts,
)
from coachline.sources.tables import read_table
from coachline.sources.validation import validate_table, count_row_violations
from coachline.sources.violations import BAD_DATE, BAD_ID, DUPLICATE_ID, Violation

_REQUIREMENTS_TYPE = "array<struct<info_code string, sheet_name string, id_column string, needed array<string>>>"


def validate_report_input(
    df: DataFrame | None, report: type[Report]
) -> list[Violation]:
    """Return the violations that prevent building a complete ``report`` from ``df``, or an empty list if it is ready."""
    return validate_table(df, report.source.requiring(report.optional_inputs))


def check_sheet_readiness(
    headers: DataFrame, rows: DataFrame, reports: Sequence[type[Report]] = REPORTS
) -> DataFrame:
    """Return missing columns and violation counts, with one row per workbook, report and source sheet.

    If the sheet is missing, ``sheet_id`` is null and all required columns are listed as missing. A missing date or id
    column is reported only as missing, without row-level violations. The rows are scanned once for all reports.
    """
    requirements = [
        {
            "info_code": report.code,
            "sheet_name": report.source.name,
            "id_column": report.source.id_column,
            "needed": sorted(report.source.requiring(report.optional_inputs).required),
        }
        for report in reports
    ]
    sheets = headers.filter(is_record_sheet([report.source for report in reports]))
    aligned = align_rows(
        rows, resolve_sheet_layouts(sheets).select("sheet_id", "positions")
    )
    violations = count_row_violations(
        aligned, "record_id", "record_date", ["sheet_id"], has_unparseable_id()
    )
    expected = (
        headers.select("workbook_id")
        .distinct()
        .select("workbook_id", F.inline(constant(requirements, _REQUIREMENTS_TYPE)))
    )
    results = expected.join(
        sheets.join(violations, "sheet_id", "left"),
        ["workbook_id", "sheet_name"],
        "left",
    ).selectExpr(
        "workbook_id",
        "info_code",
        "sheet_id",
        "coalesce(array_except(needed, column_names), needed) AS missing_columns",
        *(
            f"IF(array_contains(column_names, {column}), coalesce({violation}, 0), 0) AS {violation}s"
            for violation, column in (
                (BAD_DATE, "'date'"),
                (BAD_ID, "id_column"),
                (DUPLICATE_ID, "id_column"),
            )
        ),
    )
    return results.withColumn(
        "ready",
        F.expr("size(missing_columns) + bad_dates + bad_ids + duplicate_ids = 0"),
    )


@job
def report_readiness(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Check each workbook's readiness for all reports, or only the named one, and list any violations."""
    headers, rows = (
        read_table(spark, data_dir, table) for table in (SHEET_HEADERS, SHEET_ROWS)
    )
    return check_sheet_readiness(
        headers, rows, REPORTS if report is None else [get_report_class(report)]
    )
