"""Dashboard refresh: upsert workbook rows and updates into the main tables, then republish and diff the reports.

The job is idempotent: all output is derived from read-only input, so it is safe to rerun, even after an interruption.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.execution import (
    cached,
    run_concurrently,
    resolve_output_dir,
    write_with_counts,
)
from coachline.functions.labels import first_match
from coachline.operators.changes import (
    ADDED,
    REMOVED,
    VERSION_COLUMNS,
    is_valid_update,
    upsert_records,
    diff_by_key,
)
from coachline.operators.grouping import earliest_per_key, latest_per_key
from coachline.operators.joins import LookupTable
from coachline.plans.intake.checks import read_sheets, workbook_violations
from coachline.plans.intake.loading import get_valid_workbook_rows
from coachline.plans.report import Report
from coachline.plans.suite import ReportExport, run_suite
from coachline.sources.csv import write_export
from coachline.sources.inline import create_small_dataframe
from coachline.sources.schemas import RECORD_TABLES, UPDATE_FEEDS, Table
from coachline.sources.sheets import DELIVERY_ORDER, select_typed_rows
from coachline.sources.tables import read_table, write_table
from coachline.sources.violations import BAD_DATE, BAD_ID

STORED = "stored"
SHEET = "sheet"
UPDATE = "update"

_OVERVIEW_SCHEMA = (
    "info_code string, source_rows bigint, rows_from_updates bigint, rows_from_sheets bigint, row_count bigint, "
    "previous_row_count bigint, added_rows bigint, removed_rows bigint, metric_value bigint, "
    "previous_metric_value bigint"
)


def merge_records(
    table: Table, stored: DataFrame, sheet_rows: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert sheet rows and updates into the stored records, tagging each row with its ``origin``.

    Rows are replaced whole. The precedence per id is the latest update, then the earliest sheet row, then the stored
    row. Incoming rows without an id or a date are ignored. The stored rows are not shuffled as long as the incoming
    ids are small enough to broadcast.
    """
    id_column = table.id_column
    is_valid = is_valid_update(table.id_column)

    def tag_origin(df: DataFrame, origin: str) -> DataFrame:
        return df.select(*table.columns, F.lit(origin).alias("origin"))

    earliest_sheet_rows = tag_origin(
        earliest_per_key(sheet_rows.filter(is_valid), [id_column], DELIVERY_ORDER),
        SHEET,
    )
    latest_updates = tag_origin(
        latest_per_key(updates.filter(is_valid), [id_column], VERSION_COLUMNS), UPDATE
    )
    incoming_ids = (
        sheet_rows.filter(is_valid)
        .select(id_column)
        .union(updates.filter(is_valid).select(id_column))
        .distinct()
    )
    unchanged = LookupTable(incoming_ids, [id_column]).join(
        stored, "left_anti", [id_column]
    )
    return tag_origin(unchanged, STORED).unionByName(
        upsert_records(earliest_sheet_rows, latest_updates, id_column)
    )


def set_aside(table: Table, sheet_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Return incoming rows rejected for a missing id or date, with their ``origin`` and ``reason``.

    Rejected updates are deduplicated.
    """
    is_invalid = ~is_valid_update(table.id_column)
    rejected_sheet_rows = sheet_rows.filter(is_invalid).withColumn(
        "origin", F.lit(SHEET)
    )
    rejected_updates = (
        updates.filter(is_invalid).distinct().withColumn("origin", F.lit(UPDATE))
    )
    reason = first_match({BAD_ID: F.isnull(table.id_column)}, BAD_DATE)
    return rejected_updates.unionByName(
        rejected_sheet_rows, allowMissingColumns=True
    ).withColumn("reason", reason)


def _write_report_diff(export: ReportExport, previous: Report, folder: str) -> tuple:
    """Write a report's added and removed rows, and return the row counts and current and previous headline metrics."""
    previous_table = previous.keep_table()
    changes = diff_by_key(previous_table, export.report.table, previous.key)
    write = partial(write_export, folder=f"{folder}/changes", name=previous.export_name)
    tasks = [
        partial(write_with_counts, changes, write, "change", (ADDED, REMOVED)),
        previous.headline,
    ]
    counts, previous_headline = run_concurrently(previous_table.sparkSession, tasks)
    added, removed = counts[ADDED], counts[REMOVED]
    return (
        export.row_count,
        previous.table_rows,
        added,
        removed,
        export.headline.value,
        previous_headline.value,
    )


@job
def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert valid workbooks and updates into the main tables, republish rule-based reports and summarize changes.

    The output contains ``rejected_workbooks``, rejected rows in ``set_aside``, the merged ``tables``, the ``dashboard``
    exports and each report's ``changes``. No report is overwritten unless the merged tables pass input validation.
    """
    folder = resolve_output_dir(spark, out_dir, "refresh")
    stored = {table: read_table(spark, data_dir, table) for table in RECORD_TABLES}
    layouts, sheet_rows = read_sheets(spark, data_dir)
    rejected = write_table(
        workbook_violations(layouts, sheet_rows), folder, "rejected_workbooks"
    )

    def merge_table(valid_rows: DataFrame, table: Table) -> tuple[int, int, int]:
        incoming = select_typed_rows(valid_rows, table, *DELIVERY_ORDER), read_table(
            spark, data_dir, UPDATE_FEEDS[table]
        )
        write_table(set_aside(table, *incoming), f"{folder}/set_aside", table.name)
        merged = merge_records(table, stored[table], *incoming)
        write = partial(write_table, folder=f"{folder}/tables", name=table.name)
        counts = write_with_counts(merged, write, "origin", (STORED, SHEET, UPDATE))
        return sum(counts.values()), counts[UPDATE], counts[SHEET]

    with cached(
        get_valid_workbook_rows(layouts, sheet_rows, rejected, "received_at")
    ) as valid_rows:
        row_counts = dict(
            zip(
                stored,
                run_concurrently(
                    spark, [partial(merge_table, valid_rows, table) for table in stored]
                ),
            )
        )

    def diff_report(export: ReportExport) -> tuple:
        report_cls = type(export.report)
        return (
            report_cls.code,
            *row_counts[report_cls.source],
            *_write_report_diff(
                export, report_cls(stored[report_cls.source], use_models=False), folder
            ),
        )

    exports = run_suite(spark, f"{folder}/tables", folder, use_models=False)
    return create_small_dataframe(
        spark,
        run_concurrently(spark, [partial(diff_report, export) for export in exports]),
        _OVERVIEW_SCHEMA,
    )
