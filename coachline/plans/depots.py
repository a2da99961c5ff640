"""The nine rule-based reports for each depot, built from that depot's workbooks.

The depot is an additional grouping key in each report, so the number of Spark jobs is independent of the number of
depots, and a large depot is distributed across the cluster like any other table.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.execution import (
    cached,
    run_concurrently,
    materialize,
    resolve_output_dir,
)
from coachline.functions.aggregates import row_count
from coachline.operators.grouping import earliest_per_key, aggregate_by_keys
from coachline.plans.intake.checks import read_sheets, workbook_violations
from coachline.plans.intake.loading import get_valid_workbook_rows
from coachline.plans.report import Report
from coachline.plans.suite import NOT_AVAILABLE, REPORTS
from coachline.sources.csv import write_export
from coachline.sources.schemas import RECORD_TABLES, SHEET_HEADERS, Table
from coachline.sources.sheets import DELIVERY_ORDER, select_typed_rows
from coachline.sources.tables import read_table, write_table

# The depot name is wrapped in a struct to make it a null-safe grouping and join key.
SENDER = "sender"
_DEPOT = f"{SENDER}.depot"


def get_workbook_senders(headers: DataFrame) -> DataFrame:
    """Return each workbook's ``sender``, taken from the depot on its first sheet."""
    return aggregate_by_keys(
        headers, ["workbook_id"], **{SENDER: F.min_by(F.struct("depot"), "sheet_id")}
    )


def get_depot_records(aligned_rows: DataFrame, table: Table) -> DataFrame:
    """Return the typed rows of ``table`` that have an id, deduplicated to the earliest delivery per depot and id."""
    typed_rows = select_typed_rows(aligned_rows, table, SENDER, *DELIVERY_ORDER)
    return earliest_per_key(typed_rows, [SENDER, table.id_column], DELIVERY_ORDER)


def _export_depot_report(report: Report, depots: DataFrame, folder: str) -> DataFrame:
    """Export a report for all depots and return each depot's input row count, output row count and key metric."""
    report_df = report.keep_table()
    write_export(
        report_df.select(_DEPOT, *report_df.drop(SENDER).columns),
        folder,
        report.export_name,
    )
    count_specs = {
        "source_rows": (report.records, row_count()),
        "row_count": (report_df, row_count()),
        "metric_value": (report.flagged(), report.flagged_count()),
    }
    for name, (df, count_expr) in count_specs.items():
        if df is None:
            depots = depots.withColumn(name, F.lit(None).cast("bigint"))
        else:
            depots = depots.join(
                aggregate_by_keys(df, [SENDER], **{name: count_expr}), SENDER, "left"
            ).fillna(0, name)
    metadata = {
        "info_code": report.code,
        "method": report.method,
        "metric_name": report.metric_name,
    }
    return materialize(
        depots.withColumns({name: F.lit(value) for name, value in metadata.items()})
    )


@job
def depot_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and load each depot's workbooks, export its nine rule-based reports, and return row counts and metrics.

    Series, percentiles, scaling and ranks are computed per depot. Depots with only rejected workbooks are still listed.
    """
    folder = resolve_output_dir(spark, out_dir, "depots")
    senders = materialize(
        get_workbook_senders(read_table(spark, data_dir, SHEET_HEADERS))
    )
    layouts, sheet_rows = read_sheets(spark, data_dir)
    violations = senders.select("workbook_id", _DEPOT).join(
        workbook_violations(layouts, sheet_rows), "workbook_id"
    )
    rejected = write_table(violations, folder, "rejected_workbooks")
    violation_counts = senders.join(
        rejected.groupBy("workbook_id").count(), "workbook_id", "left"
    )
    depots = materialize(
        aggregate_by_keys(
            violation_counts,
            [SENDER],
            workbook_count=row_count(),
            rejected_count=F.count("count"),
        )
    )

    with cached(
        get_valid_workbook_rows(
            layouts.join(senders, "workbook_id"),
            sheet_rows,
            rejected,
            SENDER,
            "received_at",
        )
    ) as aligned_rows:
        write_tasks = [
            partial(
                write_table, get_depot_records(aligned_rows, table), folder, table.name
            )
            for table in RECORD_TABLES
        ]
        records_by_table = dict(
            zip(RECORD_TABLES, run_concurrently(spark, write_tasks), strict=True)
        )
    reports = [
        report_cls(
            records_by_table[report_cls.source], use_models=False, within=[SENDER]
        )
        for report_cls in REPORTS
    ]
    report_counts = run_concurrently(
        spark,
        [partial(_export_depot_report, report, depots, folder) for report in reports],
    )
    summary = (
        reduce(DataFrame.unionByName, report_counts)
        .select(_DEPOT, "*")
        .orderBy("depot", "info_code")
    )

    formatted_metric = F.coalesce(
        F.col("metric_value").cast("string"), F.lit(NOT_AVAILABLE)
    ).alias("metric_value")
    write_export(
        summary.select("depot", "info_code", "method", "metric_name", formatted_metric),
        folder,
        "model_metrics",
    )
    return summary.select(
        "depot",
        "info_code",
        "workbook_count",
        "rejected_count",
        "source_rows",
        "row_count",
        "metric_value",
    )
