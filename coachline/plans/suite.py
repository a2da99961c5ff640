"""Dashboard pipeline: validate the input, build the nine reports and their headline metrics, and export them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coachline.catalog import job
from coachline.execution import run_concurrently, resolve_output_dir
from coachline.plans.finance.budget import BudgetAnomalies
from coachline.plans.finance.routes import RouteProfitability
from coachline.plans.finance.settlements import SettlementRecon
from coachline.plans.maintenance.alerts import PartAndCertificateAlerts
from coachline.plans.maintenance.health import FleetHealth
from coachline.plans.maintenance.service import ServicePriority
from coachline.plans.operations.delay_model import DelayRisk
from coachline.plans.operations.forecast import HORIZON_DAYS, ForecastDemand
from coachline.plans.operations.themes import FeedbackClusters
from coachline.plans.report import HeadlineMetric, Report
from coachline.sources.csv import write_export
from coachline.sources.inline import create_small_dataframe
from coachline.sources.schemas import RECORD_TABLES
from coachline.sources.tables import read_table
from coachline.sources.validation import load_validated_tables

DEPARTMENTS: dict[str, tuple[type[Report], ...]] = {
    "operations": (ForecastDemand, DelayRisk, FeedbackClusters),
    "maintenance": (FleetHealth, ServicePriority, PartAndCertificateAlerts),
    "finance": (SettlementRecon, RouteProfitability, BudgetAnomalies),
}
REPORTS = tuple(
    report_cls
    for report_classes in DEPARTMENTS.values()
    for report_cls in report_classes
)
NOT_AVAILABLE = "Not available"
METRIC_DECIMAL_PLACES = 4


@dataclass(frozen=True)
class ReportExport:
    """Metadata for an exported report."""

    report: Report
    path: str
    column_count: int
    row_count: int
    headline: HeadlineMetric


def run_suite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    use_models: bool = True,
    department: str | None = None,
) -> list[ReportExport]:
    """Export the reports for one or all departments, along with ``model_metrics`` and a ``manifest``.

    Invalid input raises `InvalidInput` before anything is written. The manifest status stays "running"
    until every export is written, so consumers can distinguish an interrupted run from a completed one. A rerun
    overwrites its outputs. A single-department run uses its own output directory, separate from a full run's.
    """
    report_classes = _get_report_classes(department)
    tables = load_validated_tables(
        spark, data_dir, list(dict.fromkeys(cls.source for cls in report_classes))
    )
    run_metadata = {
        "project": "coachline",
        "source_dataset": data_dir,
        "generated_at": datetime.now(UTC).isoformat(timespec="seconds"),
        "forecast_horizon_days": str(HORIZON_DAYS),
        "method": "models" if use_models else "rules",
    }
    folder = resolve_output_dir(
        spark, out_dir, f"dashboard_{department}" if department else "dashboard"
    )
    _write_manifest(spark, folder, run_metadata | {"status": "running"})
    reports = [
        report_cls(tables[report_cls.source.name], use_models)
        for report_cls in report_classes
    ]
    exports = run_concurrently(
        spark, [partial(_export_report, report, folder) for report in reports]
    )
    metrics = [
        _build_metric_row(export.report, export.headline, as_text=True)
        for export in exports
    ]
    write_export(
        create_small_dataframe(spark, metrics, _build_metric_schema("string")),
        folder,
        "model_metrics",
    )
    paths = {f"csv_{export.report.export_name}": export.path for export in exports}
    _write_manifest(spark, folder, run_metadata | {"status": "complete"} | paths)
    return exports


def compute_headline_metrics(
    spark: SparkSession, reports: Sequence[Report]
) -> DataFrame:
    """Compute each report's headline metric. Model quality metrics are computed without building the report."""
    headlines = run_concurrently(spark, [report.headline for report in reports])
    rows = [
        _build_metric_row(report, headline)
        for report, headline in zip(reports, headlines, strict=True)
    ]
    return create_small_dataframe(spark, rows, _build_metric_schema("double"))


def get_report_class(name: str) -> type[Report]:
    """Look up a report class by code or title, such as I3.2 or route_profitability."""
    for report_cls in REPORTS:
        if name in (report_cls.code, report_cls.title):
            return report_cls
    raise ValueError(
        f"Unknown report {name!r}; choose from {', '.join(report_cls.title for report_cls in REPORTS)}."
    )


def _get_report_classes(department: str | None) -> Sequence[type[Report]]:
    if department is not None and department not in DEPARTMENTS:
        raise ValueError(
            f"Unknown department {department!r}; choose from {', '.join(DEPARTMENTS)}."
        )
    return DEPARTMENTS.get(department, REPORTS)


def _export_report(report: Report, folder: str) -> ReportExport:
    report_df = report.keep_table()
    write = partial(write_export, report_df, folder, report.export_name)
    path, headline = run_concurrently(report_df.sparkSession, [write, report.headline])
    return ReportExport(
        report, path, len(report_df.columns), report.table_rows, headline
    )


def _build_metric_row(
    report: Report, headline: HeadlineMetric, as_text: bool = False
) -> tuple:
    value = (
        None if headline.value is None else round(headline.value, METRIC_DECIMAL_PLACES)
    )
    if as_text:
        value = NOT_AVAILABLE if value is None else str(value)
    return report.code, report.method, report.metric_name, value, headline.notes


def _build_metric_schema(value_type: str) -> str:
    return f"info_code string, method string, metric_name string, metric_value {value_type}, notes string"


def _write_manifest(
    spark: SparkSession, folder: str, entries: Mapping[str, str]
) -> None:
    write_export(
        create_small_dataframe(spark, entries.items(), "item string, value string"),
        folder,
        "manifest",
    )


def _build_overview(
    spark: SparkSession,
    exports: Sequence[ReportExport],
    extra_column_ddl: str,
    values: Sequence,
) -> DataFrame:
    rows = [
        (
            export.report.code,
            export.report.export_name,
            export.column_count,
            export.row_count,
            value,
        )
        for export, value in zip(exports, values, strict=True)
    ]
    schema = f"info_code string, report_name string, column_count int, row_count bigint, {extra_column_ddl}"
    return create_small_dataframe(spark, rows, schema)


@job
def report_suite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
) -> DataFrame:
    """Export the dashboard reports, using models where the data supports them, and return an export summary."""
    exports = run_suite(
        spark, data_dir, out_dir, use_models=True, department=department
    )
    return _build_overview(
        spark,
        exports,
        "used_model boolean",
        [export.report.uses_model for export in exports],
    )


@job
def report_suite_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
) -> DataFrame:
    """Export the dashboard reports using fixed rules only, and return an export summary with headline counts."""
    exports = run_suite(
        spark, data_dir, out_dir, use_models=False, department=department
    )
    return _build_overview(
        spark,
        exports,
        "metric_value bigint",
        [export.headline.value for export in exports],
    )


@job
def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one headline metric per report: four model quality scores and five counts of flagged items."""
    tables = {table: read_table(spark, data_dir, table) for table in RECORD_TABLES}
    return compute_headline_metrics(
        spark, [report_cls(tables[report_cls.source]) for report_cls in REPORTS]
    )
