"""CSV export of the finance detail for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coachline.catalog import job
from coachline.execution import resolve_output_dir, repartition_if_skewed
from coachline.sources.csv import format_for_export, read_export, write_export
from coachline.sources.schemas import FINANCE
from coachline.sources.tables import read_table


@job
def export_finance_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all finance rows to CSV, with ISO dates and infinities as nulls, and read the export back."""
    finance = read_table(spark, data_dir, FINANCE)
    path = write_export(
        repartition_if_skewed(finance),
        resolve_output_dir(spark, out_dir, "dashboard"),
        "finance_detail",
    )
    return read_export(spark, path, format_for_export(finance).schema)
