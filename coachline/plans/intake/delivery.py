"""Jobs that ingest a CSV or Parquet delivery of the three main tables, or run a single report on it."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.execution import run_concurrently, resolve_output_dir
from coachline.operators.profiling import profile_columns
from coachline.plans.suite import get_report_class
from coachline.sources.tables import write_table
from coachline.sources.validation import load_validated_tables


@job
def store_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast and validate a delivery, write it to a data folder that any report can read, and profile each column.

    An invalid delivery raises `InvalidInput` with all its violations and leaves the stored tables unchanged.
    """
    tables = load_validated_tables(spark, data_dir, copy_csv=False)
    folder = resolve_output_dir(spark, out_dir, "stored_delivery")

    def write_and_profile(name: str) -> DataFrame:
        return profile_columns(write_table(tables[name], folder, name)).select(
            F.lit(name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(write_and_profile, name) for name in tables]),
    )


@job
def checked_report(
    spark: SparkSession, data_dir: str, report: str = "I1.1", rules: bool = False
) -> DataFrame:
    """Run one of the nine reports, selected by code or title, after fully validating its source table."""
    report_class = get_report_class(report)
    return report_class(
        load_validated_tables(spark, data_dir, [report_class.source])[
            report_class.source.name
        ],
        use_models=not rules,
    ).table
