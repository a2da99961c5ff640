"""Pre-run checks of which reports have enough data to fit their models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.functions.aggregates import row_count, total
from coachline.functions.columns import ColumnOrName, as_column
from coachline.plans.finance.budget import MIN_FOREST_ROWS, BudgetAnomalies
from coachline.plans.maintenance.health import FleetHealth
from coachline.plans.operations.delay_model import DelayRisk
from coachline.plans.operations.delays import is_high_delay
from coachline.plans.operations.keywords import TEXT_COLUMN, filter_trips_with_feedback
from coachline.plans.operations.themes import MIN_DOCUMENTS, MIN_TEXTS, FeedbackClusters
from coachline.plans.report import Report
from coachline.sources.schemas import RECORD_TABLES
from coachline.sources.tables import read_table


def profile_classes(df: DataFrame, label: ColumnOrName) -> DataFrame:
    """Return one row with ``row_count``, ``class_count`` (distinct non-null labels) and the ``smallest_class`` size."""
    label_counts = df.groupBy(as_column(label).alias("label")).count()
    return label_counts.agg(
        total("count").alias("row_count"),
        F.count("label").alias("class_count"),
        F.min(F.when(F.isnotnull("label"), F.col("count"))).alias("smallest_class"),
    )


def summarize_model_eligibility(
    trips: DataFrame, maintenance: DataFrame, finance: DataFrame
) -> DataFrame:
    """Return counts and model eligibility for each report that chooses between a model and rules at table level."""

    def build_eligibility_row(
        report_class: type[Report], counts: DataFrame, is_eligible: Column
    ) -> DataFrame:
        return counts.select(
            F.lit(report_class.code).alias("info_code"),
            "*",
            is_eligible.alias("use_model"),
        )

    num_rows = F.col("row_count")
    num_classes = F.col("class_count")
    has_enough_feedback = (num_rows >= MIN_DOCUMENTS) & (num_classes >= MIN_TEXTS)
    eligibility_dfs = [
        build_eligibility_row(
            DelayRisk, profile_classes(trips, is_high_delay()), num_classes >= 2
        ),
        build_eligibility_row(
            FeedbackClusters,
            profile_classes(filter_trips_with_feedback(trips), TEXT_COLUMN),
            has_enough_feedback,
        ),
        build_eligibility_row(
            FleetHealth, profile_classes(maintenance, "fleet_status"), num_classes >= 2
        ),
        build_eligibility_row(
            BudgetAnomalies,
            finance.agg(row_count().alias("row_count")),
            num_rows >= MIN_FOREST_ROWS,
        ),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), eligibility_dfs
    )


@job
def model_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check row and class counts before a run to determine which reports can fit a model."""
    return summarize_model_eligibility(
        *(read_table(spark, data_dir, table) for table in RECORD_TABLES)
    )
