"""Data quality audits for finance errors that pass input validation and would distort the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.operators.duplicates import find_duplicates
from coachline.sources.schemas import FINANCE
from coachline.sources.tables import read_table

# Maps each derived column to its (left, right) operands. The expected value is left - right.
DIFFERENCES = {
    "settlement_diff": ("net_revenue", "settlement_amount"),
    "net_profit": ("net_revenue", "total_operational_cost"),
    "variance_amount": ("actual_amount", "budget_amount"),
}


def find_arithmetic_mismatches(finance: DataFrame) -> DataFrame:
    """Return one row per stored difference that is null or incorrect when both operands are non-null."""
    checks = [
        F.struct(
            F.lit(derived_column).alias("column_name"),
            F.col(derived_column).alias("stored_value"),
            (F.col(left_column) - F.col(right_column)).alias("expected_value"),
        )
        for derived_column, (left_column, right_column) in DIFFERENCES.items()
    ]
    return (
        finance.select("finance_id", F.inline(F.array(*checks)))
        .filter(
            "expected_value IS NOT NULL AND stored_value IS DISTINCT FROM expected_value"
        )
        .withColumn("abs_error", F.abs(F.col("stored_value") - F.col("expected_value")))
    )


def find_duplicate_entries(finance: DataFrame) -> DataFrame:
    """Return rows that duplicate an earlier row in every column except ``finance_id``."""
    duplicates = find_duplicates(finance, "finance_id").withColumnRenamed(
        "original_id", "original_finance_id"
    )
    return duplicates.select(
        "finance_id",
        "original_finance_id",
        "copy_count",
        "date",
        "route_id",
        "net_revenue",
    )


@job
def finance_arithmetic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finance rows whose stored settlement difference, profit or variance does not match the recomputed value."""
    return find_arithmetic_mismatches(read_table(spark, data_dir, FINANCE))


@job
def finance_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finance records duplicated under a new id, which are double-counted in every total."""
    return find_duplicate_entries(read_table(spark, data_dir, FINANCE))
