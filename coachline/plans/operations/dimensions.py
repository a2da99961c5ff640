"""Dimension keys and distinct counts for the routes, vehicles and texts in the trips table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.functions.aggregates import row_count, total
from coachline.functions.columns import month_start, named, all_not_null
from coachline.functions.text import has_text
from coachline.operators.grouping import aggregate_partial_sketches
from coachline.operators.ranking import factorize
from coachline.plans.operations.demand import SERIES_KEYS
from coachline.plans.operations.keywords import TEXT_COLUMN
from coachline.sources.schemas import TRIPS
from coachline.sources.tables import read_table

ENCODED_COLUMNS = ("route_name", "fleet_id", "complaint_category", TEXT_COLUMN)

# 2^14 registers give a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def build_category_codes(
    trips: DataFrame, columns: Sequence[str] = ENCODED_COLUMNS
) -> DataFrame:
    """Label-encode each column in order of first appearance, so codes stay stable as trips are appended."""
    unpivoted = trips.unpivot(
        "operational_id", list(columns), "column_name", "category_value"
    )
    codes = factorize(
        unpivoted, "category_value", "operational_id", within=["column_name"]
    )
    return codes.select(
        "column_name",
        "code",
        "category_value",
        "row_count",
        F.col("first_seen").alias("first_operational_id"),
    )


def estimate_monthly_distinct_counts(trips: DataFrame) -> DataFrame:
    """Estimate distinct counts per month with HyperLogLog, plus a grand total row with a null month."""
    # Hash the values first because the sketch ignores empty strings.
    hashed_cols = {
        "route_count": F.when(F.isnotnull("route_id"), F.xxhash64("route_id")),
        "vehicle_count": F.when(F.isnotnull("fleet_id"), F.xxhash64("fleet_id")),
        "series_count": F.when(all_not_null(SERIES_KEYS), F.xxhash64(*SERIES_KEYS)),
        "text_count": F.when(has_text(TEXT_COLUMN), F.xxhash64(TEXT_COLUMN)),
    }
    sketches = {
        name: F.hll_sketch_agg(expr, _HLL_LG_CONFIG_K)
        for name, expr in hashed_cols.items()
    }
    partial_sketches = aggregate_partial_sketches(
        trips.withColumn("month", month_start("date")),
        ["month"],
        trips=row_count(),
        **sketches,
    )
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name)) for name in hashed_cols
    }
    counts = named({"trip_count": total("trips"), **estimates})
    return (
        partial_sketches.groupBy("month")
        .agg(*counts)
        .unionByName(partial_sketches.agg(*counts), allowMissingColumns=True)
    )


@job
def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable integer dimension keys to route names, vehicles, complaint categories and feedback texts."""
    return build_category_codes(read_table(spark, data_dir, TRIPS))


@job
def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of routes, vehicles, demand series and feedback texts, per month and overall."""
    return estimate_monthly_distinct_counts(read_table(spark, data_dir, TRIPS))
