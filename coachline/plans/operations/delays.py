"""Labels, scores and quantiles for recorded trip delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.functions.aggregates import row_count
from coachline.functions.columns import month_start
from coachline.functions.labels import first_match, is_true
from coachline.functions.numeric import clip
from coachline.operators.grouping import aggregate_by_keys, aggregate_partial_sketches
from coachline.operators.joins import LookupTable
from coachline.operators.quantiles import histogram_quantiles
from coachline.operators.scaling import quantile_score
from coachline.sources.schemas import TRIPS
from coachline.sources.tables import read_table

HIGH_DELAY_MINUTES = 30
HIGH_RISK, NORMAL = "High Risk", "Normal"
FULL_SCORE_QUANTILE = 0.95
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# This KLL sketch size gives a rank error of about 0.15% at 99% confidence.
_SKETCH_K = 2048


def is_high_delay() -> Column:
    """Flag trips delayed by 30 minutes or more. Null delays evaluate to false."""
    return is_true(F.col("delay_minutes") >= HIGH_DELAY_MINUTES)


def delay_label() -> Column:
    """Label a trip High Risk or Normal based on `is_high_delay`."""
    return first_match({HIGH_RISK: is_high_delay()}, NORMAL)


def delay_score(trips: DataFrame) -> Column:
    """Scale a trip's delay from 0 (on time or early) to 1 (at or above the 95th percentile of ``trips``)."""
    return quantile_score(trips, "delay_minutes", FULL_SCORE_QUANTILE)


def with_delay_score(
    trips: DataFrame, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add `delay_score` as column ``name``, scaled per ``within`` group."""
    if not within:
        return trips.withColumn(name, delay_score(trips))
    clipped_delay = clip("delay_minutes", lower=0)
    histogram = aggregate_by_keys(
        trips.withColumn("minutes", clipped_delay),
        [*within, "minutes"],
        trips=row_count(),
    )
    quantiles = histogram_quantiles(
        histogram,
        within,
        "minutes",
        "trips",
        {"high": FULL_SCORE_QUANTILE, "worst": 1.0},
    )
    divisors = quantiles.selectExpr(
        *within, "coalesce(nullif(high, 0), nullif(worst, 0), 1) AS _divisor"
    )
    joined = LookupTable(divisors, within).join(trips, "left", [TRIPS.id_column])
    return joined.withColumn(
        name, clip(clipped_delay / F.col("_divisor"), upper=1.0)
    ).drop("_divisor")


def compute_exact_delay_quantiles(trips: DataFrame) -> DataFrame:
    """Compute exact delay quantiles at slot, route and network level in a single scan of the trips."""
    delay_counts = (
        trips.filter("delay_minutes IS NOT NULL")
        .groupBy("route_id", "departure_slot", "delay_minutes")
        .count()
    )
    scoped_counts = delay_counts.selectExpr(
        "delay_minutes",
        "count",
        """stack(3, 'slot', route_id, departure_slot, route_id IS NOT NULL AND departure_slot IS NOT NULL,
                    'route', route_id, NULL, route_id IS NOT NULL,
                    'network', NULL, NULL, true) AS (scope, route_id, departure_slot, applies)""",
    )
    keys = ["scope", "route_id", "departure_slot"]
    histogram = (
        scoped_counts.filter("applies")
        .groupBy(*keys, "delay_minutes")
        .agg(F.sum("count").alias("delay_count"))
    )
    return histogram_quantiles(
        histogram, keys, "delay_minutes", "delay_count", QUANTILES
    )


def compute_approx_delay_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate delay quantiles per route and month with KLL sketches, plus a rollup row (null month) per route."""
    keys = ["route_id", "month"]
    delays = trips.filter("delay_minutes IS NOT NULL").withColumn(
        "month", month_start("date")
    )
    sketch = F.kll_sketch_agg_bigint("delay_minutes", _SKETCH_K)
    partial_sketches = aggregate_partial_sketches(
        delays, keys, delays=row_count(), sketch=sketch
    )
    merged_sketches = partial_sketches.groupingSets([keys, ["route_id"]], *keys).agg(
        F.sum("delays").alias("delay_count"),
        F.kll_merge_agg_bigint("sketch").alias("sketch"),
    )
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
        for name, q in QUANTILES.items()
    }
    return merged_sketches.withColumns(estimates).drop("sketch")


@job
def trip_delay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's delay label and score, for drilling down from the delay report."""
    trips = read_table(spark, data_dir, TRIPS)
    return trips.select(
        "operational_id",
        "delay_minutes",
        delay_label().alias("delay_risk_label"),
        delay_score(trips).alias("delay_score"),
    )


@job
def route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 95th and 99th percentile of delay per slot, per route and for the network."""
    return compute_exact_delay_quantiles(read_table(spark, data_dir, TRIPS))


@job
def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of delay per route and month, in bounded memory."""
    return compute_approx_delay_quantiles(read_table(spark, data_dir, TRIPS))
