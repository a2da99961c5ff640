"""Score streaming updates. The baseline or model is persisted on the first run and never refreshed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coachline.catalog import job
from coachline.execution import resolve_output_dir
from coachline.functions.columns import constant
from coachline.models.decision_tree import NODE_SCHEMA, DecisionTree, TreeSettings
from coachline.operators.duplicates import deduplicate_stream
from coachline.plans.finance.budget import (
    score_against_baseline,
    compute_spending_baseline,
)
from coachline.plans.operations.delay_model import (
    delay_probability,
    fit_delay_model,
    risk_category,
    split_trips,
)
from coachline.sources.schemas import FINANCE, FINANCE_UPDATES, TRIP_UPDATES, TRIPS
from coachline.sources.stored import StoredTable
from coachline.sources.tables import read_table, stream_table
from coachline.streaming.running import run_stream


def append_exactly_once(
    scored_df: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Append each ``update_id`` of a stream to a Parquet table exactly once, and return the table.

    Duplicates can arrive arbitrarily late, so no watermark is set. The state store holds only the IDs.
    """
    path = f"{folder}/scores.parquet"
    run_stream(
        deduplicate_stream(scored_df, "update_id")
        .writeStream.format("parquet")
        .option("path", path),
        folder,
        every,
    )
    return scored_df.sparkSession.read.schema(scored_df.schema).parquet(path)


def score_budget_updates(
    finance: DataFrame, updates: DataFrame, folder: str
) -> DataFrame:
    """Score ``updates`` against the baseline stored in ``folder``, creating it from ``finance`` if it is missing."""
    baseline_df = compute_spending_baseline(finance)
    baseline_table = StoredTable(
        finance.sparkSession, f"{folder}/baseline", baseline_df.schema
    )
    if not baseline_table.exists():
        baseline_table.replace(baseline_df)
    baseline = constant(
        baseline_table.read().first().baseline.asDict(recursive=True),
        dict(baseline_df.dtypes)["baseline"],
    )
    return score_against_baseline(updates, baseline).select(
        "update_id", "finance_id", "anomaly_score", "anomaly_flag"
    )


def score_trip_updates(
    trips: DataFrame, updates: DataFrame, folder: str, settings: TreeSettings
) -> DataFrame:
    """Score ``updates`` with the delay model stored in ``folder``, training it on ``trips`` if it is missing."""
    spark = trips.sparkSession
    model_table = StoredTable(spark, f"{folder}/tree", StructType.fromDDL(NODE_SCHEMA))
    if not model_table.exists():
        model_table.replace(
            fit_delay_model(split_trips(trips), settings).tree.to_table(spark)
        )
    probability = delay_probability(DecisionTree.from_table(model_table.read()))
    scored_df = updates.select(
        "update_id", "operational_id", probability.alias("probability")
    )
    return scored_df.withColumn("risk_category", risk_category("probability"))


@job
def stream_budget_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag anomalous budget lines as they arrive, using z-scores against the finance table."""
    folder = resolve_output_dir(spark, out_dir, "live_budget_scores")
    updates = stream_table(spark, data_dir, FINANCE_UPDATES)
    return append_exactly_once(
        score_budget_updates(read_table(spark, data_dir, FINANCE), updates, folder),
        folder,
        every,
    )


@job
def stream_delay_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    bins: int = TreeSettings.bins,
    edge_sample: int = TreeSettings.edge_sample,
) -> DataFrame:
    """Score incoming trips and corrections for delay risk, using a decision tree trained once on the trips table."""
    folder = resolve_output_dir(spark, out_dir, "live_delay_scores")
    updates = stream_table(spark, data_dir, TRIP_UPDATES)
    scored_df = score_trip_updates(
        read_table(spark, data_dir, TRIPS),
        updates,
        folder,
        TreeSettings(bins, edge_sample),
    )
    return append_exactly_once(scored_df, folder, every)
