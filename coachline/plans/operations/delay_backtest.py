"""Walk-forward backtest of the delay decision tree with monthly retraining."""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.execution import run_concurrently
from coachline.functions.aggregates import row_count
from coachline.functions.columns import constant, month_start
from coachline.models.decision_tree import DecisionTree, TreeSettings, fit_trees
from coachline.plans.operations.delay_model import (
    CATEGORICAL_FEATURES,
    LATE,
    NUMERIC_FEATURES,
    arrival,
)
from coachline.plans.operations.delays import is_high_delay
from coachline.sources.inline import create_small_dataframe
from coachline.sources.schemas import TRIPS
from coachline.sources.tables import read_table

_MAX_CONCURRENT_EVALUATIONS = 4
_TRAIN_COUNTS = ("train_count", "train_late", "train_correct")
_TEST_COUNTS = {
    "test_count": "true",
    "late_count": "late",
    "predicted_late": "predicted",
    "caught_late": "late AND predicted",
}


def run_monthly_backtest(
    trips: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Evaluate each month with trips, except the first, using a tree trained on all earlier months.

    ``baseline_accuracy`` is the accuracy of always predicting the training set's majority class ("in time" on a tie).
    """
    spark = trips.sparkSession
    monthly_counts = trips.groupBy(month_start("date")).agg(
        row_count(), F.count_if(is_high_delay())
    )
    count_rows = sorted(monthly_counts.dropna().collect())
    months, trip_counts, late_counts = (
        [row[i] for row in count_rows] for i in range(3)
    )
    trees = _fit_monthly_trees(trips, months, settings)
    evaluations = [
        partial(_evaluate_month, trips, month, tree)
        for month, tree in zip(months[1:], trees)
    ]
    results = zip(
        months[1:],
        accumulate(trip_counts),
        accumulate(late_counts),
        trees,
        run_concurrently(spark, evaluations, _MAX_CONCURRENT_EVALUATIONS),
    )
    rows = [
        (month.isoformat(), *train_counts, tree.training_hits, *test_counts)
        for month, *train_counts, tree, test_counts in results
    ]
    schema = ", ".join(
        [
            "month string",
            *(f"{name} bigint" for name in (*_TRAIN_COUNTS, *_TEST_COUNTS)),
        ]
    )
    return create_small_dataframe(spark, rows, schema).selectExpr(
        "date(month) AS month",
        "train_count",
        "test_count",
        "late_count",
        "predicted_late",
        "caught_late",
        "train_correct / train_count AS train_accuracy",
        "1 - (late_count + predicted_late - 2 * caught_late) / test_count AS accuracy",
        "IF(2 * train_late > train_count, late_count, test_count - late_count) / test_count AS baseline_accuracy",
    )


def _fit_monthly_trees(
    trips: DataFrame, months: list[date], settings: TreeSettings
) -> list[DecisionTree]:
    """Fit one tree per month, except the last, on all trips up to and including that month."""
    if len(months) < 2:
        return []
    train_months = [month.isoformat() for month in months[:-1]]
    period_index = (
        F.array_position(constant(train_months, "array<date>"), month_start("date")) - 1
    )
    train_trips = trips.filter(F.col("date") < months[-1]).withColumn(
        "arrival", arrival()
    )
    return fit_trees(
        train_trips,
        period_index,
        len(train_months),
        TRIPS.id_column,
        "arrival",
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        LATE,
        settings,
    )


def _evaluate_month(trips: DataFrame, month: date, tree: DecisionTree) -> tuple:
    predictions = trips.filter(
        F.col("date").between(month, F.last_day(F.lit(month)))
    ).select(
        is_high_delay().alias("late"),
        (tree.prediction(tree.leaf()) == LATE).alias("predicted"),
    )
    return predictions.selectExpr(
        *(f"count_if({condition})" for condition in _TEST_COUNTS.values())
    ).first()


@job
def delay_model_backtest(
    spark: SparkSession,
    data_dir: str,
    bins: int = TreeSettings.bins,
    edge_sample: int = TreeSettings.edge_sample,
) -> DataFrame:
    """Backtest the delay model, retrained monthly on past trips only, against a majority-class baseline."""
    return run_monthly_backtest(
        read_table(spark, data_dir, TRIPS), TreeSettings(bins, edge_sample)
    )
