"""Decision tree classifier for trip delays of 30 minutes or more, and the delay risk report built on it."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.functions.aggregates import most_frequent, pooled_mean, row_count
from coachline.functions.columns import ColumnOrName, all_not_null
from coachline.functions.labels import bin_label, first_match
from coachline.functions.numeric import clean_numeric, round_for_comparison
from coachline.models.classifier import Classifier
from coachline.models.decision_tree import DecisionTree, TreeSettings
from coachline.operators.encoding import one_hot_encode
from coachline.operators.grouping import aggregate_by_keys
from coachline.operators.ranking import ordinal_rank
from coachline.operators.sampling import StratifiedSplit
from coachline.plans.operations.delays import (
    HIGH_DELAY_MINUTES,
    is_high_delay,
    with_delay_score,
)
from coachline.plans.report import HeadlineMetric, TreeReport
from coachline.sources.schemas import TRIPS
from coachline.sources.tables import read_table

IN_TIME, LATE = "in time", "late"
# Input features of the model.
NUMERIC_FEATURES = (
    "distance_km",
    "tickets_sold",
    "occupancy_rate",
    "demand_index",
    "current_frequency",
)
CATEGORICAL_FEATURES = (
    "route_name",
    "departure_slot",
    "bus_class",
    "season_period",
    "day_name",
)
# Inclusive upper bounds for Low and Medium risk.
RISK_THRESHOLDS = (0.33, 0.66)

_DUTY_KEYS = ("route_id", "route_name", "departure_slot", "fleet_id")


def risk_category(risk: ColumnOrName) -> Column:
    """Bin a risk score between 0 and 1 into Low, Medium or High."""
    return bin_label(round_for_comparison(risk), RISK_THRESHOLDS)


def arrival() -> Column:
    """Return the target label of a trip: "late" or "in time"."""
    return first_match({LATE: is_high_delay()}, IN_TIME)


def delay_probability(tree: DecisionTree) -> Column:
    """Return the predicted probability that a trip is late."""
    return tree.probability(tree.leaf())


def split_trips(trips: DataFrame) -> StratifiedSplit:
    """Add ``label`` (1 for a late trip) and create a stratified 75/25 train/test split."""
    return StratifiedSplit(
        trips.withColumn("label", is_high_delay().cast("int")),
        "operational_id",
        "label",
    )


def fit_delay_model(
    split: StratifiedSplit, settings: TreeSettings = TreeSettings()
) -> Classifier:
    """Fit a decision tree that classifies late trips. Leaves with tied classes predict "in time"."""
    labelled_trips = split.rows.withColumn("arrival", arrival())
    return Classifier(
        labelled_trips,
        "operational_id",
        "arrival",
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        LATE,
        settings,
    )


class DelayRisk(TreeReport):
    """Report of route, slot and vehicle combinations, ranked by the mean delay risk of their trips."""

    code = "I1.2"
    title = "delay_risk"
    source = TRIPS
    method = "Classification"
    metric_name = "Accuracy"
    key = _DUTY_KEYS
    optional_inputs = ("delay_reason", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

    @cached_property
    def split(self) -> StratifiedSplit:
        """The stratified train/test split of the trips."""
        return split_trips(self.records)

    @cached_property
    def model(self) -> Classifier:
        """The fitted delay classifier."""
        return fit_delay_model(self.split, self.settings)

    def data_allows_model(self) -> bool:
        return self.split.class_count == 2

    def build(self) -> DataFrame:
        if self.uses_model:
            scored = self.records.withColumn("risk", delay_probability(self.model.tree))
        else:
            scored = with_delay_score(self.records, "risk", self.within)
        # Pre-aggregate by reason so the same scan also yields each combination's most frequent delay reason.
        reason_stats = (
            scored.filter(all_not_null(_DUTY_KEYS))
            .groupBy(*self.within, *_DUTY_KEYS, "delay_reason")
            .agg(
                row_count().alias("trips"),
                F.count_if(is_high_delay()).alias("late_trips"),
                F.count("delay_minutes").alias("timed_trips"),
                F.sum("delay_minutes").alias("minutes"),
                F.max("delay_minutes").alias("worst"),
                F.count("risk").alias("scored_trips"),
                F.sum("risk").alias("risk"),
            )
        )
        duty_stats = aggregate_by_keys(
            reason_stats,
            [*self.within, *_DUTY_KEYS],
            trip_count=F.sum("trips"),
            avg_delay_minutes=pooled_mean("minutes", "timed_trips"),
            max_delay_minutes=F.max("worst"),
            high_delay_count=F.sum("late_trips"),
            avg_delay_risk_probability=pooled_mean("risk", "scored_trips"),
            main_delay_reason=most_frequent("delay_reason", "trips"),
        )
        sort_order = [
            round_for_comparison("avg_delay_risk_probability").desc(),
            round_for_comparison("avg_delay_minutes").desc(),
            *_DUTY_KEYS,
        ]
        ranked = ordinal_rank(duty_stats, sort_order, "risk_rank", self.within)
        return ranked.withColumn(
            "risk_category", risk_category("avg_delay_risk_probability")
        )

    def headline(self) -> HeadlineMetric:
        if not self.uses_model:
            return HeadlineMetric(
                None,
                "Rule: each delay as a share of the 95th percentile of all delays.",
            )
        notes = f"Decision tree for delays of {HIGH_DELAY_MINUTES} minutes or more, tested on a held-out quarter."
        return HeadlineMetric(self.model.test_accuracy(), notes)


@job
def delay_risk(
    spark: SparkSession,
    data_dir: str,
    bins: int = TreeSettings.bins,
    edge_sample: int = TreeSettings.edge_sample,
) -> DataFrame:
    """Rank route, slot and vehicle combinations by the delay risk predicted by a decision tree."""
    return DelayRisk(
        read_table(spark, data_dir, TRIPS), settings=TreeSettings(bins, edge_sample)
    ).table


@job
def delay_risk_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank route, slot and vehicle combinations by delay relative to the network's 95th percentile."""
    return DelayRisk(read_table(spark, data_dir, TRIPS), use_models=False).table


@job
def delay_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip to the delay model's training (75%) or test (25%) set, stratified by label."""
    return split_trips(read_table(spark, data_dir, TRIPS)).rows.select(
        "operational_id", "label", "split"
    )


@job
def trip_delay_probabilities(
    spark: SparkSession,
    data_dir: str,
    bins: int = TreeSettings.bins,
    edge_sample: int = TreeSettings.edge_sample,
    *,
    observation: Observation | None = None,
) -> DataFrame:
    """Predict each trip's delay probability and report test accuracy as an observed metric."""
    model = fit_delay_model(
        split_trips(read_table(spark, data_dir, TRIPS)), TreeSettings(bins, edge_sample)
    )
    return model.observed(observation).select(
        "operational_id",
        "label",
        "split",
        model.tree.probability(F.col("leaf_id")).alias("probability"),
        (F.col("predicted") == LATE).cast("int").alias("prediction"),
    )


@job
def delay_tree_leaves(
    spark: SparkSession,
    data_dir: str,
    bins: int = TreeSettings.bins,
    edge_sample: int = TreeSettings.edge_sample,
) -> DataFrame:
    """Return each leaf of the delay model as a readable decision rule with its training and test statistics."""
    return fit_delay_model(
        split_trips(read_table(spark, data_dir, TRIPS)), TreeSettings(bins, edge_sample)
    ).leaves()


@job
def delay_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each trip as numeric features and one-hot indices, for training other models on the same features."""
    trips = read_table(spark, data_dir, TRIPS)
    return one_hot_encode(
        trips,
        "operational_id",
        CATEGORICAL_FEATURES,
        first_position=len(NUMERIC_FEATURES),
    ).select(
        "operational_id",
        is_high_delay().cast("int").alias("label"),
        F.array(*map(clean_numeric, NUMERIC_FEATURES)).alias("numeric_features"),
        "hot_positions",
        "feature_count",
    )
