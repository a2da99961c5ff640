"""Classify vehicle status using a decision tree trained on mechanic-assigned labels, or using fixed thresholds."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.execution import materialize
from coachline.functions.aggregates import row_count, total
from coachline.functions.numeric import finite
from coachline.models.classifier import Classifier
from coachline.models.decision_tree import TreeSettings
from coachline.operators.grouping import aggregate_by_keys, table_stats
from coachline.operators.sampling import StratifiedSplit
from coachline.plans.maintenance.rules import latest_checks, status_by_rules
from coachline.plans.report import HeadlineMetric, TreeReport
from coachline.sources.schemas import MAINTENANCE
from coachline.sources.tables import read_table

# Inspection columns used as decision tree features.
FEATURES = (
    "engine_score",
    "brake_score",
    "tire_score",
    "ac_score",
    "electrical_score",
    "health_score",
    "risk_score",
    "km_since_service",
    "days_to_service",
    "downtime_hours",
)
PREDICTION_COLUMN = "predicted_fleet_status"


def split_inspections(maintenance: DataFrame) -> StratifiedSplit:
    """Hold out 25% of records for testing, stratified by status unless any class has only one record."""
    return StratifiedSplit(
        maintenance, "maintenance_id", "fleet_status", pool_if_lone=True
    )


def fit_status_model(
    split: StratifiedSplit, settings: TreeSettings = TreeSettings()
) -> Classifier:
    """Fit a decision tree to the status labels in the training rows of `split_inspections`, including older records."""
    return Classifier(
        split.rows, "maintenance_id", "fleet_status", FEATURES, settings=settings
    )


def compute_rule_agreement(maintenance: DataFrame) -> DataFrame:
    """Compute the confusion matrix of recorded status against rule-based status."""
    predictions = maintenance.withColumn(PREDICTION_COLUMN, status_by_rules())
    confusion_matrix = materialize(
        aggregate_by_keys(
            predictions, ["fleet_status", PREDICTION_COLUMN], record_count=row_count()
        )
    )
    record_count = F.col("record_count")
    class_size = F.sum(record_count).over(Window.partitionBy("fleet_status"))
    correct_count = total(
        F.when(F.col("fleet_status") == F.col(PREDICTION_COLUMN), record_count)
    )
    return confusion_matrix.withColumns(
        {
            "class_size": class_size,
            "class_share": record_count / class_size,
            "accuracy": table_stats(
                confusion_matrix, share=correct_count / F.sum(record_count)
            )["share"],
        }
    )


class FleetHealth(TreeReport):
    """Each vehicle's latest record with its predicted status, sorted by descending risk score."""

    code = "I2.1"
    title = "fleet_health"
    source = MAINTENANCE
    method = "Classification"
    metric_name = "Accuracy"
    key = ("fleet_id",)
    optional_inputs = ("fleet_type", "bus_class", *FEATURES)

    @cached_property
    def split(self) -> StratifiedSplit:
        """The train/test split of the records."""
        return split_inspections(self.records)

    @cached_property
    def model(self) -> Classifier:
        """The decision tree fitted on the training split of the full history."""
        return fit_status_model(self.split, self.settings)

    def data_allows_model(self) -> bool:
        return self.split.class_count >= 2

    def build(self) -> DataFrame:
        status = (
            self.model.tree.prediction(self.model.tree.leaf())
            if self.uses_model
            else status_by_rules()
        )
        predictions = self.records.withColumn(PREDICTION_COLUMN, status)
        vehicle_columns = ["fleet_type", "bus_class"]
        score_columns = [
            "health_score",
            "risk_score",
            "engine_score",
            "brake_score",
            "tire_score",
        ]
        status_columns = [
            "inspection_result",
            "fleet_status",
            PREDICTION_COLUMN,
            "maintenance_priority",
        ]
        return (
            latest_checks(
                predictions,
                ["date", *vehicle_columns, *score_columns, *status_columns],
                self.within,
            )
            .select(
                *self.within,
                "date",
                "fleet_id",
                *vehicle_columns,
                *score_columns,
                *status_columns,
            )
            .withColumn("health_score", finite("health_score"))
            .orderBy(
                *self.within,
                F.desc("risk_score"),
                F.asc_nulls_last("health_score"),
                "fleet_id",
            )
        )

    def headline(self) -> HeadlineMetric:
        if not self.uses_model:
            return HeadlineMetric(
                None,
                "Rule: fixed limits on health, risk, inspection and days to service.",
            )
        return HeadlineMetric(
            self.model.test_accuracy(),
            "Decision tree of all checks, tested on a held-out quarter.",
        )


@job
def fleet_health(
    spark: SparkSession,
    data_dir: str,
    bins: int = TreeSettings.bins,
    edge_sample: int = TreeSettings.edge_sample,
) -> DataFrame:
    """Predict each vehicle's current status with a decision tree trained on historical status labels."""
    return FleetHealth(
        read_table(spark, data_dir, MAINTENANCE),
        settings=TreeSettings(bins, edge_sample),
    ).table


@job
def fleet_health_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vehicle's current status by applying fixed thresholds to its latest inspection."""
    return FleetHealth(read_table(spark, data_dir, MAINTENANCE), use_models=False).table


@job
def fleet_status_predictions(
    spark: SparkSession,
    data_dir: str,
    bins: int = TreeSettings.bins,
    edge_sample: int = TreeSettings.edge_sample,
    *,
    observation: Observation | None = None,
) -> DataFrame:
    """Return each record's decision tree leaf and predicted status, with test accuracy as an observed metric."""
    model = fit_status_model(
        split_inspections(read_table(spark, data_dir, MAINTENANCE)),
        TreeSettings(bins, edge_sample),
    )
    predicted = F.col("predicted").alias(PREDICTION_COLUMN)
    return model.observed(observation).select(
        "maintenance_id", "fleet_status", "split", "leaf_id", predicted
    )


@job
def fleet_status_tree_leaves(
    spark: SparkSession,
    data_dir: str,
    bins: int = TreeSettings.bins,
    edge_sample: int = TreeSettings.edge_sample,
) -> DataFrame:
    """Return the status tree's leaves as readable decision rules, each with its training and test accuracy."""
    split = split_inspections(read_table(spark, data_dir, MAINTENANCE))
    return fit_status_model(split, TreeSettings(bins, edge_sample)).leaves()


@job
def fleet_status_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rule-based status with mechanic-assigned labels in a confusion matrix with overall accuracy."""
    return compute_rule_agreement(read_table(spark, data_dir, MAINTENANCE))
