"""A decision tree classifier bundled with its training and test data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from coachline.functions.aggregates import accuracy
from coachline.models.decision_tree import TreeSettings, fit_tree
from coachline.operators.grouping import aggregate_by_keys
from coachline.operators.sampling import TEST, TRAIN

TEST_ACCURACY = "test_accuracy"


class Classifier:
    """A tree that predicts the string column ``label``, fitted on records whose ``split`` is "train"; see `fit_tree`."""

    def __init__(
        self,
        records: DataFrame,
        id_column: str,
        label: str,
        numeric_columns: Sequence[str],
        categorical_columns: Sequence[str] = (),
        positive_class: str | None = None,
        settings: TreeSettings = TreeSettings(),
    ):
        self._records = records
        self._label = label
        train_df = records.filter(F.col("split") == TRAIN)
        self.tree = fit_tree(
            train_df,
            id_column,
            label,
            numeric_columns,
            categorical_columns,
            positive_class,
            settings,
        )

    @cached_property
    def scored(self) -> DataFrame:
        """All records, including training rows, with their ``leaf_id`` and ``predicted`` label."""
        with_leaf_id = self._records.withColumn("leaf_id", self.tree.leaf())
        return with_leaf_id.withColumn(
            "predicted", self.tree.prediction(F.col("leaf_id"))
        )

    def observed(self, observation: Observation | None = None) -> DataFrame:
        """Return `scored` with a ``test_accuracy`` metric, sent on execution to ``observation`` or query listeners."""
        return self.scored.observe(observation or TEST_ACCURACY, self._test_accuracy())

    def test_accuracy(self) -> float | None:
        """Return the accuracy on the test set, or None if it is empty."""
        return self.scored.agg(self._test_accuracy()).first()[0]

    def leaves(self) -> DataFrame:
        """Return each leaf's decision rule, prediction, and total and correct row counts for training and test."""
        is_correct = F.col(self._label).eqNullSafe(F.col("predicted"))
        counts = {}
        for split in (TRAIN, TEST):
            counts[f"{split}_rows"] = F.count_if(F.col("split") == split)
            counts[f"{split}_correct"] = F.count_if(
                (F.col("split") == split) & is_correct
            )
        leaf_id = F.col("leaf_id")
        leaf_columns = self.tree.rule(leaf_id).alias("rule"), self.tree.prediction(
            leaf_id
        ).alias("predicted")
        return (
            aggregate_by_keys(self.scored, ["leaf_id"], **counts)
            .select(leaf_id, *leaf_columns, *counts)
            .orderBy(leaf_id)
        )

    def _test_accuracy(self) -> Column:
        return accuracy(self._label, "predicted", among=F.col("split") == TEST).alias(
            TEST_ACCURACY
        )
