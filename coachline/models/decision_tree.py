"""A Gini decision tree, trained with one DataFrame aggregation per level and scored as a column expression.

MLlib's trees store a dense row of bins per record, so with one-hot encoded route names their cost would
scale with records times routes. Counting rows per feature value and class supports any number of
categories and classes, and produces the same tree regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, compress
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.execution import materialize, materialize_with_total, ensure_parallelism
from coachline.functions.aggregates import total
from coachline.functions.columns import constant
from coachline.functions.numeric import clean_numeric, deterministic_rand
from coachline.models.tree_counts import PartialTree, compute_partial_counts
from coachline.operators.joins import LookupTable
from coachline.operators.sampling import SEED
from coachline.sources.inline import create_small_dataframe

NODE_SCHEMA = "node int, prediction string, probability double, feature string, threshold double, category string"

_ROOT = 1
_BIN_COLUMN = "_bin"
_SIDES = ("failed", "passed")
# Up to this many feature values, splits are evaluated on the driver. There is at most one count per value to collect.
_MAX_IN_MEMORY_VALUES = 1_500_000


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters that control tree size and candidate thresholds.

    Each numeric feature has up to ``bins`` thresholds, at the quantiles of a hash sample of about ``edge_sample``
    training rows. The sample only determines the candidates: every split is evaluated on all training rows.
    """

    bins: int = 256
    edge_sample: int = 10_000
    max_depth: int = 5
    min_leaf: int = 30


class Leaf(NamedTuple):
    """The majority class (first in sort order on ties) and positive-class fraction of a leaf's training rows."""

    prediction: str | None
    probability: float


class Split(NamedTuple):
    """A split condition: ``feature >= threshold``, or ``feature`` equals ``category`` if there is no threshold."""

    feature: str
    threshold: float | None
    category: str | None

    def test(self, value: Column) -> Column:
        """Return whether a feature value satisfies the split condition."""
        return (
            value.eqNullSafe(self.category)
            if self.threshold is None
            else value >= self.threshold
        )

    def describe(self, passed: bool) -> str:
        """Format the condition for one branch of the split."""
        if self.threshold is not None:
            return f"{self.feature} {'>=' if passed else '<'} {self.threshold}"
        value = "null" if self.category is None else repr(self.category)
        return f"{self.feature} {'is' if passed else 'is not'} {value}"


@dataclass
class DecisionTree:
    """A tree with node IDs starting at 1. Rows that fail the condition at ``n`` go to ``2n``, others to ``2n + 1``.

    ``training_hits`` is the number of correctly predicted training rows. It is not persisted with the tree.
    """

    splits: dict[int, Split]
    leaves: dict[int, Leaf]
    training_hits: int | None = field(default=None, compare=False)

    def leaf(self) -> Column:
        """Return each row's leaf ID. Null and non-finite numbers count as 0; unseen categories match no condition."""
        features = {
            split.feature: split.threshold is None for split in self.splits.values()
        }
        values = {
            name: F.col(name) if is_categorical else clean_numeric(name)
            for name, is_categorical in features.items()
        }
        return _route_to_leaf(
            _ROOT,
            {
                node: split.test(values[split.feature])
                for node, split in self.splits.items()
            },
        )

    def probability(self, leaf_id: Column) -> Column:
        """Return the positive-class fraction of the leaf's training rows, or 0 if there were none."""
        probabilities = _build_node_lookup(
            {node: leaf.probability for node, leaf in self.leaves.items()}, "double"
        )
        return F.coalesce(probabilities[leaf_id], F.lit(0.0))

    def prediction(self, leaf_id: Column) -> Column:
        """Return the majority class of the leaf's training rows."""
        return _build_node_lookup(
            {node: leaf.prediction for node, leaf in self.leaves.items()}, "string"
        )[leaf_id]

    def rule(self, leaf_id: Column) -> Column:
        """Return the decision path from the root to the leaf as readable text."""
        paths = {_ROOT: []}
        for node, split in sorted(self.splits.items()):
            paths |= {
                2 * node + passed: [*paths[node], split.describe(passed)]
                for passed in (False, True)
            }
        return _build_node_lookup(
            {node: " and ".join(path) or "always" for node, path in paths.items()},
            "string",
        )[leaf_id]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as one row per node. Splits store raw category values, so no encoder is needed."""
        rows = [(node, *leaf, None, None, None) for node, leaf in self.leaves.items()]
        rows += [(node, None, None, *split) for node, split in self.splits.items()]
        return create_small_dataframe(spark, rows, NODE_SCHEMA)

    @classmethod
    def from_table(cls, nodes: DataFrame) -> DecisionTree:
        """Load a model serialised by `to_table`."""
        rows = nodes.collect()
        splits = {
            row.node: Split(row.feature, row.threshold, row.category)
            for row in rows
            if row.feature
        }
        return cls(
            splits,
            {
                row.node: Leaf(row.prediction, row.probability)
                for row in rows
                if not row.feature
            },
        )


def fit_tree(
    train_df: DataFrame,
    id_column: str,
    label: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str] = (),
    positive_class: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DecisionTree:
    """Fit a tree to predict the string column ``label``, which may have any number of classes, including null.

    Categorical features use one-vs-rest splits on every value, including null. Leaves store the probability of
    ``positive_class``. ``train_df`` is read once; all levels are trained from a checkpoint of the required columns.
    """
    return fit_trees(
        train_df,
        F.lit(0),
        1,
        id_column,
        label,
        numeric_columns,
        categorical_columns,
        positive_class,
        settings,
    )[0]


def fit_trees(
    train_df: DataFrame,
    period: Column,
    num_periods: int,
    id_column: str,
    label: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str] = (),
    positive_class: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> list[DecisionTree]:
    """Fit one tree per ``period``, from 0 to ``num_periods - 1``, on that and all earlier periods; see `fit_tree`.

    The trees share one checkpoint and one scan per level, but no data leaks into an earlier period's tree.
    """
    # Adding 0 turns -0.0 into 0.0, which Bucketizer would otherwise put in different bins.
    numeric_exprs = [
        (clean_numeric(name) + 0.0).alias(name) for name in numeric_columns
    ]
    rand = deterministic_rand(SEED + 1, id_column).alias("_draw")
    projected = train_df.select(
        period.alias("_period"),
        rand,
        F.col(label).alias("_class"),
        *numeric_exprs,
        *categorical_columns,
    )
    rows, size = materialize_with_total(ensure_parallelism(projected))
    period_counts = (
        dict(rows.groupBy("_period").count().collect())
        if num_periods > 1
        else {0: size}
    )
    sizes = list(
        accumulate(period_counts.get(tree_idx, 0) for tree_idx in range(num_periods))
    )
    edges_by_tree = _compute_bin_edges(
        rows,
        numeric_columns,
        [settings.edge_sample / max(size, 1) for size in sizes],
        settings.bins,
    )
    # Bin rows on the union of all trees' edges, but restrict each tree to splitting on its own.
    edges = {
        name: sorted(
            {edge for tree_edges in edges_by_tree for edge in tree_edges[name]}
        )
        for name in numeric_columns
    }
    partial_trees = [
        PartialTree(
            cuts={
                feature: np.searchsorted(edges[name], tree_edges[name])
                for feature, name in enumerate(numeric_columns)
            }
        )
        for tree_edges in edges_by_tree
    ]
    binned = _assign_bins(rows, edges).withColumn(
        "node", _ROOT * num_periods + F.col("_period")
    )
    search = _SplitSearch(
        numeric_columns,
        categorical_columns,
        settings.min_leaf,
        sum(sizes),
        partial_trees,
    )
    trees = [DecisionTree({}, {}, 0) for _ in sizes]
    frontier = [
        _ROOT * num_periods + tree_idx
        for tree_idx, size in enumerate(sizes)
        if size >= 2 * settings.min_leaf
    ]
    while frontier := [
        node_key
        for node_key in frontier
        if node_key // num_periods < 2**settings.max_depth
    ]:
        best_splits, frontier = search.best_splits(binned, frontier), []
        for node_key, best in best_splits:
            (node, tree_idx), name = (
                divmod(node_key, num_periods),
                search.features[best.feature],
            )
            trees[tree_idx].splits[node] = Split(
                name, edges[name][best.bin] if name in edges else None, best.category
            )
            partial_trees[tree_idx].tests[node] = best.feature, best.bin, best.category
            children = compress(
                (2 * node, 2 * node + 1), (best.failed_open, best.passed_open)
            )
            frontier += [child * num_periods + tree_idx for child in children]
    for node_key, *leaf, num_correct in _compute_leaves(
        search.counts(binned, range(1)), positive_class
    ).collect():
        node, tree_idx = divmod(node_key, num_periods)
        trees[tree_idx].leaves[node] = Leaf(*leaf)
        trees[tree_idx].training_hits += num_correct
    return trees


class _BestSplit(NamedTuple):
    feature: int
    bin: int | None
    category: str | None
    failed_open: bool
    passed_open: bool


class _SplitSearch:
    """Finds the best split for every frontier node in one scan of the binned training rows.

    A split's score is the sum, over both children, of the squared class counts divided by the child's row count.
    Counts stay in long format, one row per class, so more classes add no columns. If a class has t rows in the node
    and p pass, ``rows`` sums t, ``squares`` t * t, ``passed`` p, ``passed_squares`` p * p and ``crossed`` t * p.
    """

    def __init__(
        self,
        numeric_columns: Sequence[str],
        categorical_columns: Sequence[str],
        min_leaf: int,
        rows: int,
        trees: Sequence[PartialTree] = (),
    ):
        self.features = [*numeric_columns, *categorical_columns]
        self._bins = [name + _BIN_COLUMN for name in numeric_columns]
        self._categories = categorical_columns
        self._trees = trees or [PartialTree()]
        self._min_leaf, self._is_small = (
            min_leaf,
            rows * len(self.features) <= _MAX_IN_MEMORY_VALUES,
        )
        # Keep squared counts exact so that equal scores tie regardless of summation order.
        self._count_type = "bigint" if rows < 2**30 else "decimal(16, 0)"

    def counts(self, binned: DataFrame, features: range) -> DataFrame:
        """Run `compute_partial_counts` for the given features at the trees' current leaves."""
        return compute_partial_counts(
            binned, self._bins, self._categories, self._trees, features
        )

    def best_splits(
        self, binned: DataFrame, frontier: Sequence[int]
    ) -> list[tuple[int, _BestSplit]]:
        """Return each splittable frontier node with its best split and whether each child can be split further."""
        counts = (
            self.counts(binned, range(len(self.features)))
            .where(f"node IN ({', '.join(map(str, frontier))})")
            .groupBy("node", "feature", "bin", "category", "_class")
            .agg(F.sum("n").cast(self._count_type).alias("n"))
        )
        return sorted(
            self._rate_in_memory(counts.toArrow().to_pandas())
            if self._is_small
            else self._rate(counts)
        )

    def _rate(self, counts: DataFrame) -> list[tuple[int, _BestSplit]]:
        # Wrap the class in a struct to make the join key null-safe.
        counts = materialize(counts.withColumn("key", F.struct("_class")))
        size = F.col("class_rows")
        class_counts = (
            counts.where("feature = 0")
            .groupBy("node", "key")
            .agg(F.sum("n").alias("class_rows"))
        )
        class_lookup = LookupTable(class_counts, ["node", "key"])
        node_totals = class_lookup.table.groupBy("node").agg(
            F.sum(size).alias("rows"), F.sum(size * size).alias("squares")
        )
        # Each category is its own window partition, so running sums span only a numeric feature's few bins.
        window_sql = "OVER (PARTITION BY node, feature, category{} ORDER BY bin DESC)"
        sums = {
            "passed": "n",
            "passed_squares": "n * (2 * p - n)",
            "crossed": "n * class_rows",
        }
        candidates = (
            class_lookup.join(counts)
            .selectExpr("*", f"sum(n) {window_sql.format(', _class')} AS p")
            .groupBy("node", "feature", "category", "bin")
            .agg(
                *(
                    F.expr(f"sum(sum({term})) {window_sql.format('')} AS {name}")
                    for name, term in sums.items()
                )
            )
            .join(F.broadcast(node_totals), "node")
            .selectExpr(
                "*",
                "rows - passed AS failed",
                "squares - 2 * crossed + passed_squares AS failed_squares",
            )
            .where(f"least(passed, failed) >= {self._min_leaf}")
        )
        is_splittable = (
            f"{side} >= {2 * self._min_leaf} AND {side}_squares < {side} * {side}"
            for side in _SIDES
        )
        score = " + ".join(
            f"double({side}_squares) / double({side})" for side in _SIDES
        )
        split_struct = f"struct(feature, bin, category, {', '.join(is_splittable)})"
        # Break ties by lowest feature index, then by highest bin or category.
        best = F.expr(
            f"max_by({split_struct}, struct({score}, -feature, bin, category))"
        )
        return [
            (node, _BestSplit(*split))
            for node, split in candidates.groupBy("node").agg(best).collect()
        ]

    def _rate_in_memory(self, counts: pd.DataFrame) -> list[tuple[int, _BestSplit]]:
        """Compute the same result as `_rate` in pandas, avoiding the shuffles that dominate runtime on small tables."""

        def group_by_feature(pdf: pd.DataFrame, *keys: str):
            return pdf.groupby(["node", "feature", *keys], dropna=False, sort=False)

        counts = counts.sort_values("bin", ascending=False)
        counts["squared"] = counts.n * (
            2 * group_by_feature(counts, "category", "_class").n.cumsum() - counts.n
        )
        counts["crossed"] = counts.n * group_by_feature(counts, "_class").n.transform(
            "sum"
        )
        sum_columns = ["n", "squared", "crossed"]
        candidates = (
            group_by_feature(counts, "category", "bin")[sum_columns]
            .sum()
            .reset_index()
            .sort_values("bin", ascending=False)
        )
        rows, _, squares = (
            group_by_feature(candidates)[sum_columns].transform("sum").to_numpy().T
        )
        passed, passed_squares, cross_term = (
            group_by_feature(candidates, "category")[sum_columns].cumsum().to_numpy().T
        )
        child_stats = (rows - passed, squares - 2 * cross_term + passed_squares), (
            passed,
            passed_squares,
        )
        candidates["merit"] = sum(
            sum_squares / size.clip(1) for size, sum_squares in child_stats
        )
        for side, (size, sum_squares) in zip(_SIDES, child_stats):
            candidates[f"{side}_open"] = (size >= 2 * self._min_leaf) & (
                sum_squares < size * size
            )
        valid_splits = candidates[
            np.minimum(passed, rows - passed) >= self._min_leaf
        ].astype({"bin": "Int64"})
        ranked = valid_splits.sort_values(
            ["merit", "feature", "bin", "category"],
            ascending=[False, True, False, False],
        )
        best = ranked.drop_duplicates("node")[["node", *_BestSplit._fields]].astype(
            object
        )
        return [
            (node, _BestSplit(*split))
            for node, *split in best.where(best.notna(), None).itertuples(index=False)
        ]


def _compute_leaves(counts: DataFrame, positive_class: str | None) -> DataFrame:
    """Compute each node's `Leaf` fields and majority-class row count from the counts of any single feature."""
    label, count = F.col("_class"), F.col("n")
    majority_class = F.min_by(label, F.struct(-count, label.isNull(), label))
    probability = total(F.when(label == F.lit(positive_class), count)) / F.sum(count)
    class_counts = counts.groupBy("node", label).agg(F.sum(count).alias("n"))
    return class_counts.groupBy("node").agg(majority_class, probability, F.max(count))


def _compute_bin_edges(
    rows: DataFrame,
    numeric_columns: Sequence[str],
    fractions: Sequence[float],
    bins: int,
) -> list[dict[str, list[float]]]:
    """Compute feature bin edges per period from a sample of rows up to it. ``fractions`` must be non-increasing."""
    sampled_df = rows.where(
        F.col("_draw") < constant(fractions, "array<double>")[F.col("_period")]
    )
    sample = sampled_df.select("_period", "_draw", *numeric_columns).toArrow()
    period, rand, *columns = (column.to_numpy() for column in sample.columns)
    masks = (
        (period <= period_idx) & (rand < fraction)
        for period_idx, fraction in enumerate(fractions)
    )
    return [
        {
            name: _compute_quantile_edges(values[mask], bins)
            for name, values in zip(numeric_columns, columns)
        }
        for mask in masks
    ]


def _compute_quantile_edges(sample: np.ndarray, bins: int) -> list[float]:
    """Return bin edges at the sample's quantiles, bounded by negative and positive infinity."""
    values = np.sort(sample)
    if len(np.unique(values)) > bins:
        values = values[np.arange(bins) * len(values) // bins]
    return [-math.inf, *(np.unique(values).tolist() or [0.0]), math.inf]


def _assign_bins(rows: DataFrame, edges: Mapping[str, list[float]]) -> DataFrame:
    """Add a bin index column for each numeric feature. Lower edges are inclusive."""
    output_columns = [name + _BIN_COLUMN for name in edges]
    return Bucketizer(
        splitsArray=list(edges.values()),
        inputCols=list(edges),
        outputCols=output_columns,
    ).transform(rows)


def _route_to_leaf(node: int, conditions: Mapping[int, Column]) -> Column:
    if node not in conditions:
        return F.lit(node)
    return F.when(conditions[node], _route_to_leaf(2 * node + 1, conditions)).otherwise(
        _route_to_leaf(2 * node, conditions)
    )


def _build_node_lookup(values: Mapping[int, Any], ddl_type: str) -> Column:
    """Build a constant array indexed by node ID."""
    return constant(
        [values.get(node) for node in range(max(values, default=_ROOT) + 1)],
        f"array<{ddl_type}>",
    )
