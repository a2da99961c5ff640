"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008), which MLlib does not provide.

Each tree is built on an executor from its own small sample. The model size depends on the hyperparameters
rather than the table size, so every task gets a copy and scores its rows without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachline.execution import register_module_by_value
from coachline.functions.numeric import clean_numeric, deterministic_rand
from coachline.operators.sampling import SEED

register_module_by_value(__name__)

_WORD_BITS = 64
_ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest, stored as one bounding box per leaf: ``lows < features <= highs``.

    Each tree is padded with empty boxes to a multiple of 64 leaves, so that no 64-bit word spans two trees.
    """

    features: Sequence[str]
    trees: int
    sample_size: int
    lows: np.ndarray | None = None
    highs: np.ndarray | None = None
    path_lengths: np.ndarray | None = None

    def score(self) -> Column:
        """Return each row's anomaly score in (0, 1]. Shorter path lengths give higher scores."""
        if self.sample_size < 2:
            return F.lit(0.5)
        leaves = (self.lows, self.highs, self.path_lengths)
        expected_total = self.trees * average_path_length(self.sample_size)

        @F.arrow_udf("double")
        def anomaly_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            sum_path_lengths = _build_path_length_fn(*leaves)
            for rows in map(_to_matrix, batches):
                totals = [
                    sum_path_lengths(rows[i : i + _ROWS_PER_CHUNK])
                    for i in range(0, len(rows), _ROWS_PER_CHUNK)
                ]
                yield pa.array(2.0 ** (-np.concatenate(totals) / expected_total))

        return anomaly_score(_feature_struct(self.features))


def fit_forest(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    num_trees: int = 100,
    max_samples: int = 256,
    seed: int = SEED,
) -> IsolationForest:
    """Fit an isolation forest on random samples of ``df``. Null and non-finite features are treated as 0.

    Split thresholds are uniform between a node's minimum and maximum, so scores are invariant to shifting
    or scaling a feature. Features therefore need no standardisation, which saves a scan.
    """
    num_rows = df.count()
    sample_size = min(max_samples, num_rows)
    if sample_size < 2:
        return IsolationForest(features, num_trees, sample_size)

    # Sample a bounded pool first, so that only the pool is replicated per tree. Each tree then
    # oversamples candidates from the pool and keeps those with the lowest random values.
    num_candidates = 2 * sample_size + 64
    pool_size = min(num_rows, max(num_trees * sample_size, num_candidates))
    pool_df = df.filter(deterministic_rand(seed, id_column) < pool_size / num_rows)
    candidates_df = (
        pool_df.select(id_column, _feature_struct(features).alias("values"))
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(num_trees - 1))))
        .select(
            "tree", "values", deterministic_rand(seed, "tree", id_column).alias("draw")
        )
        .filter(F.col("draw") < num_candidates / pool_size)
    )

    def fit_tree(candidates: pa.Table) -> pa.Table:
        tree_id = candidates["tree"][0].as_py()
        sample = _to_matrix(candidates.sort_by("draw")["values"].combine_chunks())[
            :sample_size
        ]
        return pa.table(
            {
                "tree": [tree_id],
                "leaves": [
                    _grow_tree(sample, np.random.default_rng([seed, tree_id])).ravel()
                ],
            }
        )

    trees = (
        candidates_df.groupBy("tree")
        .applyInArrow(fit_tree, "tree bigint, leaves array<double>")
        .toArrow()
        .sort_by("tree")
    )
    leaves = np.concatenate(trees["leaves"].to_numpy()).reshape(
        -1, 2 * len(features) + 1
    )
    return IsolationForest(
        features, num_trees, sample_size, *np.hsplit(leaves[:, :-1], 2), leaves[:, -1]
    )


def average_path_length(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_rows`` rows."""
    if num_rows < 2:
        return 0.0
    return 2 * sum(1 / i for i in range(1, num_rows)) - 2 * (num_rows - 1) / num_rows


def _feature_struct(features: Sequence[str]) -> Column:
    return F.struct(*(clean_numeric(name).alias(name) for name in features))


def _to_matrix(values: pa.StructArray) -> np.ndarray:
    return np.column_stack([feature.to_numpy() for feature in values.flatten()])


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Build an isolation tree and return one row per leaf: lower bounds, upper bounds and path length."""
    max_depth = math.ceil(math.log2(len(sample)))
    dimension = sample.shape[1]
    leaves = []

    def split_node(
        rows: np.ndarray, depth: int, lows: list[float], highs: list[float]
    ) -> None:
        splittable = (
            np.flatnonzero((rows != rows[0]).any(axis=0))
            if len(rows) > 1 and depth < max_depth
            else ()
        )
        if len(splittable) == 0:
            leaves.append([*lows, *highs, depth + average_path_length(len(rows))])
            return
        i = splittable[rng.integers(len(splittable))]
        fraction = rng.random()
        threshold = (1 - fraction) * rows[:, i].min() + fraction * rows[:, i].max()
        is_above = rows[:, i] > threshold
        split_node(
            rows[~is_above], depth + 1, lows, [*highs[:i], threshold, *highs[i + 1 :]]
        )
        split_node(
            rows[is_above], depth + 1, [*lows[:i], threshold, *lows[i + 1 :]], highs
        )

    split_node(sample, 0, [-math.inf] * dimension, [math.inf] * dimension)
    return np.pad(leaves, ((0, -len(leaves) % _WORD_BITS), (0, 0)))


def _build_path_length_fn(
    lows: np.ndarray, highs: np.ndarray, path_lengths: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that sums each row's path lengths over all trees without traversing them.

    Split thresholds divide each feature into intervals, each with a bitset of the leaves that cover it.
    Intersecting a row's bitsets gives one leaf per tree, so at most one bit is set per word.
    """
    interval_lookups = []
    for low, high in zip(lows.T, highs.T, strict=True):
        upper_bounds = np.unique(high)
        leaf_mask = (low < upper_bounds[:, None]) & (upper_bounds[:, None] <= high)
        interval_lookups.append(
            (
                upper_bounds,
                np.packbits(leaf_mask, axis=1, bitorder="little").view("<u8"),
            )
        )
    # Append a path length of 0 to each word's entries, used when the word has no bits set.
    padded_lengths = np.pad(path_lengths.reshape(-1, _WORD_BITS), ((0, 0), (0, 1)))
    word_offsets = np.arange(len(padded_lengths)) * padded_lengths.shape[1]

    def sum_path_lengths(rows: np.ndarray) -> np.ndarray:
        leaf_bits = ~np.uint64(0)
        for values, (upper_bounds, bitsets) in zip(
            rows.T, interval_lookups, strict=True
        ):
            leaf_bits &= bitsets[np.searchsorted(upper_bounds, values)]
        return padded_lengths.take(word_offsets + np.bitwise_count(leaf_bits - 1)).sum(
            axis=1
        )

    return sum_path_lengths
