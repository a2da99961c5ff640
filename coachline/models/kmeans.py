"""Weighted k-means with multiple restarts that share scans of the data.

MLlib's ``KMeans`` would scan the points for every iteration of every restart. Here a single scan samples the next
initial centre for every restart, or runs one iteration for all restarts that have not yet converged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachline.execution import (
    materialize,
    get_num_partitions,
    register_module_by_value,
    ensure_parallelism,
)
from coachline.operators.sampling import SEED
from coachline.operators.vectors import (
    dense,
    argmin_distance,
    compute_squared_distances,
)

register_module_by_value(__name__)

_NUM_INIT_CANDIDATES = 4
_SUMMARIES_PER_TASK = 64
# Maximum extra passes for the best restart after convergence, to reassign any remaining points.
_FINISHING_PASSES = 10


class ConvergenceError(RuntimeError):
    """Raised when too many points are still changing clusters after the maximum number of passes."""


class Clustering(NamedTuple):
    """K-means result. Points are assigned to the nearest of ``centres``; ``means`` are those clusters' exact means."""

    centres: np.ndarray
    means: np.ndarray


def fit_kmeans(
    points_df: DataFrame,
    dimension: int,
    k: int,
    num_restarts: int = 10,
    seed: int = SEED,
    tolerance: float = 0.005,
    max_passes: int = 1000,
) -> Clustering:
    """Fit k-means on a non-empty ``points_df`` and return the restart with the lowest sum of squared distances.

    A restart has converged once at most a fraction ``tolerance`` of the total weight is nearer to another cluster's
    mean than to its own. Raises `ConvergenceError` if any restart has not converged after ``max_passes``. Returns
    fewer than ``k`` clusters only if there are fewer than ``k`` distinct vectors.
    """
    table = _PointTable(points_df, dimension, seed)
    rng = np.random.default_rng(seed)
    centres = _init_kmeans_plus_plus(table, k, num_restarts, rng)
    means = centres.copy()
    costs = np.full(num_restarts, np.inf)
    active, num_passes = np.arange(num_restarts), 0
    while len(active):
        if (num_passes := num_passes + 1) > max_passes:
            raise ConvergenceError(
                f"{len(active)} of {num_restarts} k-means restarts still moved after {max_passes} passes."
            )
        next_means, costs[active], reassigned_fraction = _run_lloyd_iteration(
            table, centres[active], means[active], rng
        )
        is_unconverged = (reassigned_fraction > tolerance) | (num_passes == 1)
        active = active[is_unconverged]
        centres[active], means[active] = means[active], next_means[is_unconverged]
    # Compare costs with a tolerance so that floating-point summation order does not break ties between restarts.
    best_restart = int(np.argmax(costs <= costs.min() * (1 + 1e-9)))
    result = current = Clustering(centres[best_restart], means[best_restart])
    for _ in range(_FINISHING_PASSES):
        (next_means,), _, (reassigned_fraction,) = _run_lloyd_iteration(
            table, current.centres[None], current.means[None], rng
        )
        result = current if reassigned_fraction <= tolerance else result
        if not reassigned_fraction:
            break
        current = Clustering(current.means, next_means)
    return result


class _PointTable:
    """Checkpointed points with the two aggregations k-means needs: candidate sampling and cluster sums."""

    def __init__(self, points_df: DataFrame, dimension: int, seed: int):
        hashed_df = materialize(
            points_df.select(
                "vector", "weight", F.xxhash64(F.lit(seed), "vector").alias("hash")
            )
        )
        self._points = (
            hashed_df
            if (partitioned_df := ensure_parallelism(hashed_df)) is hashed_df
            else materialize(partitioned_df)
        )
        self._tasks = get_num_partitions(self._points)
        self.dimension = dimension

    def draw(
        self, centres: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost of each set of ``centres`` and candidates sampled in proportion to their contribution to it.

        Each point's hash gives an exponential variate whose rate is its cost contribution; the smallest is selected.
        """
        multipliers = (
            rng.integers(
                2**64, size=(len(centres), _NUM_INIT_CANDIDATES), dtype=np.uint64
            )
            | 1
        )

        def sample_batch(
            matrix: np.ndarray, weights: np.ndarray, hashes: np.ndarray
        ) -> np.ndarray:
            sq_distances = (
                _squared_distances(matrix, centres).min(axis=2).T
                if centres.shape[1]
                else np.ones((len(centres), 1))
            )
            rates = weights * sq_distances
            priorities = rates[:, None] / -np.log(
                ((multipliers[..., None] * hashes >> 12) + 0.5) / 2**52
            )
            costs = np.broadcast_to(rates.sum(axis=1, keepdims=True), multipliers.shape)
            return np.dstack(
                [costs, priorities.max(axis=2), matrix[priorities.argmax(axis=2)]]
            )

        def merge_samples(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            selected = np.where(left[..., 1:2] >= right[..., 1:2], left, right)
            return np.dstack([left[..., 0] + right[..., 0], selected[..., 1:]])

        samples = self._summary(
            sample_batch, merge_samples, (*multipliers.shape, self.dimension + 2)
        )
        return samples[:, 0, 0], samples[..., 2:]

    def cluster_sums(self, before: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return the weighted vector sum, weight, cost and newly assigned weight for each restart and cluster.

        New assignments are relative to the previous centres, ``before``.
        """
        num_restarts, k, dimension = centres.shape

        def sum_batch(
            matrix: np.ndarray, weights: np.ndarray, _: np.ndarray
        ) -> np.ndarray:
            sq_distances = _squared_distances(matrix, centres)
            assignments = argmin_distance(sq_distances)
            membership = (assignments[..., None] == np.arange(k)) * weights[
                :, None, None
            ]
            reassigned = (
                membership
                * (assignments != argmin_distance(_squared_distances(matrix, before)))[
                    ..., None
                ]
            )
            vector_sums = np.tensordot(membership, matrix, (0, 0))
            return np.dstack(
                [
                    vector_sums,
                    membership.sum(axis=0),
                    (membership * sq_distances).sum(axis=0),
                    reassigned.sum(axis=0),
                ]
            )

        return self._summary(sum_batch, np.add, (num_restarts, k, dimension + 3))

    def _summary(
        self, summarize: Callable, merge: Callable, shape: tuple[int, ...]
    ) -> np.ndarray:
        """Summarise each batch and tree-reduce with ``merge``, so that the driver collects only a few summaries."""
        dimension = self.dimension

        def deserialize(batch: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
            return (
                np.frombuffer(summary).reshape(shape)
                for summary in batch["summary"].to_pylist()
            )

        def merge_summaries(
            summaries: Iterator[np.ndarray],
        ) -> Iterator[pa.RecordBatch]:
            if (first := next(summaries, None)) is not None:
                yield pa.record_batch(
                    [[reduce(merge, summaries, first).tobytes()]], ["summary"]
                )

        def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
            weights = batch["weight"].to_numpy().astype(float)
            hashes = batch["hash"].to_numpy().view(np.uint64)
            return summarize(dense(batch["vector"], dimension), weights, hashes)

        partials_df = self._points.mapInArrow(
            lambda batches: merge_summaries(map(summarize_batch, batches)),
            "summary binary",
        )
        num_partitions = self._tasks
        while num_partitions > _SUMMARIES_PER_TASK:
            num_partitions = -(-num_partitions // _SUMMARIES_PER_TASK)
            partials_df = partials_df.repartition(num_partitions).mapInArrow(
                lambda batches: merge_summaries(
                    summary for batch in batches for summary in deserialize(batch)
                ),
                "summary binary",
            )
        return reduce(merge, deserialize(partials_df.toArrow()))


def _init_kmeans_plus_plus(
    table: _PointTable, k: int, num_restarts: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise centres with greedy k-means++ (Arthur and Vassilvitskii, 2007), choosing the lowest-cost candidate.

    Each pass evaluates the candidates for one centre and, for each of them, samples candidates for the next centre.
    """
    centres = np.zeros((num_restarts, 0, table.dimension))
    restart_ids = np.arange(num_restarts)
    costs, candidates = table.draw(centres, rng)
    while centres.shape[1] < k and costs.all():
        trial_centres = np.concatenate(
            [
                centres.repeat(_NUM_INIT_CANDIDATES, axis=0),
                np.concatenate(candidates)[:, None],
            ],
            axis=1,
        )
        costs, candidates = table.draw(trial_centres, rng)
        trial_costs = costs.reshape(num_restarts, _NUM_INIT_CANDIDATES)
        best = restart_ids * _NUM_INIT_CANDIDATES + np.argmax(
            trial_costs <= trial_costs.min(axis=1, keepdims=True) * (1 + 1e-9), axis=1
        )
        centres = trial_centres[best]
        costs = costs[best]
        candidates = candidates[best]
    return centres


def _run_lloyd_iteration(
    table: _PointTable,
    before: np.ndarray,
    centres: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, ...]:
    """Run one Lloyd iteration and return each restart's next centres, cost and fraction of weight reassigned."""
    sums = table.cluster_sums(before, centres)
    vector_sums = sums[..., :-3]
    weights = sums[..., -3]
    costs = sums[..., -2]
    reassigned = sums[..., -1]
    means = np.divide(
        vector_sums,
        weights[..., None],
        out=centres.copy(),
        where=weights[..., None] > 0,
    )
    reassigned_fraction = reassigned.sum(axis=1) / weights.sum(axis=1)
    for restart, cluster in np.argwhere(weights == 0):
        means[restart, cluster], reassigned_fraction[restart] = (
            table.draw(means[[restart]], rng)[1][0, 0],
            1.0,
        )
    return means, costs.sum(axis=1), reassigned_fraction


def _squared_distances(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances indexed by point, set of centres, and centre."""
    return compute_squared_distances(matrix, np.concatenate(centres)).reshape(
        len(matrix), *centres.shape[:2]
    )
