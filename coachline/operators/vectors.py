"""Distances and centroids for weighted sparse vectors.

A points DataFrame has a ``vector`` (a struct of ``indices`` and ``values`` arrays) and a ``weight`` (the number
of records with that vector). Weighting avoids repeating computation for duplicate records.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachline.execution import (
    materialize,
    materialize_with_total,
    register_module_by_value,
)
from coachline.functions.columns import constant
from coachline.functions.numeric import round_for_comparison

register_module_by_value(__name__)

CENTROIDS_PER_PASS = 50_000
# Squared distances use dot products, which leave floating-point error of about 1e-16 where the result should be 0.
_FLOAT_TOLERANCE = 1e-13
_CELLS_PER_CHUNK = 1_000_000


def deduplicate_points(
    df: DataFrame, keys: Sequence[str], weight_column: str
) -> DataFrame:
    """Return one point per group and distinct ``vector``, summing ``weight_column`` into ``weight``."""
    return df.groupBy(*keys, "vector").agg(F.sum(weight_column).alias("weight"))


def compute_centroids(
    points: DataFrame, keys: Sequence[str], dimension: int
) -> DataFrame:
    """Compute each group's total ``weight``, dense ``mean`` vector and mean squared norm (``mean_square``)."""
    # Append a sentinel coordinate (index -1, value 1) to get the group's total weight in the same pass.
    coordinates = F.expr(
        "inline(arrays_zip(array_append(vector.indices, -1), array_append(vector.values, 1D)))"
    )
    sums = (
        points.select(*keys, "weight", coordinates.alias("index", "x"))
        .groupBy(*keys, "index")
        .agg(
            F.expr("sum(weight * x) AS linear"), F.expr("sum(weight * x * x) AS square")
        )
        .groupBy(*keys)
        .agg(
            F.expr("map_from_entries(collect_list(struct(index, linear))) AS linear"),
            F.expr("sum(IF(index < 0, 0D, square)) AS square"),
            F.expr("sum(IF(index < 0, linear, 0D)) AS weight"),
        )
    )
    mean = F.expr(
        f"transform(array_repeat(0, {dimension}), (zero, i) -> coalesce(linear[i], zero) / weight)"
    )
    return sums.select(
        *keys, "weight", mean.alias("mean"), F.expr("square / weight AS mean_square")
    )


def nearest(centroids: np.ndarray, means: np.ndarray | None = None) -> Column:
    """Return a struct of the ``position`` of the centroid nearest to ``vector`` and the ``distance`` to it.

    If ``means`` is given, the distance is measured to the corresponding mean instead.
    """
    targets = centroids if means is None else means

    @F.arrow_udf("position int, distance double")
    def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
        matrix = dense(vectors, centroids.shape[1])
        positions = np.empty(len(matrix), np.int32)
        for chunk in get_row_chunks(len(matrix), len(centroids)):
            positions[chunk] = argmin_distance(
                compute_squared_distances(matrix[chunk], centroids)
            )
        distances = np.linalg.norm(matrix - targets[positions], axis=1)
        return pa.StructArray.from_arrays(
            [positions, distances], ["position", "distance"]
        )

    return find_nearest_centroid("vector")


def argmin_distance(squared_distances: np.ndarray) -> np.ndarray:
    """Return the argmin along the last axis. Distances are rounded to 9 decimals, and ties go to the lowest index."""
    return np.sqrt(squared_distances).round(9).argmin(axis=-1)


def assign_nearest_centroid(
    df: DataFrame,
    centroids: DataFrame,
    label_column: str,
    batch_size: int = CENTROIDS_PER_PASS,
) -> DataFrame:
    """Add a ``nearest`` struct with the string ``label`` of the closest centroid and the ``distance`` to it.

    ``centroids`` comes from `compute_centroids`. Ties go to the smallest label, and the column is null if there
    are no centroids. Centroids are sent to tasks in batches of about ``batch_size``. The result is checkpointed
    between batches so that only one batch is held at a time.
    """

    def update_nearest(assignments: DataFrame, batch: pa.Table) -> DataFrame:
        labels = constant(batch[label_column].to_pylist(), "array<string>")
        candidate = F.struct(
            round_for_comparison("_found.distance").alias("compared"),
            labels[F.col("_found.position")].alias("label"),
            F.col("_found.distance").alias("distance"),
        )
        with_candidate = assignments.withColumn(
            "_found", nearest(build_centroid_matrix(batch))
        )
        return with_candidate.withColumn("nearest", F.least("nearest", candidate)).drop(
            "_found"
        )

    df = df.withColumn(
        "nearest",
        F.lit(None).cast("struct<compared: double, label: string, distance: double>"),
    )
    centroids, centroid_count = materialize_with_total(centroids)
    batch_count = math.ceil(centroid_count / batch_size)
    for batch_index in range(batch_count):
        batch = centroids.filter(
            F.pmod(F.xxhash64(label_column), F.lit(batch_count)) == batch_index
        ).toArrow()
        if batch.num_rows:
            df = update_nearest(
                materialize(df) if batch_index else df, batch.sort_by(label_column)
            )
    return df


def dense(vectors: pa.StructArray, dimension: int) -> np.ndarray:
    """Convert a batch of sparse vectors to a dense matrix with one row per vector."""
    indices, values = vectors.flatten()
    matrix = np.zeros((len(vectors), dimension))
    row_indices = np.repeat(np.arange(len(vectors)), indices.value_lengths().to_numpy())
    matrix[row_indices, indices.flatten().to_numpy()] = values.flatten().to_numpy()
    return matrix


def build_centroid_matrix(centroids: pa.Table) -> np.ndarray:
    """Stack the means from collected `compute_centroids` output into a matrix with one row per centroid."""
    return np.stack(centroids["mean"].to_numpy())


def compute_squared_distances(
    matrix: np.ndarray, centroids: np.ndarray, mean_squares: np.ndarray | None = None
) -> np.ndarray:
    """Compute the squared Euclidean distance from every row to every centroid.

    Given ``mean_squares`` from `compute_centroids`, return the mean squared distance to each cluster's points instead.
    """
    squared_distances = matrix @ (-2 * centroids.T)
    squared_distances += np.square(matrix).sum(axis=1, keepdims=True)
    squared_distances += (
        np.square(centroids).sum(axis=1) if mean_squares is None else mean_squares
    )
    squared_distances[squared_distances < _FLOAT_TOLERANCE] = 0.0
    return squared_distances


def get_row_chunks(num_rows: int, num_columns: int) -> list[slice]:
    """Return row slices that split a ``num_rows`` by ``num_columns`` matrix into chunks of a few megabytes."""
    chunk_size = max(_CELLS_PER_CHUNK // num_columns, 1)
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]
