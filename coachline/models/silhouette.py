"""Silhouette scores (Rousseeuw, 1987) using Euclidean distance, in time linear in the number of points.

The standard formula compares all pairs of points, and MLlib's optimisation only supports squared distances. That
optimisation does give a point's exact root mean square (RMS) distance to all points of a label. This module
estimates the ratio of the mean distance to the RMS distance, which varies far less than the distances do.

Points are hashed into buckets (the ``lane`` column). Each point is scored in one bucket and used as a reference
point in at least one, so every bucket holds a random sample (block) of each label for estimating the ratio. Small
labels and high-weight points are replicated to all buckets, so their contribution is exact. The error is estimated
by comparing scores from the two halves of a block. The block size grows until the error is within tolerance for
every label; in the worst case, a block contains the whole label.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachline.execution import materialize, register_module_by_value
from coachline.functions.aggregates import row_count
from coachline.operators.joins import LookupTable
from coachline.operators.vectors import (
    compute_centroids,
    dense,
    get_row_chunks,
    compute_squared_distances,
)

register_module_by_value(__name__)

# Each mean distance has three estimates: one from the full block and one from each half.
_NUM_VIEWS = 3
_DISTANCE_COLUMNS = [
    f"{side}_{view}" for side in ("own", "other") for view in range(_NUM_VIEWS)
]


def compute_silhouette_scores(
    points_df: DataFrame,
    label_column: str,
    dimension: int,
    tolerance: float = 0.004,
    block_size: int = 512,
    partners_per_task: int = 50_000,
) -> DataFrame:
    """Compute the total ``weight`` and mean ``silhouette`` per label, given distinct points with non-null labels.

    ``tolerance`` bounds the estimated mean absolute error of a label's per-point scores, and hence of their mean.
    A label with a single record scores 0. If there is only one label, the silhouette is null.
    """
    point_hash = F.xxhash64(label_column, "vector").alias("hash")
    points_df = materialize(
        points_df.select(
            F.col(label_column).alias("label"), "vector", "weight", point_hash
        )
    )
    label_sizes = points_df.groupBy("label").agg(
        row_count().alias("label_points"), F.sum("weight").alias("label_weight")
    )
    label_sizes = LookupTable(label_sizes, ["label"])
    full_score, *half_scores = (
        _silhouette_coefficient(F.col(f"own_{view}"), F.col(f"other_{view}"))
        for view in range(_NUM_VIEWS)
    )
    weight = F.col("weight")
    aggregations = (
        F.sum(weight).alias("weight"),
        (F.sum(full_score * weight) / F.sum(weight)).alias("silhouette"),
        (
            F.sum(F.abs(half_scores[0] - half_scores[1]) / 2 * weight) / F.sum(weight)
        ).alias("error"),
    )
    while True:
        distances_df = _compute_mean_distances(
            points_df, label_sizes, dimension, block_size, partners_per_task
        )
        scores_df = materialize(distances_df.groupBy("label").agg(*aggregations))
        if scores_df.filter(F.col("error") > tolerance).isEmpty():
            return scores_df.select(
                F.col("label").alias(label_column), "weight", "silhouette"
            )
        block_size *= 4


def _silhouette_coefficient(intra_dist: Column, inter_dist: Column) -> Column:
    return F.when(
        inter_dist.isNotNull(),
        F.coalesce(
            F.try_divide(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)),
            F.lit(0.0),
        ),
    )


def _compute_mean_distances(
    points_df: DataFrame,
    label_sizes: LookupTable,
    dimension: int,
    block_size: int,
    references_per_task: int,
) -> DataFrame:
    """Compute each point's mean distances (`_DISTANCE_COLUMNS`) to its own label and the nearest other label.

    Each task processes one bucket and one group of labels.
    """
    label_points_per_bucket = F.least("label_points", F.lit(3 * block_size))
    max_label_size, references_per_bucket = label_sizes.table.agg(
        F.max("label_points"), F.sum(label_points_per_bucket)
    ).first()
    num_buckets = max(
        math.ceil((max_label_size or 0) / block_size),
        points_df.sparkSession.sparkContext.defaultParallelism,
    )
    num_groups = math.ceil((references_per_bucket or 1) / references_per_task)
    references_df = _sample_reference_points(
        label_sizes.join(points_df, row_id=["hash"]), dimension, block_size, num_buckets
    )
    references_df = references_df.withColumn(
        "group", F.pmod(F.hash("label"), F.lit(num_groups))
    )
    bucketed_df = points_df.selectExpr(
        "*",
        f"pmod(hash, {num_buckets}) AS lane",
        f"explode(sequence(0, {num_groups - 1})) AS group",
    )
    # Both sides share a lineage, so re-alias one side's columns to avoid ambiguous references.
    cogrouped = (
        bucketed_df.toDF(*bucketed_df.columns)
        .groupBy("lane", "group")
        .cogroup(references_df.groupBy("lane", "group"))
    )
    schema = points_df.selectExpr(
        "label",
        "hash",
        "weight",
        *(f"double(NULL) AS {name}" for name in _DISTANCE_COLUMNS),
    ).schema
    distances_df = cogrouped.applyInArrow(
        lambda points, references: _compute_partition_distances(
            points, references, dimension
        ),
        schema.toNullable(),
    )
    return distances_df.groupBy("label", "hash", "weight").agg(
        *(F.min(name).alias(name) for name in _DISTANCE_COLUMNS)
    )


def _sample_reference_points(
    points_df: DataFrame, dimension: int, block_size: int, num_buckets: int
) -> DataFrame:
    """Replicate each point to consecutive buckets, scaling its weight by the inverse of its inclusion probability.

    ``is_light`` marks points that are not in every bucket. One extra row per label and bucket holds the moments
    of all such points in the label: their mean vector and mean squared norm (``mean_square``).
    """
    probability_sql = (
        f"least(1D, {block_size} * greatest(weight / label_weight, 1 / label_points))"
    )
    replication_df = points_df.selectExpr(
        "*",
        f"ceil({probability_sql} * {num_buckets}) AS lanes",
        f"lanes < {num_buckets} AS is_light",
    )
    bucket_offset_sql = "shiftrightunsigned(xxhash64(hash), 2)"
    label_columns = ["label", "label_weight"]
    samples_df = replication_df.selectExpr(
        *label_columns,
        "vector",
        "is_light",
        "hash < 0 AS half",
        f"weight * ({num_buckets} / lanes) AS weight",
        f"explode(transform(sequence(1, lanes), step -> ({bucket_offset_sql} + step) % {num_buckets})) AS lane",
    )
    moments_df = compute_centroids(
        replication_df.filter("is_light"), label_columns, dimension
    ).selectExpr(
        *label_columns,
        "struct(transform(mean, (x, i) -> i) AS indices, mean AS values) AS vector",
        "mean_square",
        "weight",
        f"explode(sequence(0L, {num_buckets - 1})) AS lane",
    )
    return samples_df.unionByName(moments_df, allowMissingColumns=True)


def _compute_partition_distances(
    points: pa.Table, references: pa.Table, dimension: int
) -> pa.Table:
    """Compute `_DISTANCE_COLUMNS` for one bucket's points, considering only the labels in ``references``."""
    matrix = dense(points["vector"].combine_chunks(), dimension)
    labels = points["label"].to_numpy()
    intra_dist, inter_dist = np.full((2, len(matrix), _NUM_VIEWS), np.inf)
    references = references.sort_by("label")
    offset = 0
    for label_count in pc.value_counts(references["label"]).to_pylist():
        block = references.slice(offset, label_count["counts"])
        offset = offset + label_count["counts"]
        totals = _sum_distances(matrix, block)
        label_weight = block["label_weight"][0].as_py()
        is_same_label = labels == label_count["values"]
        if label_weight > 1:
            intra_dist[is_same_label] = totals[is_same_label] / (label_weight - 1)
        inter_dist[~is_same_label] = np.minimum(
            inter_dist[~is_same_label], totals[~is_same_label] / label_weight
        )
    distances = [
        pa.array(values, mask=np.isinf(values))
        for values in np.hstack([intra_dist, inter_dist]).T.copy()
    ]
    point_keys = points.select(["label", "hash", "weight"])
    return pa.table(
        [*point_keys.columns, *distances],
        [*point_keys.column_names, *_DISTANCE_COLUMNS],
    )


def _sum_distances(matrix: np.ndarray, block: pa.Table) -> np.ndarray:
    """Estimate each row's total distance to all records of the block's label, from the full block and each half."""
    vectors = dense(block["vector"].combine_chunks(), matrix.shape[1])
    weights = block["weight"].to_numpy()
    is_sampled, in_first_half = (
        block[name].fill_null(False).to_numpy() for name in ("is_light", "half")
    )
    mean_squares = block["mean_square"].to_numpy()
    is_moment = ~np.isnan(mean_squares)
    sq_norms = np.where(is_moment, mean_squares, np.square(vectors).sum(axis=1))
    sample_weights = weights[:, None] * np.column_stack(
        [is_sampled, is_sampled & in_first_half, is_sampled & ~in_first_half]
    )
    totals = np.empty((len(matrix), _NUM_VIEWS))
    for chunk in get_row_chunks(len(matrix), len(vectors)):
        sq_distances = compute_squared_distances(matrix[chunk], vectors, sq_norms)
        distances = np.sqrt(sq_distances)
        sample_rms_totals = np.sqrt(
            sq_distances @ sample_weights * sample_weights.sum(axis=0)
        )
        ratios = np.divide(
            distances @ sample_weights,
            sample_rms_totals,
            out=np.ones_like(sample_rms_totals),
            where=sample_rms_totals > 0,
        )
        exact_totals = distances @ (weights * ~(is_sampled | is_moment))
        rms_totals = distances @ (weights * is_moment)
        totals[chunk] = exact_totals[:, None] + rms_totals[:, None] * ratios
    return totals
