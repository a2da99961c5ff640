"""Brute-force reference implementations of the models, written from their definitions to validate the Spark jobs."""

import math
from collections import Counter

import numpy as np


def smoothing_errors(values, alpha, beta, gamma, level, trend, season):
    """Return the one-step-ahead forecast errors of additive Holt-Winters."""
    season, errors = list(season), []
    for day, value in enumerate(values):
        error = value - level - trend - season[day % 7]
        level = level + trend + alpha * error
        trend = trend + alpha * beta * error
        season[day % 7] += gamma * error
        errors.append(error)
    return np.array(errors)


def min_sum_squared_errors(values, alpha, beta, gamma):
    """Return the sum of squared errors under the optimal initial state for the given smoothing parameters."""
    zero_state_errors = smoothing_errors(values, alpha, beta, gamma, 0, 0, [0] * 7)
    zeros = [0.0] * len(values)
    unit_states = np.eye(9).tolist()
    design_matrix = np.column_stack(
        [
            smoothing_errors(zeros, alpha, beta, gamma, s[0], s[1], s[2:])
            for s in unit_states
        ]
    )
    initial_state = np.linalg.lstsq(design_matrix, -zero_state_errors, rcond=1e-10)[0]
    return float(np.square(zero_state_errors + design_matrix @ initial_state).sum())


def count_greedy_tree_correct(features, labels, depth=5, min_leaf=30):
    """Count the rows correctly classified by a Gini tree with exhaustive split search. Labels are 0, 1, ..."""
    one_hot = np.eye(labels.max() + 1)[labels]
    best_split = None
    for column in features.T if depth and len(set(labels)) > 1 else []:
        order = np.argsort(column)
        left = one_hot[order].cumsum(axis=0)[:-1]
        right = one_hot.sum(axis=0) - left
        purity = sum(
            np.square(counts).sum(axis=1) / counts.sum(axis=1)
            for counts in (left, right)
        )
        is_valid_split = (np.diff(column[order]) > 0) & (
            np.minimum(left.sum(axis=1), right.sum(axis=1)) >= min_leaf
        )
        if is_valid_split.any():
            split_index = np.where(is_valid_split, purity, -1).argmax()
            if best_split is None or purity[split_index] > best_split[0]:
                best_split = purity[split_index], column <= column[order][split_index]
    if best_split is None:
        return max(Counter(labels).values())
    return sum(
        count_greedy_tree_correct(features[mask], labels[mask], depth - 1, min_leaf)
        for mask in (best_split[1], ~best_split[1])
    )


def distances(points, other_points):
    return np.array([np.linalg.norm(other_points - point, axis=1) for point in points])


def best_kmeans_cost(points, k, restarts=10):
    """Return the lowest sum of squared distances found by Lloyd's algorithm across random restarts."""
    rng = np.random.default_rng(0)
    unique_points, weights = np.unique(points, axis=0, return_counts=True)
    costs = []
    for _ in range(restarts):
        centroids = unique_points[
            rng.choice(len(unique_points), k, replace=False, p=weights / weights.sum())
        ]
        previous = None
        while not np.array_equal(centroids, previous):
            labels = distances(centroids, unique_points).argmin(axis=0)
            means = [
                np.average(
                    unique_points[labels == c], axis=0, weights=weights[labels == c]
                )
                for c in set(labels)
            ]
            previous, centroids = centroids, np.array(means)
        costs.append(
            np.square(distances(centroids, unique_points).min(axis=0)) @ weights
        )
    return min(costs)


def silhouette_scores(points, labels):
    """Compute each point's silhouette coefficient from all pairwise distances."""
    unique_labels, cluster_indices = np.unique(labels, return_inverse=True)
    unique_points, point_indices = np.unique(points, axis=0, return_inverse=True)
    member_counts = np.zeros((len(unique_points), len(unique_labels)))
    np.add.at(member_counts, (point_indices, cluster_indices), 1)
    distance_sums = (distances(unique_points, unique_points) @ member_counts)[
        point_indices
    ]
    sizes = member_counts.sum(axis=0)
    scores = []
    for row_sums, cluster in zip(distance_sums, cluster_indices):
        intra_dist = row_sums[cluster] / max(sizes[cluster] - 1, 1)
        inter_dist = np.delete(row_sums / sizes, cluster).min()
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if sizes[cluster] > 1 and max(intra_dist, inter_dist) > 0
            else 0.0
        )
    return np.array(scores)


def isolation_scores(points, num_trees=100, sample_size=256):
    """Compute anomaly scores with a recursive isolation forest implementation."""
    rng = np.random.default_rng(0)
    sample_size = min(sample_size, len(points))
    path_lengths = np.zeros(len(points))

    def average_path_length(n):
        return 2 * sum(1 / i for i in range(1, n)) - 2 * (n - 1) / n

    def accumulate_path_lengths(sample, row_indices, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            path_lengths[row_indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            accumulate_path_lengths(
                sample[compare(sample[:, feature], threshold)],
                row_indices[compare(points[row_indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(num_trees):
        accumulate_path_lengths(
            rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0
        )
    return 2 ** (-path_lengths / num_trees / average_path_length(sample_size))
