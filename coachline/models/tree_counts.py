"""Count training rows by node, feature value and class for several trees in a single scan.

A row is counted once per feature for every tree trained on it. Tasks pre-aggregate the counts block by block in
NumPy, so Spark aggregates partial counts instead of rows exploded by tree and feature.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachline.execution import register_module_by_value

register_module_by_value(__name__)

_BLOCK_ROWS = 250_000
_COUNT_COLUMN_TYPES = {
    "node": "bigint",
    "feature": "int",
    "bin": "int",
    "category": "string",
    "_class": "string",
    "n": "bigint",
}


@dataclass
class PartialTree:
    """A decision tree under construction.

    ``tests`` maps each split node to its condition: a feature index and either a minimum bin or a category to match.
    ``cuts`` maps numeric features with restricted split points to their allowed bins, in ascending order from 0.
    """

    tests: dict[int, tuple[int, int | None, str | None]] = field(default_factory=dict)
    cuts: dict[int, np.ndarray] = field(default_factory=dict)


def compute_partial_counts(
    rows: DataFrame,
    bins: Sequence[str],
    categories: Sequence[str],
    trees: Sequence[PartialTree],
    feature_ids: range,
) -> DataFrame:
    """Route rows through the trees and return partial counts for ``feature_ids``. The caller must sum them by key.

    Features are indexed over the ``bins`` columns followed by ``categories``, and node n of tree t has the id
    ``n * len(trees) + t``. A row starts at its ``node``, and at the same position in every later tree.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_batches(batches):
            yield from _count_block(block, trees, feature_ids)

    int_columns = (F.col(name).cast("int") for name in bins)
    string_columns = (F.col(name).cast("string") for name in (*categories, "_class"))
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _COUNT_COLUMN_TYPES.items()
    )
    return rows.select("node", *int_columns, *string_columns).mapInArrow(
        count_partition, schema
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _count_block(
    block: pa.Table, trees: Sequence[PartialTree], feature_ids: range
) -> Iterator[pa.RecordBatch]:
    start_nodes, first_tree = np.divmod(
        block["node"].to_numpy().astype(np.int64), len(trees)
    )
    # Sort by first tree so that each tree's training rows form a prefix.
    order = np.argsort(first_tree, kind="stable")
    rows_per_tree = np.bincount(first_tree, minlength=len(trees)).cumsum()
    *features, (classes, class_codes) = (
        _dictionary_encode(column, order) for column in block.columns[1:]
    )
    for tree_id in np.flatnonzero(rows_per_tree):
        tree = trees[tree_id]
        num_rows = rows_per_tree[tree_id]
        groups = (
            _route_to_leaves(start_nodes[order[:num_rows]], tree, features)
            * len(classes)
            + class_codes[:num_rows]
        )
        for feature_id in feature_ids:
            values, codes = features[feature_id]
            if feature_id in tree.cuts:
                cut_indices = (
                    np.searchsorted(
                        tree.cuts[feature_id], values.to_numpy(), side="right"
                    )
                    - 1
                )
                values = pa.array(tree.cuts[feature_id], values.type)
                codes = cut_indices[codes[:num_rows]]
            keys, counts = _count_keys(groups * len(values) + codes[:num_rows])
            group, value_indices = np.divmod(keys, len(values))
            nodes, class_indices = np.divmod(group, len(classes))
            output_columns = {
                "node": nodes * len(trees) + tree_id,
                "feature": np.full(len(keys), feature_id, np.int32),
                "bin": pa.nulls(len(keys), pa.int32()),
                "category": pa.nulls(len(keys), classes.type),
                "_class": classes.take(class_indices),
                "n": counts,
            }
            output_columns[
                "bin" if pa.types.is_integer(values.type) else "category"
            ] = values.take(value_indices)
            yield pa.record_batch(output_columns)


def _dictionary_encode(
    column: pa.ChunkedArray, order: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values, including null, and the dictionary index of each row in ``order``."""
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy()[order]


def _route_to_leaves(
    nodes: np.ndarray,
    tree: PartialTree,
    features: Sequence[tuple[pa.Array, np.ndarray]],
) -> np.ndarray:
    for node, (feature_id, min_bin, category) in sorted(tree.tests.items()):
        values, codes = features[feature_id]
        if min_bin is not None:
            matches_split = pc.greater_equal(values, min_bin)
        else:
            matches_split = (
                values.is_null()
                if category is None
                else pc.equal(values, category).fill_null(False)
            )
        row_indices = np.flatnonzero(nodes == node)
        nodes[row_indices] = (
            2 * node + matches_split.to_numpy(zero_copy_only=False)[codes[row_indices]]
        )
    return nodes


def _count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their counts. Sparse keys are sorted to limit memory to a few words per row."""
    if keys.max() > 4 * len(keys):
        return np.unique(keys, return_counts=True)
    counts = np.bincount(keys)
    return np.flatnonzero(counts), counts[counts > 0]
