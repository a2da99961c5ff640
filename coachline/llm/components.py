"""Connected components of an edge list, using contraction within partitions and pointer jumping across them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachline.execution import materialize, materialize_with_total
from coachline.operators.joins import LookupTable

_EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to ``root``, the smallest node in its component.

    Root nodes are omitted. Edges are partitioned by their larger endpoint, so a task holds about ``edges_per_task``
    edges regardless of component size. Each iteration roughly halves all path lengths.
    """
    src_col, dst_col = edges_df.columns
    directed_df = edges_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges_df, num_edges = materialize_with_total(directed_df)
    if num_edges <= edges_per_task:
        return materialize(
            edges_df.coalesce(1).mapInArrow(_contract_edges, _EDGE_SCHEMA)
        )
    while True:
        contracted_df = materialize(
            edges_df.repartition(
                math.ceil(num_edges / edges_per_task), "node"
            ).mapInArrow(_contract_edges, _EDGE_SCHEMA)
        )
        by_node = contracted_df.groupBy(F.col("node").alias("via"))
        root_lookup = LookupTable(
            by_node.agg(F.min("root").alias("best"), F.max("root").alias("worst")),
            ["via"],
        )
        joined_df = root_lookup.join(
            contracted_df.withColumnRenamed("root", "via"), "left"
        )
        joined_df, num_updated = materialize_with_total(
            joined_df, F.isnotnull("best").cast("int")
        )
        if not num_updated and root_lookup.table.filter("best != worst").isEmpty():
            return root_lookup.table.select(
                F.col("via").alias("node"), F.col("best").alias("root")
            )
        edges_df = joined_df.select("node", F.coalesce("best", "via").alias("root"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each non-root node to the smallest node in its local component."""
    endpoints = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    nodes, endpoints = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *endpoints]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = roots != np.arange(len(nodes))
    yield pa.record_batch(
        [nodes[non_root], nodes[roots[non_root]]], names=["node", "root"]
    )
