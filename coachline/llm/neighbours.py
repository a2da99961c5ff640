"""Approximate nearest neighbours by cosine similarity, with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each unit vector are quantised separately, and the pair of centroids is the vector's cell.
A query probes cells in order of summed distance, using a heap, until it has enough candidates. Those are then
reranked by exact cosine similarity. The number of candidates is calibrated against brute force at build time.

Cells are concatenated and split into shards of bounded size, so a large cell spans several shards. Each task
reranks one block of queries against one shard and emits only the top k matches per query.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachline.execution import materialize, ensure_parallelism
from coachline.functions.columns import constant
from coachline.llm.arrays import (
    lengths_to_offsets,
    get_row_indices,
    concat_ranges,
    is_run_start,
)
from coachline.llm.learning import lottery
from coachline.operators.joins import LookupTable
from coachline.sources.inline import create_small_dataframe

_MATCH_SCHEMA = "query_id long, vec_id long, score double, cell int"
_ENTRIES_PER_CELL = 16
_KMEANS_ITERATIONS = 12
_SHARDS_PER_PARTITION = 2
_MIN_SHARD_SIZE = 128


@dataclass(frozen=True)
class Quantiser:
    """A product quantiser with one codebook per vector half. Centroids i and j map to cell ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of the normalised vectors to that half's centroids."""
        first_half, second_half = _normalize_and_split(vectors)
        return _squared_distances(first_half, self.first), _squared_distances(
            second_half, self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to its nearest cell."""
        first_dists, second_dists = self.distances(vectors)
        return (
            first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(axis=1)
        ).astype(np.int32)


class MultiIndex:
    """An index of every valid row of ``vectors`` (``vec_id``, ``embedding``); other columns are ignored.

    A row is valid if it has an id and its vector is non-zero, finite and of the most common dimension. Duplicate
    ids keep their smallest vector. The centroids, at most ``max_centroids`` per half, are fitted on at most
    ``sample_size`` rows. Of those, ``trial_queries`` are searched by brute force over all rows to calibrate
    ``depth``: the number of entries a query must scan to reach the target ``recall`` of its true ``neighbours``.
    """

    def __init__(
        self,
        vectors: DataFrame,
        neighbours: int = 5,
        recall: float = 0.98,
        sample_size: int = 16_384,
        trial_queries: int = 256,
        max_centroids: int = 256,
    ):
        self.neighbours = neighbours
        valid_vectors = materialize(_clean_vectors(vectors))
        length_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
        self._dimension, num_rows = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        self._entries = valid_vectors.filter(F.size("vector") == self._dimension)
        self.depth = 0
        if not num_rows:
            return
        sample_key = lottery("vec_id")
        sample = (
            self._entries.filter(sample_key < (sample_size + 64) / num_rows)
            .orderBy(sample_key)
            .limit(sample_size)
            .toArrow()
        )
        num_centroids = min(
            math.ceil(math.sqrt(num_rows / _ENTRIES_PER_CELL)), max_centroids
        )
        quantiser = Quantiser(
            *(
                _fit_centroids(half, num_centroids)
                for half in _normalize_and_split(_to_matrix(sample["vector"]))
            )
        )

        def assign_cells(batch: pa.Array) -> pa.Array:
            return pa.array(quantiser.cells(_to_matrix(batch)))

        self._quantiser = quantiser
        self._entries = materialize(
            self._entries.withColumn("cell", F.arrow_udf(assign_cells, "int")("vector"))
        )
        self._sizes = np.zeros(len(quantiser.first) * len(quantiser.second), np.int64)
        for cell, size in self._entries.groupBy("cell").count().collect():
            self._sizes[cell] = size
        self.depth = self._depth_for(sample.slice(0, trial_queries), recall)

    def search(
        self, queries: DataFrame, shard_size: int = 8192, block_size: int = 4096
    ) -> DataFrame:
        """Return each valid query's neighbours, excluding its own id: ``query_id``, ``rank``, ``vec_id``, ``score``.

        ``queries`` has the same columns as the indexed table. The score is the cosine similarity of the original
        vectors in double precision, and ties go to the smaller id. The result is empty if there are no queries or
        entries. A task holds up to about ``shard_size`` entries and ``block_size`` queries, and a shard is
        replicated once per query block that probes it.
        """
        spark, k = queries.sparkSession, self.neighbours
        if not self.depth:
            return _select_top_k(
                create_small_dataframe(spark, [], _MATCH_SCHEMA), k
            ).drop("cell")
        target_shard_count = _SHARDS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        shard_size = min(
            shard_size,
            max(int(self._sizes.sum()) // target_shard_count, _MIN_SHARD_SIZE),
        )
        valid_queries = materialize(
            _clean_vectors(queries).filter(F.size("vector") == self._dimension)
        )
        probes = materialize(
            self._probes(ensure_parallelism(valid_queries), shard_size)
        )
        blocks = LookupTable(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / block_size).alias("blocks")
            ),
            ["shard"],
        )
        offsets = constant(lengths_to_offsets(self._sizes).tolist(), "array<bigint>")
        cell = F.col("cell")
        position = offsets[cell] + F.pmod(
            F.xxhash64("vec_id"), offsets[cell + 1] - offsets[cell]
        )
        entries = blocks.join(
            self._entries.withColumn("shard", F.floor(position / shard_size)),
            row_id=["vec_id"],
        )
        entries = entries.withColumn(
            "block", F.expr("explode(sequence(0L, blocks - 1))")
        )
        probes = blocks.join(probes, row_id=["vec_id"]).withColumn(
            "block", F.expr("pmod(xxhash64(vec_id), blocks)")
        )
        probes, entries = (
            df.drop("blocks").groupBy("shard", "block") for df in (probes, entries)
        )
        matches = probes.cogroup(entries).applyInArrow(
            lambda block, shard: _rerank(block, shard, k), _MATCH_SCHEMA
        )
        return _select_top_k(matches, k).drop("cell")

    def _probes(self, queries: DataFrame, shard_size: int) -> DataFrame:
        """Return one row per query and shard it must probe, with the cells to scan in that shard."""
        quantiser = self._quantiser
        sizes = self._sizes
        depth = self.depth

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offsets = lengths_to_offsets(sizes)
            cell_sizes = sizes.tolist()
            first_shard = offsets[:-1] // shard_size
            num_shards = (offsets[1:] - 1) // shard_size - first_shard + 1
            for batch in batches:
                for row, distances in enumerate(
                    zip(*quantiser.distances(_to_matrix(batch["vector"])))
                ):
                    cells = np.array(
                        find_nearest_cells(*distances, cell_sizes, depth), np.int32
                    )
                    shards = concat_ranges(first_shard[cells], num_shards[cells])
                    cells = np.repeat(cells, num_shards[cells])
                    order = np.argsort(shards)
                    starts = np.flatnonzero(is_run_start(shards[order]))
                    probes = batch.take(np.full(len(starts), row))
                    probes = probes.append_column(
                        "shard", pa.array(shards[order][starts])
                    )
                    yield probes.append_column(
                        "cells",
                        pa.ListArray.from_arrays([*starts, len(cells)], cells[order]),
                    )

        return queries.mapInArrow(
            generate_probes,
            "vec_id long, vector array<double>, shard long, cells array<int>",
        )

    def _depth_for(self, queries: pa.Table, recall: float) -> int:
        ids = queries["vec_id"].to_numpy()
        vectors = _to_matrix(queries["vector"])
        k = self.neighbours

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _find_best_matches(
                    ids, vectors, [slice(None)] * len(ids), batch, k
                )

        ground_truth = _select_top_k(
            self._entries.mapInArrow(search_brute_force, _MATCH_SCHEMA), k
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        scan_depths = []
        for query_id, first_dists, second_dists in zip(
            ids, *self._quantiser.distances(vectors)
        ):
            distances = np.add.outer(first_dists, second_dists).ravel()
            scan_depths += [
                self._sizes[distances < radius].sum()
                for radius in distances[cells[query_ids == query_id]]
            ]
        # Add one because a query also scans its own entry.
        return max(int(np.quantile(scan_depths or [0], recall, method="higher")), k) + 1


def find_nearest_cells(
    first_dists: np.ndarray, second_dists: np.ndarray, sizes: list[int], depth: int
) -> list[int]:
    """Return non-empty cells by ascending summed distance until they hold ``depth`` entries (multi-sequence search)."""
    rows = np.argsort(first_dists)
    columns = np.argsort(second_dists)
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    rows = (rows * len(columns)).tolist()
    columns = columns.tolist()
    frontier = [(row_dists[0] + column_dists[0], 0, 0)]
    cells = []
    while frontier and depth > 0:
        _, i, j = heapq.heappop(frontier)
        cell = rows[i] + columns[j]
        if sizes[cell]:
            cells.append(cell)
            depth -= sizes[cell]
        if j + 1 < len(column_dists):
            heapq.heappush(frontier, (row_dists[i] + column_dists[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(row_dists):
            heapq.heappush(frontier, (row_dists[i + 1] + column_dists[0], i + 1, 0))
    return cells


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # A null, NaN or infinite component propagates to the squared norm.
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = df.filter(
        F.isnotnull("vec_id") & (squared_norm > 0) & (squared_norm < math.inf)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    ).filter(F.col("rank") <= k)


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    entries = entries.sort_by("cell")
    entry_cells = entries["cell"].to_numpy()

    def get_candidate_rows(cells: pa.ListScalar) -> np.ndarray:
        starts = np.searchsorted(entry_cells, cells.values)
        return concat_ranges(
            starts, np.searchsorted(entry_cells, cells.values, "right") - starts
        )

    probes = probes if len(entry_cells) else probes.slice(0, 0)
    candidates = map(get_candidate_rows, probes["cells"])
    return pa.table(
        _find_best_matches(
            probes["vec_id"].to_numpy(),
            _to_matrix(probes["vector"]),
            candidates,
            entries,
            k,
        )
    )


def _find_best_matches(
    query_ids, queries, candidates, entries: pa.Table | pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` matches among its candidate rows of ``entries``.

    Dot products are computed pairwise: a matrix product could round equal vectors' scores differently and break ties.
    """
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["vector"])
    norms = np.sqrt(np.vecdot(vectors, vectors))
    indices = np.arange(len(ids))
    match_rows, scores = [indices[:0]], [norms[:0]]
    for query_id, query, rows in zip(query_ids, queries, candidates):
        cosines = np.vecdot(vectors[rows], query) / (
            norms[rows] * np.sqrt(np.vecdot(query, query))
        )
        best = np.flatnonzero(ids[rows] != query_id)
        if len(best) > k:
            best = best[cosines[best] >= np.partition(cosines[best], -k)[-k]]
        best = best[np.lexsort((ids[rows][best], -cosines[best]))[:k]]
        match_rows.append(indices[rows][best])
        scores.append(cosines[best])
    query_rows = get_row_indices(np.fromiter(map(len, match_rows[1:]), np.int64))
    match_rows = np.concatenate(match_rows)
    columns = [
        query_ids[query_rows],
        ids[match_rows],
        np.concatenate(scores),
        entries["cell"].to_numpy()[match_rows],
    ]
    return pa.record_batch(columns, names=["query_id", "vec_id", "score", "cell"])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _normalize_and_split(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 2, axis=1
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        np.vecdot(points, points)[:, None]
        - 2 * points @ centroids.T
        + np.vecdot(centroids, centroids)
    )


def _fit_centroids(points: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit at most ``max_centroids`` k-means centroids, initialised from distinct points."""
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :max_centroids
    ]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = (
            _squared_distances(points, centroids).argmin(axis=1)
            == np.arange(len(centroids))[:, None]
        )
        cluster_sizes = assignments.sum(axis=1, keepdims=True)
        centroids = np.where(
            cluster_sizes > 0,
            assignments @ points / np.maximum(cluster_sizes, 1),
            centroids,
        )
    return centroids
