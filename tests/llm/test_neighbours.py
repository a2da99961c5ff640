"""Tests for the inverted multi-index against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from coachline.llm import jobs
from coachline.llm.neighbours import MultiIndex, find_nearest_cells
from tests.llm.support import make_dataframe, write_corpus
from tests.support import read_rows


def compute_recall(results, vectors):
    """Assert that ``results`` is ranked by exact cosine similarity and return recall@5. IDs index into ``vectors``."""
    unit_vectors = np.asarray(vectors, float) / np.linalg.norm(
        np.asarray(vectors, float), axis=1, keepdims=True
    )
    assert set(results.query_id) == set(range(0, len(unit_vectors), 50))
    hits = 0
    for query_id, rows in results.sort_values("rank").groupby("query_id"):
        similarities = np.where(
            np.arange(len(unit_vectors)) == query_id,
            -2,
            unit_vectors @ unit_vectors[query_id],
        )
        assert (
            rows["rank"].tolist() == [1, 2, 3, 4, 5]
            and rows.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(rows.score, similarities[rows.vec_id], atol=1e-14)
        hits += np.isin(
            rows.vec_id, np.argsort(-similarities.round(12), kind="stable")[:5]
        ).sum()
    return hits / len(results)


def test_probes_cells_by_summed_distance_until_enough_candidates():
    rng = np.random.default_rng(0)
    first_distances = rng.random(7)
    second_distances = rng.random(5)
    cell_sizes = rng.integers(3, size=35)
    expected = [
        cell
        for cell in np.add.outer(first_distances, second_distances).ravel().argsort()
        if cell_sizes[cell]
    ]
    assert (
        find_nearest_cells(first_distances, second_distances, cell_sizes.tolist(), 1000)
        == expected
    )
    assert (
        find_nearest_cells(
            first_distances,
            second_distances,
            cell_sizes.tolist(),
            cell_sizes[expected[:6]].sum(),
        )
        == expected[:6]
    )


def test_recall_on_realistic_vectors(spark, larger_dir):
    rows = sorted(read_rows(larger_dir, "embeddings"), key=lambda row: row["vec_id"])
    assert (
        compute_recall(
            jobs.nearest_neighbours(spark, larger_dir).toPandas(),
            [row["embedding"] for row in rows],
        )
        >= 0.9
    )


def test_recall_on_random_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(6000, 32)).astype(np.float32)
    embeddings_df = make_dataframe(spark, "embeddings", enumerate(vectors))
    neighbours_df = MultiIndex(embeddings_df, sample_size=1000).search(
        embeddings_df.where("vec_id % 50 = 0")
    )
    assert compute_recall(neighbours_df.toPandas(), vectors) >= 0.95


def test_shallow_search_handles_clustered_vectors_with_duplicates_spanning_shards(
    as_if_large,
):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(60, 15))[rng.integers(60, size=3000)]
        + 0.1 * rng.normal(size=(3000, 15))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = make_dataframe(as_if_large, "embeddings", enumerate(vectors))
    index = MultiIndex(embeddings_df)
    assert index.depth < 300
    assert (
        compute_recall(
            index.search(
                embeddings_df.where("vec_id % 50 = 0"), shard_size=200, block_size=25
            ).toPandas(),
            vectors,
        )
        >= 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 0, 0],
    ]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (7, [3e38, 0]),
        (3, [1e-40, 0]),
        (4, [-2, 0]),
        (None, [1, 0]),
    ]
    data_dir = write_corpus(
        tmp_path, embeddings=[*rows, *zip(range(50, 1000, 50), invalid_vectors)]
    )
    assert sorted(jobs.nearest_neighbours(spark, data_dir).collect()) == [
        (0, 1, 3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 4, -1.0),
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]],
    ids=["empty", "no candidate", "no query"],
)
def test_returns_no_rows_when_queries_or_candidates_are_missing(spark, tmp_path, rows):
    neighbours_df = jobs.nearest_neighbours(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert (
        neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]
        and neighbours_df.collect() == []
    )
