"""Tests for feedback clusters and silhouette scores against brute-force results on independently computed vectors."""

import numpy as np
import pyarrow as pa
import pytest

from coachline.models import kmeans
from coachline.models.silhouette import compute_silhouette_scores
from coachline.operators import vectors
from coachline.plans.operations import corpus, feedback_sql, themes
from coachline.plans.operations.keywords import TEXT_COLUMN
from coachline.sources.schemas import TRIPS
from coachline.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_column,
    make_dataframe,
    collect_rows,
    run_sql,
    write_tables,
)


def load_documents_and_vectors(data_dir):
    documents = run_sql(
        f"WITH {feedback_sql.FEEDBACK_CTE} FROM feedback ORDER BY operational_id",
        data_dir,
    ).to_pandas()
    weights = run_sql(feedback_sql.FEEDBACK_TFIDF, data_dir).to_pandas()
    matrix = weights.pivot(
        index="operational_id", columns="term", values="weight"
    ).reindex(documents.operational_id)
    return documents, matrix.fillna(0.0).round(13)


def feedback(spark, *labelled_texts):
    return make_dataframe(
        spark,
        TRIPS,
        [
            {TEXT_COLUMN: text, "complaint_category": category}
            for text, category in labelled_texts
        ],
    )


def matrix_to_points(spark, matrix, **columns):
    """Convert matrix rows to a DataFrame of points, each with weight 1."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    indices = np.tile(np.arange(matrix.shape[1], dtype=np.int32), len(matrix))
    field_arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (indices, matrix.ravel())
    ]
    vector = pa.StructArray.from_arrays(field_arrays, ["indices", "values"])
    return spark.createDataFrame(
        pa.table(
            {"vector": vector, "weight": np.ones(len(matrix), np.int64), **columns}
        )
    )


@pytest.fixture(scope="module", params=["larger_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def clustered(spark, data_dir):
    documents, matrix = load_documents_and_vectors(data_dir)
    assignments = themes.feedback_kmeans(spark, data_dir).toPandas()
    assert len(assignments) == len(documents)
    return documents.merge(assignments, validate="one_to_one"), matrix


def test_clusters_are_numbered_by_first_appearance(clustered):
    documents, _ = clustered
    assert documents.feedback_cluster.unique().tolist() == [0, 1, 2, 3, 4]


def test_documents_are_assigned_to_nearest_centroid(clustered):
    documents, matrix = clustered
    centroids = matrix.groupby(documents.feedback_cluster.to_numpy()).mean()
    distances = brute_force.distances(centroids.to_numpy(), matrix.to_numpy())
    assert distances.argmin(axis=0).tolist() == documents.feedback_cluster.tolist()
    np.testing.assert_allclose(documents.distance, distances.min(axis=0), atol=1e-9)


def test_kmeans_cost_is_within_tolerance_of_reference(clustered):
    documents, matrix = clustered
    assert np.square(documents.distance).sum() <= 1.03 * brute_force.best_kmeans_cost(
        matrix.to_numpy(), 5
    )


def test_cluster_report_matches_cluster_assignments(spark, data_dir, clustered):
    documents, matrix = clustered
    report = themes.FeedbackClusters(read_table(spark, data_dir, TRIPS).repartition(3))
    rows = collect_rows(report.table)
    assert [
        row["feedback_count"] for row in rows
    ] == documents.feedback_cluster.value_counts().tolist()
    for row in rows:
        is_member = (documents.feedback_cluster == row["feedback_cluster"]).to_numpy()
        members = documents[is_member]
        centroid = matrix[is_member].mean()
        ratings = members.passenger_rating[np.isfinite(members.passenger_rating)]
        assert row["avg_passenger_rating"] == pytest.approx(ratings.mean(), abs=0.00501)
        assert (
            row["dominant_complaint_category"]
            == members.complaint_category.mode().min()
        )
        assert row["dominant_route"] == members.route_name.mode().min()
        assert row["sample_feedback"] == members[TEXT_COLUMN].iloc[0]
        assert centroid[row["cluster_keywords"].split(", ")].tolist() == pytest.approx(
            centroid.nlargest(6).tolist()
        )
    exact_score = brute_force.silhouette_scores(
        matrix.to_numpy(), documents.feedback_cluster
    ).mean()
    assert report.headline().value == pytest.approx(exact_score, abs=0.002)


def test_theme_silhouettes_match_brute_force(spark, data_dir, clustered):
    documents, matrix = clustered
    exact_scores = brute_force.silhouette_scores(
        matrix.to_numpy(), documents.feedback_cluster
    )
    cluster_scores = [
        exact_scores[documents.feedback_cluster == cluster_id]
        for cluster_id in range(5)
    ]
    expected = [
        (cluster_id, len(scores), pytest.approx(scores.mean(), abs=0.004))
        for cluster_id, scores in enumerate(cluster_scores)
    ]
    assert (
        sorted(themes.feedback_theme_silhouette(spark, data_dir).collect()) == expected
    )


def test_category_silhouettes_match_brute_force(spark, data_dir):
    documents, matrix = load_documents_and_vectors(data_dir)
    categories = documents.complaint_category.str.lower().str.strip(" ").dropna()
    exact_scores = brute_force.silhouette_scores(
        matrix.to_numpy()[categories.index], categories
    )
    rows = collect_rows(corpus.feedback_silhouette(spark, data_dir))
    assert {
        row["category"]: row["document_count"] for row in rows
    } == categories.value_counts().to_dict()
    for row in rows:
        assert row["silhouette"] == pytest.approx(
            exact_scores[categories == row["category"]].mean(), abs=0.004
        )
        assert row["overall_silhouette"] == pytest.approx(
            exact_scores.mean(), abs=0.002
        )


def test_rare_category_silhouette_is_accurate_with_small_blocks(spark, tmp_path):
    rng = np.random.default_rng(0)
    words = [f"word{n}" for n in range(60)]
    categories = np.repeat(["common", "other", "rare"], [1300, 1100, 4])
    word_probs = {
        name: rng.dirichlet([0.1] * len(words)) for name in np.unique(categories)
    }
    trips = [
        {
            "complaint_category": c,
            TEXT_COLUMN: " ".join(rng.choice(words, 60, p=word_probs[c])),
        }
        for c in categories
    ]
    data_dir = write_tables(tmp_path, trips=trips)
    exact_scores = brute_force.silhouette_scores(
        load_documents_and_vectors(data_dir)[1].to_numpy(), categories
    )
    feedback_corpus = corpus.FeedbackCorpus(read_table(spark, data_dir, TRIPS))
    for row in collect_rows(
        compute_silhouette_scores(
            feedback_corpus.category_points(),
            "category",
            len(feedback_corpus.vocabulary),
            block_size=200,
        )
    ):
        assert row["silhouette"] == pytest.approx(
            exact_scores[categories == row["category"]].mean(), abs=0.01
        )


@pytest.mark.parametrize(
    "block_size", [512, 32], ids=["usual blocks", "blocks that must grow"]
)
def test_bimodal_category_silhouettes_are_accurate_under_class_imbalance(
    spark, block_size
):
    rng = np.random.default_rng(0)
    majority_size = 40_000
    word_probs = np.array([6, 6, 6, 0.2, 0.2, 0.2]) / 18.6
    labels = np.repeat([0, 1, 2], [majority_size, 1200, 1200])
    counts = np.zeros((len(labels), 26))
    counts[:majority_size, :20] = rng.multinomial(7, [1 / 20] * 20, majority_size)
    is_first_topic = rng.random(2400) < np.repeat([0.85, 0.15], 1200)
    counts[majority_size:, 20:] = rng.multinomial(
        150, np.where(is_first_topic[:, None], word_probs, word_probs[::-1])
    )
    matrix = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    points = vectors.deduplicate_points(
        matrix_to_points(spark, matrix, label=labels), ["label"], "weight"
    )
    actual = {
        row.label: row
        for row in compute_silhouette_scores(
            points, "label", 26, block_size=block_size
        ).collect()
    }

    # Compute exact scores from pairwise distances for both small categories and the last 1,200 points of the large one.
    membership = np.eye(3)[labels]
    sizes = np.bincount(labels)
    for label, rows in enumerate(np.split(matrix[-3600:], 3)):
        distance_sums = np.vstack(
            [
                np.sqrt((2 - 2 * batch @ matrix.T).clip(0)) @ membership
                for batch in np.split(rows, 12)
            ]
        )
        intra_dist = distance_sums[:, label] / (sizes[label] - 1)
        inter_dist = np.delete(distance_sums / sizes, label, axis=1).min(axis=1)
        assert actual[label].silhouette == pytest.approx(
            ((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)).mean(),
            abs=0.005,
        )
        assert actual[label].weight == sizes[label]


def test_kmeans_isolates_single_outlier_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_SUMMARIES_PER_TASK", 2)
    matrix = np.vstack(
        [np.random.default_rng(0).normal(size=(20_000, 2)), [[5000.0, 0.0]]]
    )
    centroids = kmeans.fit_kmeans(
        matrix_to_points(spark, matrix).repartition(3), 2, k=2
    ).means
    np.testing.assert_allclose(
        centroids[centroids[:, 0].argsort()],
        [matrix[:-1].mean(axis=0), matrix[-1]],
        atol=1e-9,
    )


def test_kmeans_raises_when_not_converged(spark):
    points = matrix_to_points(spark, np.random.default_rng(0).normal(size=(2000, 5)))
    with pytest.raises(kmeans.ConvergenceError):
        kmeans.fit_kmeans(points, 5, k=3, max_passes=2)


def test_batching_centroids_does_not_change_results(spark, awkward_dir):
    feedback_corpus = corpus.FeedbackCorpus(read_table(spark, awkward_dir, TRIPS))
    points = feedback_corpus.category_points()
    dimension = len(feedback_corpus.vocabulary)
    assert_same_rows(
        *(
            compute_silhouette_scores(
                points, "category", dimension, partners_per_task=size
            )
            for size in (60, 1000)
        )
    )
    unbatched_df, batched_df = (
        vectors.assign_nearest_centroid(
            feedback_corpus.vectors,
            feedback_corpus.category_centres(),
            "category",
            batch_size,
        ).select("first_seen", "nearest.*")
        for batch_size in (100, 1)
    )
    assert_same_rows(batched_df, unbatched_df)


def test_silhouettes_for_singleton_identical_and_separated_categories(spark):
    duplicate_texts = [
        ("late bus", "a"),
        ("late bus", "a"),
        ("late bus", "b"),
        ("late bus", "B "),
    ]
    trips = feedback(
        spark,
        *duplicate_texts,
        ("dirty seat", "c"),
        ("dirty seat", "c"),
        ("late seat", "alone"),
    )
    scores = corpus.compute_category_silhouettes(corpus.FeedbackCorpus(trips)).orderBy(
        "category"
    )
    assert collect_column(scores, "silhouette") == pytest.approx([0, 0, 0, 1])


def test_silhouette_is_null_for_single_category(spark):
    trips = feedback(
        spark, ("late bus", "a"), ("late again", "A"), ("dirty seat", None)
    )
    assert corpus.compute_category_silhouettes(
        corpus.FeedbackCorpus(trips)
    ).collect() == [("a", 2, None, None)]


def test_cluster_count_does_not_exceed_distinct_vector_count(spark):
    trips = feedback(
        spark, ("late", "a"), ("?", "b"), ("LATE late", "c"), ("unique", "d")
    )
    clusters = themes.Themes(corpus.FeedbackCorpus(trips)).texts.orderBy("first_seen")
    assert collect_column(clusters, "theme") == [0, 1, 0, 1]
    assert collect_column(clusters, "distance") == pytest.approx([0] * 4)


def test_empty_vocabulary_yields_one_cluster_and_report_falls_back_to_categories(spark):
    trips = feedback(spark, *((f"word{n}", "ab"[n % 2]) for n in range(30)))
    report = themes.FeedbackClusters(trips)
    assert not report.uses_model
    assert collect_column(report.table, "dominant_complaint_category") == ["a", "b"]
    assert set(collect_column(report.themes.texts, "theme")) == {0}
    assert collect_column(
        corpus.compute_category_silhouettes(report.corpus), "silhouette"
    ) == [0, 0]
