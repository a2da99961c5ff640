"""Passenger feedback themes, derived from text clustering or from the recorded complaint categories."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.execution import materialize
from coachline.functions.aggregates import most_frequent, pooled_mean
from coachline.functions.columns import constant
from coachline.functions.numeric import round_half_even
from coachline.models.kmeans import fit_kmeans
from coachline.models.silhouette import compute_silhouette_scores
from coachline.operators import tfidf, vectors
from coachline.operators.grouping import aggregate_by_keys, mode_per_group
from coachline.operators.keywords import concat_by_rank
from coachline.operators.ranking import number_by_first_seen
from coachline.plans.operations.corpus import CATEGORY, FeedbackCorpus
from coachline.plans.operations.keywords import (
    KEYWORD_COUNT,
    TEXT_COLUMN,
    get_top_keywords_by_group,
)
from coachline.plans.report import HeadlineMetric, Report
from coachline.sources.schemas import TRIPS
from coachline.sources.tables import read_table

# Minimum numbers of documents and distinct texts required for clustering.
MIN_DOCUMENTS, MIN_TEXTS = 20, 3
# The number of themes (k) is the number of complaint categories, clamped to these bounds.
MIN_THEMES, MAX_THEMES = 2, 5


class Themes:
    """K-means clusters (themes) of a corpus, numbered from 0 in order of first appearance.

    ``texts`` holds the corpus vectors with the columns that `assign` adds.
    """

    def __init__(self, corpus: FeedbackCorpus):
        self._centre = F.struct(
            F.lit(0).alias("position"), F.lit(0.0).alias("distance")
        )
        if corpus.size.documents:
            k = min(max(corpus.size.categories, MIN_THEMES), MAX_THEMES)
            points = vectors.deduplicate_points(corpus.vectors, [], "copies")
            self._centre = vectors.nearest(
                *fit_kmeans(points, len(corpus.vocabulary), k)
            )
        assignments = materialize(corpus.vectors.withColumn("centre", self._centre))
        first_seen = dict(
            assignments.groupBy("centre.position").agg(F.min("first_seen")).collect()
        )
        self._in_order = constant(sorted(first_seen, key=first_seen.get), "array<int>")
        self.texts = self._numbered(assignments)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``theme`` of each row's ``vector`` and its ``distance`` to that theme's centroid."""
        return self._numbered(df.withColumn("centre", self._centre))

    def _numbered(self, assignments: DataFrame) -> DataFrame:
        # Make the theme non-nullable so that downstream joins do not push a null filter down to the text column.
        theme = F.coalesce(
            (F.array_position(self._in_order, F.col("centre.position")) - 1).cast(
                "int"
            ),
            F.lit(0),
        )
        return assignments.withColumns(
            {"theme": theme, "distance": F.col("centre.distance")}
        ).drop("centre")


def get_theme_points(clustered: DataFrame) -> DataFrame:
    """Return the distinct vectors of each theme."""
    return vectors.deduplicate_points(clustered, ["theme"], "copies")


def summarize_themes(
    texts: DataFrame, routes: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Build one summary row per ``theme`` from its distinct texts, its documents' ``route_name`` and its keywords."""
    per_category = texts.groupBy("theme", CATEGORY).agg(
        *(F.sum(name).alias(name) for name in ("copies", "rating_sum", "ratings")),
        F.min(F.struct("first_seen", TEXT_COLUMN)).alias("first"),
    )
    themes = aggregate_by_keys(
        per_category,
        ["theme"],
        first_seen=F.min("first.first_seen"),
        feedback_count=F.sum("copies"),
        avg_passenger_rating=round_half_even(pooled_mean("rating_sum", "ratings"), 2),
        dominant_complaint_category=most_frequent(CATEGORY, "copies"),
        sample_feedback=F.min("first")[TEXT_COLUMN],
    )
    dominant_routes = mode_per_group(routes, ["theme"], "route_name", "dominant_route")
    return (
        themes.join(dominant_routes, "theme")
        .join(keywords, "theme", "left")
        .fillna("", "cluster_keywords")
    )


class FeedbackClusters(Report):
    """Size, average rating, dominant category and route, sample text and keywords per theme, largest theme first."""

    code = "I1.3"
    title = "feedback_clusters"
    source = TRIPS
    method = "Clustering"
    metric_name = "Silhouette Score"
    key = ("feedback_cluster",)
    optional_inputs = ("passenger_rating",)

    @cached_property
    def corpus(self) -> FeedbackCorpus:
        """The feedback corpus built from the trip records."""
        return FeedbackCorpus(self.records, self.within)

    @cached_property
    def themes(self) -> Themes:
        """The k-means themes of the feedback."""
        return Themes(self.corpus)

    def data_allows_model(self) -> bool:
        return (
            self.corpus.size.documents >= MIN_DOCUMENTS
            and self.corpus.texts.select(TEXT_COLUMN).distinct().count() >= MIN_TEXTS
            and len(self.corpus.vocabulary) > 0
        )

    def build(self) -> DataFrame:
        themes = (
            self._clustered_themes() if self.uses_model else self._category_themes()
        )
        return themes.select(
            *self.within,
            F.col("feedback_cluster").cast("int"),
            "feedback_count",
            "avg_passenger_rating",
            "dominant_complaint_category",
            "dominant_route",
            "sample_feedback",
            "cluster_keywords",
        ).orderBy(*self.within, F.desc("feedback_count"), "feedback_cluster")

    def headline(self) -> HeadlineMetric:
        if not self.uses_model:
            return HeadlineMetric(
                None, "Rule: feedback grouped by its recorded complaint category."
            )
        scores = compute_silhouette_scores(
            get_theme_points(self.themes.texts), "theme", len(self.corpus.vocabulary)
        )
        mean_silhouette = scores.agg(
            pooled_mean(F.col("silhouette") * F.col("weight"), "weight")
        ).first()[0]
        return HeadlineMetric(
            mean_silhouette,
            "K-means on TF-IDF vectors; mean Euclidean silhouette of all feedback.",
        )

    def _clustered_themes(self) -> DataFrame:
        vocabulary = self.corpus.vocabulary
        centroids = vectors.compute_centroids(
            get_theme_points(self.themes.texts), ["theme"], len(vocabulary)
        )
        terms = tfidf.centroid_keywords(centroids, ["theme"], vocabulary, KEYWORD_COUNT)
        keywords = aggregate_by_keys(
            terms, ["theme"], cluster_keywords=concat_by_rank("term", "keyword_rank")
        )
        routes = self.themes.assign(self.corpus.document_vectors("route_name"))
        return summarize_themes(self.themes.texts, routes, keywords).withColumnRenamed(
            "theme", "feedback_cluster"
        )

    def _category_themes(self) -> DataFrame:
        # Wrap the category in a struct to make the join key null-safe.
        theme = F.struct(*self.within, CATEGORY)
        texts = self.corpus.texts.withColumn("theme", theme)
        keywords = get_top_keywords_by_group(texts, ["theme"], "cluster_keywords")
        themes = summarize_themes(
            texts, self.corpus.documents.withColumn("theme", theme), keywords
        )
        summary = themes.withColumns(
            {name: F.col("theme")[name] for name in self.within}
        )
        return number_by_first_seen(
            summary,
            "dominant_complaint_category",
            "first_seen",
            "feedback_cluster",
            self.within,
        )


@job
def feedback_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster passenger feedback into themes and return each theme's size, rating, route and keywords."""
    return FeedbackClusters(read_table(spark, data_dir, TRIPS)).table


@job
def feedback_clusters_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group passenger feedback by complaint category and return each group's size, rating, route and keywords."""
    return FeedbackClusters(read_table(spark, data_dir, TRIPS), use_models=False).table


@job
def feedback_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feedback document's cluster and its distance to the cluster centroid."""
    corpus = FeedbackCorpus(read_table(spark, data_dir, TRIPS))
    assignments = Themes(corpus).assign(corpus.document_vectors("operational_id"))
    return assignments.select(
        "operational_id", F.col("theme").alias("feedback_cluster"), "distance"
    )


@job
def feedback_theme_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feedback theme's silhouette score to distinguish coherent topics from catch-all clusters."""
    corpus = FeedbackCorpus(read_table(spark, data_dir, TRIPS))
    scores = compute_silhouette_scores(
        get_theme_points(Themes(corpus).texts), "theme", len(corpus.vocabulary)
    )
    return scores.withColumnsRenamed(
        {"theme": "feedback_cluster", "weight": "feedback_count"}
    )
