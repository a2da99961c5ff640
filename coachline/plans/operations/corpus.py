"""TF-IDF vectorization of passenger feedback and analysis of the recorded complaint categories."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.execution import materialize, ensure_parallelism
from coachline.functions.aggregates import total
from coachline.functions.numeric import finite
from coachline.models.silhouette import compute_silhouette_scores
from coachline.operators import tfidf, vectors
from coachline.operators.grouping import table_stats
from coachline.operators.keywords import deduplicate_texts
from coachline.plans.operations.keywords import (
    KEYWORD_COUNT,
    TEXT_COLUMN,
    filter_trips_with_feedback,
)
from coachline.sources.schemas import TRIPS
from coachline.sources.tables import read_table

CATEGORY = "complaint_category"


class FeedbackCorpus:
    """A text corpus with one document per trip that has feedback.

    Most texts are duplicates, so models are fitted on the deduplicated texts, weighted by ``copies``.
    The models are small, so per-trip results are computed within each partition, without a join.
    """

    def __init__(self, trips: DataFrame, within: Sequence[str] = ()):
        self.documents = filter_trips_with_feedback(trips)
        self._keys = [*within, CATEGORY]

    @cached_property
    def texts(self) -> DataFrame:
        """Distinct texts per ``within`` group and category, with ``copies``, ``first_seen``, rating sum and count."""
        rating = finite("passenger_rating")
        distinct_texts = deduplicate_texts(
            self.documents,
            self._keys,
            TEXT_COLUMN,
            "operational_id",
            rating_sum=F.sum(rating),
            ratings=F.count(rating),
        )
        return materialize(distinct_texts)

    @cached_property
    def size(self) -> Row:
        """Counts of ``documents`` and distinct ``categories``, without normalizing case or whitespace."""
        counts = total("copies").alias("documents"), F.count_distinct(CATEGORY).alias(
            "categories"
        )
        return self.texts.agg(*counts).first()

    @cached_property
    def vocabulary(self) -> tfidf.Vocabulary:
        """The 80 most frequent unigrams and bigrams."""
        return tfidf.fit_vocabulary(
            ensure_parallelism(self.texts), TEXT_COLUMN, self.size.documents
        )

    @cached_property
    def vectors(self) -> DataFrame:
        """The `texts` with their TF-IDF vectors."""
        return materialize(
            tfidf.vectorize(
                ensure_parallelism(self.texts), TEXT_COLUMN, self.vocabulary
            )
        )

    def document_vectors(
        self, *columns: str, where: Column | str = "true"
    ) -> DataFrame:
        """Return ``columns``, ``vector`` and ``term_counts`` for the documents matching ``where``."""
        return tfidf.vectorize(
            ensure_parallelism(
                self.documents.filter(where).select(*columns, TEXT_COLUMN)
            ),
            TEXT_COLUMN,
            self.vocabulary,
        )

    def category_points(self) -> DataFrame:
        """Return the distinct vectors per trimmed, lowercased ``category``, excluding null categories."""
        categorized = self.vectors.filter(F.isnotnull(CATEGORY)).withColumn(
            "category", F.trim(F.lower(CATEGORY))
        )
        return vectors.deduplicate_points(categorized, ["category"], "copies")

    def category_centres(self) -> DataFrame:
        """Compute the centroid of each ``category``."""
        return vectors.compute_centroids(
            self.category_points(), ["category"], len(self.vocabulary)
        )


def compute_category_silhouettes(corpus: FeedbackCorpus) -> DataFrame:
    """Compute the mean silhouette score per complaint category and across all categorized feedback."""
    scores = compute_silhouette_scores(
        corpus.category_points(), "category", len(corpus.vocabulary)
    )
    overall_mean = table_stats(
        scores, mean=F.sum(F.col("silhouette") * F.col("weight")) / F.sum("weight")
    )["mean"]
    return scores.select(
        "category",
        F.col("weight").alias("document_count"),
        "silhouette",
        overall_mean.alias("overall_silhouette"),
    )


def suggest_categories(corpus: FeedbackCorpus) -> DataFrame:
    """Suggest the nearest-centroid category for each uncategorized document, or null if it has no vocabulary terms."""
    uncategorized = corpus.document_vectors("operational_id", where=F.isnull(CATEGORY))
    nearest = F.when(F.size("vector.indices") > 0, F.col("nearest"))
    return vectors.assign_nearest_centroid(
        uncategorized, corpus.category_centres(), "category"
    ).select(
        "operational_id",
        nearest["label"].alias("suggested_category"),
        nearest["distance"].alias("distance"),
    )


@job
def feedback_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each vocabulary unigram and bigram in each feedback document."""
    corpus = FeedbackCorpus(read_table(spark, data_dir, TRIPS))
    return tfidf.explode_term_weights(
        corpus.document_vectors("operational_id"), ["operational_id"], corpus.vocabulary
    )


@job
def category_centroid_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six highest-weighted terms in each complaint category's centroid."""
    corpus = FeedbackCorpus(read_table(spark, data_dir, TRIPS))
    keywords = tfidf.centroid_keywords(
        corpus.category_centres(), ["category"], corpus.vocabulary, KEYWORD_COUNT
    )
    return keywords.select("category", "keyword_rank", "term", "mean_weight")


@job
def feedback_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the recorded complaint categories, from -1 (mislabelled) to 1 (well separated)."""
    return compute_category_silhouettes(
        FeedbackCorpus(read_table(spark, data_dir, TRIPS))
    )


@job
def feedback_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a complaint category for uncategorized feedback based on text similarity."""
    return suggest_categories(FeedbackCorpus(read_table(spark, data_dir, TRIPS)))
