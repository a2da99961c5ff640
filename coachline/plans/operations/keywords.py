"""Keyword frequency analysis of passenger feedback."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.catalog import job
from coachline.execution import materialize
from coachline.functions.aggregates import row_count
from coachline.functions.columns import month_start
from coachline.functions.text import has_text
from coachline.operators.grouping import aggregate_by_keys, table_stats
from coachline.operators.keywords import (
    deduplicate_texts,
    explode_keywords,
    top_keywords,
)
from coachline.sources.schemas import TRIPS
from coachline.sources.tables import read_table

TEXT_COLUMN = "feedback_text_clean"
KEYWORD_COUNT = 6
MIN_KEYWORD_LENGTH = 4
# Indonesian function words, plus two domain words that are common across all feedback topics.
STOP_WORDS = (
    "dan",
    "yang",
    "tidak",
    "ada",
    "dengan",
    "untuk",
    "tanpa",
    "keluhan",
    "perjalanan",
)


def filter_trips_with_feedback(trips: DataFrame) -> DataFrame:
    """Return the trips with non-blank feedback."""
    return trips.filter(has_text(TEXT_COLUMN))


def get_top_keywords_by_group(
    texts: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Return the most frequent keywords per group of deduplicated texts. Groups without keywords are omitted."""
    return top_keywords(
        explode_keywords(texts, keys, TEXT_COLUMN, STOP_WORDS, MIN_KEYWORD_LENGTH),
        keys,
        KEYWORD_COUNT,
        name,
    )


def get_monthly_route_keywords(trips: DataFrame) -> DataFrame:
    """Return the feedback count and most frequent keywords for each route and month."""
    keys = ["route_id", "month"]
    feedback = (
        filter_trips_with_feedback(trips)
        .filter("route_id IS NOT NULL")
        .withColumn("month", month_start("date"))
    )
    keywords = get_top_keywords_by_group(
        deduplicate_texts(feedback, keys, TEXT_COLUMN, "operational_id"),
        keys,
        "keywords",
    )
    return (
        aggregate_by_keys(feedback, keys, feedback_count=row_count())
        .join(keywords, keys, "left")
        .fillna("", "keywords")
    )


def find_frequent_keywords(trips: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the keywords that account for at least ``min_share`` of all keyword occurrences.

    Feedback has so many duplicates that deduplicating the texts first is cheaper than adding every word to a
    frequency sketch, so ``estimated_count`` is exact.
    """
    texts = deduplicate_texts(
        filter_trips_with_feedback(trips), [], TEXT_COLUMN, "operational_id"
    )
    occurrences = explode_keywords(
        texts, [], TEXT_COLUMN, STOP_WORDS, MIN_KEYWORD_LENGTH
    )
    counts = materialize(
        aggregate_by_keys(occurrences, ["word"], estimated_count=F.sum("copies"))
    )
    counts = counts.withColumn(
        "total_words", table_stats(counts, words=F.sum("estimated_count"))["words"]
    )
    return counts.filter(F.col("estimated_count") / F.col("total_words") >= min_share)


@job
def route_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six most frequent feedback keywords per route and month."""
    return get_monthly_route_keywords(read_table(spark, data_dir, TRIPS))


@job
def frequent_keywords_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keywords that account for at least 0.5% of all keyword occurrences in passenger feedback."""
    return find_frequent_keywords(read_table(spark, data_dir, TRIPS))
