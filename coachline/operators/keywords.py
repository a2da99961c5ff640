"""Keyword counts for highly duplicated text. Texts are deduplicated first so each is tokenized only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachline.functions.aggregates import row_count
from coachline.functions.columns import named
from coachline.functions.text import words
from coachline.operators.grouping import top_per_group


def deduplicate_texts(
    df: DataFrame,
    keys: Sequence[str],
    text_column: str,
    order_column: str,
    /,
    **measures: Column,
) -> DataFrame:
    """Return one row per group and text with ``copies``, ``first_seen`` (minimum order value) and any ``measures``."""
    return df.groupBy(*keys, text_column).agg(
        row_count().alias("copies"),
        F.min(order_column).alias("first_seen"),
        *named(measures),
    )


def explode_keywords(
    texts: DataFrame,
    keys: Sequence[str],
    text_column: str,
    stop_words: Sequence[str],
    min_length: int,
) -> DataFrame:
    """Explode `deduplicate_texts` output into ``position`` and ``word`` rows, dropping short words and stop words."""
    tokens = texts.select(
        *keys,
        "copies",
        "first_seen",
        F.posexplode(words(text_column)).alias("position", "word"),
    )
    return tokens.filter(
        (F.length("word") >= min_length) & ~F.col("word").isin(*stop_words)
    )


def top_keywords(
    tokens: DataFrame, keys: Sequence[str], k: int, name: str
) -> DataFrame:
    """List each group's ``k`` most frequent words from `explode_keywords`, breaking ties by first occurrence."""
    # Pack text order and word position into one number: min() on a struct would force a sort-based aggregation.
    occurrence_order = F.col("first_seen").cast("decimal(19, 0)") * 2**31 + F.col(
        "position"
    )
    counts = tokens.groupBy(*keys, "word").agg(
        F.sum("copies").alias("uses"), F.min(occurrence_order).alias("first_use")
    )
    top_words = top_per_group(counts, keys, [F.desc("uses"), "first_use"], k)
    return top_words.groupBy(*keys).agg(concat_by_rank("word", "rank").alias(name))


def concat_by_rank(word_column: str, rank_column: str) -> Column:
    """Aggregate words into a comma-separated string in rank order. Intended for small groups."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(rank_column, word_column)))[word_column],
        ", ",
    )
