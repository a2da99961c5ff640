"""TF-IDF vectors over the most frequent unigrams and bigrams, computed entirely in the JVM."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachline.functions.columns import constant
from coachline.functions.numeric import round_for_comparison
from coachline.functions.text import tokenize, append_bigrams
from coachline.operators.grouping import top_per_group


@dataclass(frozen=True)
class Vocabulary:
    """TF-IDF terms, their document frequencies and the total number of ``documents`` in the corpus."""

    terms: list[str]
    doc_counts: list[int]
    documents: int

    def __len__(self) -> int:
        return len(self.terms)

    @property
    def idf(self) -> list[float]:
        """The smoothed inverse document frequency of each term. MLlib's ``IDF`` omits the final + 1."""
        return [
            math.log((1 + self.documents) / (1 + count)) + 1
            for count in self.doc_counts
        ]

    def term_array(self) -> Column:
        """Return the terms as an array column, ordered by vector index."""
        return constant(self.terms, "array<string>")


def fit_vocabulary(
    texts: DataFrame,
    text_column: str,
    num_documents: int,
    vocab_size: int = 80,
    min_docs: int = 2,
) -> Vocabulary:
    """Fit a vocabulary of the ``vocab_size`` most frequent terms that occur in at least ``min_docs`` documents.

    Ties are broken lexicographically. Each row of ``texts`` represents ``copies`` of the ``num_documents`` documents.
    """
    # Explode each text's distinct terms (for document frequency), followed by all its terms (for term frequency).
    exploded_terms = (
        _with_terms(texts, text_column)
        .selectExpr("copies", "_terms", "array_distinct(_terms) AS once")
        .selectExpr(
            "copies",
            "size(once) AS distinct_terms",
            "posexplode(concat(once, _terms)) AS (position, term)",
        )
    )
    counts = exploded_terms.groupBy("term").agg(
        F.expr("sum(IF(position < distinct_terms, copies, 0)) AS doc_count"),
        F.expr("sum(IF(position < distinct_terms, 0, copies)) AS uses"),
    )
    top_terms = (
        counts.filter(F.col("doc_count") >= min_docs)
        .orderBy(F.desc("uses"), "term")
        .take(vocab_size)
    )
    return Vocabulary(
        [row.term for row in top_terms],
        [row.doc_count for row in top_terms],
        num_documents,
    )


def vectorize(df: DataFrame, text_column: str, vocabulary: Vocabulary) -> DataFrame:
    """Add each text's L2-normalized sparse TF-IDF ``vector`` and its raw ``term_counts``.

    A text with no vocabulary terms gets the zero vector, which has no entries.
    """
    column_exprs = {
        "_uses": "transform(_known, term -> int(array_position(_vocabulary, term)) - 1)",
        "_indices": "sort_array(array_distinct(_uses))",
        "term_counts": "transform(_indices, i -> size(_uses) - size(array_remove(_uses, i)))",
        "_weights": "zip_with(_indices, term_counts, (i, uses) -> uses * _idf[i])",
        "_lengths": "array_repeat(sqrt(aggregate(_weights, 0D, (so_far, x) -> so_far + x * x)), size(_weights))",
        "vector": "struct(_indices AS indices, zip_with(_weights, _lengths, (x, length) -> x / length) AS values)",
    }
    # Terms are non-empty and contain only letters, numbers, underscores and spaces, so they need no escaping.
    known_terms = F.expr(
        "filter(_terms, term -> term IN ('" + "', '".join(vocabulary.terms) + "'))"
    )
    features = _with_terms(df, text_column).withColumns(
        {
            "_known": known_terms,
            "_vocabulary": vocabulary.term_array(),
            "_idf": constant(vocabulary.idf, "array<double>"),
        }
    )
    for name, expression in column_exprs.items():
        features = features.withColumn(name, F.expr(expression))
    return features.select(*df.columns, "vector", "term_counts")


def explode_term_weights(
    vectors: DataFrame, keys: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Explode `vectorize` output into one row per ``term`` with ``term_count``, ``doc_count`` and ``weight``."""
    entries = F.inline(F.arrays_zip("vector.indices", "term_counts", "vector.values"))
    index = F.col("index")
    return vectors.select(*keys, entries.alias("index", "term_count", "weight")).select(
        *keys,
        vocabulary.term_array()[index].alias("term"),
        F.col("term_count").cast("bigint"),
        constant(vocabulary.doc_counts, "array<bigint>")[index].alias("doc_count"),
        "weight",
    )


def centroid_keywords(
    centroids: DataFrame, keys: Sequence[str], vocabulary: Vocabulary, k: int
) -> DataFrame:
    """Return each centroid's top ``k`` terms by ``mean_weight`` (including 0), breaking ties lexicographically."""
    entries = F.inline(F.arrays_zip(vocabulary.term_array(), "mean")).alias(
        "term", "mean_weight"
    )
    order_by = [round_for_comparison("mean_weight").desc(), "term"]
    return top_per_group(
        centroids.select(*keys, entries), keys, order_by, k, "keyword_rank"
    )


def _with_terms(df: DataFrame, text_column: str) -> DataFrame:
    return df.withColumn("_tokens", tokenize(text_column)).withColumn(
        "_terms", append_bigrams("_tokens")
    )
