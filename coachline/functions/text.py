"""Unicode-aware tokenization of free text. No Unicode normalization is applied."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachline.functions.columns import ColumnOrName, as_column


def has_text(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character. Null input returns null."""
    return as_column(text).rlike(r"\P{IsWhite_Space}")


def words(text: ColumnOrName) -> Column:
    """Split text on whitespace into lowercase words, keeping only letters and numbers.

    "Wi-Fi mati!" becomes ``["wifi", "mati"]``.
    """
    stripped = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\p{IsWhite_Space}]+", "")
    return F.regexp_extract_all(stripped, F.lit(r"[\p{L}\p{N}]+"), 0)


def tokenize(text: ColumnOrName) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores.

    "Wi-Fi mati!" becomes ``["wi", "fi", "mati"]``.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)


def append_bigrams(tokens: ColumnOrName) -> Column:
    """Return the tokens followed by their space-separated bigrams."""
    # The lookahead captures two tokens while the match advances by one.
    bigrams = F.regexp_extract_all(
        F.array_join(tokens, " "), F.lit(r"\G(?=([^ ]++ [^ ]++))[^ ]++ "), 1
    )
    return F.concat(tokens, bigrams)
