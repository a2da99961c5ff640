"""Shared training utilities for the small models: bounded sampling and gradient descent."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachline.functions.columns import constant


def lottery(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic value in [0, 1), so that a retried task samples the same rows."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("lottery"), *keys), 11) / float(2**53)


def balanced_sample(
    df: DataFrame, sample_size: int, random_value: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Return up to ``sample_size`` rows, balanced across non-null ``label`` values, and each label's total count.

    A rare label's unused quota is redistributed to the others. Rows are filtered before the shuffle, so only about
    ``sample_size`` are shuffled, regardless of table size. The added ``draw`` column is a random sort key.
    """
    label_col = F.col("label").cast("string")
    labelled_df = df.filter(label_col.isNotNull())
    label_counts = (
        labelled_df.groupBy(label_col.alias("label"))
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(sample_size)
        .collect()
    )
    fractions, remaining = {}, float(sample_size)
    for i, (label, count) in enumerate(reversed(label_counts)):
        quota = min(count, remaining / (len(label_counts) - i))
        fractions[label], remaining = quota / count, remaining - quota
    candidates_df = labelled_df.withColumn(
        "draw", random_value / constant(fractions, "map<string,double>")[label_col]
    )
    return candidates_df.filter("draw < 1").orderBy("draw").limit(sample_size), dict(
        label_counts
    )


def collect_texts(
    sample_df: DataFrame, texts_df: DataFrame, max_bytes: int
) -> pa.Table:
    """Collect the rows of a `balanced_sample` with their full ``text``, in ``draw`` order, up to ``max_bytes`` of text.

    The join key is ``key``. The sample is bounded, so it is broadcast to avoid shuffling ``texts_df``.
    """
    text_bytes = F.octet_length("text")
    joined_df = (
        texts_df.join(F.broadcast(sample_df), "key")
        .filter(text_bytes <= max_bytes)
        .distinct()
    )
    cumulative_window = Window.orderBy("draw", "text").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        joined_df.withColumn("bytes", F.sum(text_bytes).over(cumulative_window))
        .filter(F.col("bytes") <= max_bytes)
        .toArrow()
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of ``logits`` to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), with a learning rate that decays to zero over ``steps`` updates."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._done = 0

    def update(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimisation step, updating the parameters in place."""
        rate = self._rate * min(1.0, 2 * (1 - self._done / self._steps))
        self._done += 1
        rate *= (1 - 0.999**self._done) ** 0.5 / (1 - 0.9**self._done)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
