"""Score document quality with weak supervision, without hand-labelled data.

Overlapping labelling functions vote good, vote bad or abstain on every document. Expectation-maximisation over
the vote pattern counts estimates each function's accuracy on good and on bad texts (Dawid and Skene, 1979).
The posterior labels then train a linear scorer on hashed word and word-shape features, which smooths the
functions' hard thresholds and generalises to texts on which they abstain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachline.execution import materialize
from coachline.functions.columns import constant
from coachline.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    get_row_indices,
    concat_ranges,
    row_sums,
)
from coachline.llm.learning import (
    Adam,
    balanced_sample,
    collect_texts,
    lottery,
    sigmoid,
)
from coachline.llm.tables import row_key
from coachline.llm.texts import Words, to_large_string_array, apply_text_udf

BAD, SILENT, GOOD = -1, 0, 1


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes on the fraction of words with the `compute_word_flags` flag named by ``trait``.

    ``good`` and ``bad`` are the inclusive thresholds for each vote, and either may be the higher one. The function
    abstains between the thresholds and on texts with fewer than ``min_words`` words.
    """

    trait: str
    good: float
    bad: float
    min_words: int = 1

    def votes(self, fractions: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return `GOOD`, `SILENT` (abstain) or `BAD` for each text."""
        scaled_fractions = (fractions - self.good) / (self.bad - self.good)
        return np.select(
            [
                word_counts < self.min_words,
                scaled_fractions <= 0,
                scaled_fractions >= 1,
            ],
            [SILENT, GOOD, BAD],
            SILENT,
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("has_symbol", good=0.05, bad=0.2),
    LabellingFunction("has_no_letter", good=0.1, bad=0.25),
    LabellingFunction("is_shouted", good=0.1, bad=0.4),
    LabellingFunction("repeats_word", good=0.1, bad=0.3, min_words=5),
    LabellingFunction("repeats_phrase", good=0.2, bad=0.5, min_words=10),
    LabellingFunction("is_plain", good=0.45, bad=0.25, min_words=10),
    LabellingFunction("is_short_and_plain", good=0.1, bad=0.03, min_words=20),
    LabellingFunction("has_full_stop", good=0.02, bad=0.004, min_words=40),
    LabellingFunction("has_punctuation", good=0.35, bad=0.7, min_words=10),
)

_LOWER, _UPPER, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL, _WIDE = (
    1 << bit for bit in range(7)
)
_BYTE_CLASSES = np.array([0] * 0x21 + [_SYMBOL] * 0x5F + [_WIDE] * 0x80, np.uint8)
_BYTE_CLASSES[ord("a") : ord("z") + 1], _BYTE_CLASSES[ord("A") : ord("Z") + 1] = (
    _LOWER,
    _UPPER,
)
(
    _BYTE_CLASSES[list(b"0123456789")],
    _BYTE_CLASSES[list(b",;:!?'\"()-")],
    _BYTE_CLASSES[ord(".")],
) = (_DIGIT, _PUNCTUATION, _STOP)

_HASH_BITS = 16
# Added to the word count when normalising feature counts, so that very short texts score close to the prior.
_SMOOTHING_WORDS = 3
_WORD_WEIGHT = 0.25
_EM_STEPS = 200
_TRAINING_STEPS = 60


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each labelling function's per-class accuracy when it votes."""

    prior: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of votes."""
        good_evidence = (votes == GOOD) @ np.log(
            self.accuracy_on_good / (1 - self.accuracy_on_bad)
        )
        bad_evidence = (votes == BAD) @ np.log(
            self.accuracy_on_bad / (1 - self.accuracy_on_good)
        )
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + good_evidence - bad_evidence
        )


@dataclass(frozen=True)
class QualityModel:
    """The label model and the linear scorer trained on its output. Fixed in size and serialized with each task."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text in a chunk is good, or 0 for texts with no words."""
        word_indices, shape_indices, word_counts = extract_hashed_features(texts)
        weight_sums = row_sums(
            _WORD_WEIGHT * self.weights[word_indices] + self.weights[shape_indices],
            word_counts,
        )
        return np.where(
            word_counts > 0,
            sigmoid(self.bias + weight_sums / (word_counts + _SMOOTHING_WORDS)),
            0.0,
        )


def fit_quality_model(
    documents: DataFrame, sample_size: int = 4000, sample_bytes: int = 8 * 2**20
) -> QualityModel:
    """Fit the label model on the votes of all ``documents`` (``doc_id``, ``text``), and the scorer on a sample.

    The sample is balanced by predicted label and capped at ``sample_size`` texts and ``sample_bytes`` in total.
    If there is no training text, the scorer returns the prior for every text that contains words.
    """
    keyed_df = documents.select(
        row_key("text").alias("key"), F.col("text").cast("string")
    )
    pattern_col = apply_text_udf(
        lambda texts: pa.array(_encode_vote_pattern(apply_labelling_functions(texts))),
        "text",
        "int",
    ).alias("pattern")
    votes_df = materialize(keyed_df.select("key", pattern_col))
    patterns = (
        np.indices([3] * len(LABELLING_FUNCTIONS))
        .reshape(len(LABELLING_FUNCTIONS), -1)
        .T
        + BAD
    )
    pattern_counts = np.zeros(len(patterns))
    for pattern_id, count in votes_df.groupBy("pattern").count().collect():
        pattern_counts[pattern_id] = count
    label_model = fit_label_model(patterns, pattern_counts)
    posterior = constant(label_model.posterior(patterns).tolist(), "array<double>")[
        F.col("pattern")
    ]
    labelled_df = votes_df.select(
        "key", posterior.alias("posterior"), (posterior >= 0.5).alias("label")
    )
    examples = collect_texts(
        balanced_sample(labelled_df, sample_size, lottery("key"))[0],
        keyed_df,
        sample_bytes,
    )
    weights, bias = _fit_scorer(
        to_large_string_array(examples["text"]),
        examples["posterior"].to_numpy(),
        label_model.prior,
    )
    return QualityModel(label_model, weights, bias)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``keep`` flag (``score >= min_score``), overwriting those columns if present.

    The score depends only on the full text, and is 0 if it is null or has no words. No rows are dropped or shuffled.
    """
    scored_df = documents.withColumn(
        "score",
        apply_text_udf(lambda texts: pa.array(model.scores(texts)), text_col, "double"),
    )
    return scored_df.withColumn("keep", F.col("score") >= min_score)


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation, weighting the rows of ``votes`` by ``counts``.

    Texts with at least two bad votes are initialised as bad. Three pseudo-counts per labelling function and class,
    two of them correct, keep the estimates away from 0 and 1 and prevent splitting a clean corpus into two classes.
    """
    votes = votes[counts > 0]
    counts = counts[counts > 0]
    prob_good = ((votes == BAD).sum(axis=1) < 2).astype(float)
    for _ in range(_EM_STEPS):
        good_counts = counts * prob_good
        bad_counts = counts * (1 - prob_good)
        model = LabelModel(
            prior=(good_counts.sum() + 2) / (counts.sum() + 3),
            accuracy_on_good=(good_counts @ (votes == GOOD) + 2)
            / (good_counts @ (votes != SILENT) + 3),
            accuracy_on_bad=(bad_counts @ (votes == BAD) + 2)
            / (bad_counts @ (votes != SILENT) + 3),
        )
        prob_good = model.posterior(votes)
    return model


def apply_labelling_functions(texts: pa.Array) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per function in `LABELLING_FUNCTIONS`."""
    words = Words(texts)
    flags = compute_word_flags(words, words.hashes())
    denominators = np.maximum(words.counts, 1)
    fractions = (
        row_sums(flags[lf.trait], words.counts) / denominators
        for lf in LABELLING_FUNCTIONS
    )
    return np.column_stack(
        [
            lf.votes(fraction, words.counts)
            for lf, fraction in zip(LABELLING_FUNCTIONS, fractions)
        ]
    )


def compute_word_flags(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Return a boolean mask over the words for each flag.

    A "plain" word has only lowercase or non-ASCII characters and differs from the previous word. A "phrase" is a
    word trigram.
    """
    char_classes = np.bitwise_or.reduceat(_BYTE_CLASSES.take(words.data), words.starts)
    positions = concat_ranges(0, words.counts)
    is_repeat = (positions > 0) & (hashes == np.roll(hashes, 1))
    trigram_hashes = (
        (mix64(get_row_indices(words.counts)) + np.roll(hashes, 2)) * GOLDEN_GAMMA
        + np.roll(hashes, 1)
    ) * GOLDEN_GAMMA + hashes
    is_plain = (char_classes & (0xFF ^ _LOWER ^ _WIDE) == 0) & ~is_repeat
    return {
        "has_symbol": char_classes & _SYMBOL != 0,
        "has_digit": char_classes & _DIGIT != 0,
        "has_capital": char_classes & _UPPER != 0,
        "has_no_letter": char_classes & (_LOWER | _UPPER | _WIDE) == 0,
        "has_full_stop": char_classes & _STOP != 0,
        "has_punctuation": char_classes & (_STOP | _PUNCTUATION | _SYMBOL) != 0,
        "is_shouted": (char_classes & (_LOWER | _UPPER) == _UPPER)
        & (words.lengths > 2),
        "is_plain": is_plain,
        "is_short_and_plain": is_plain & (words.lengths <= 3),
        "repeats_word": is_repeat,
        "repeats_phrase": pd.Series(np.where(positions > 1, trigram_hashes, 0))
        .duplicated()
        .to_numpy()
        & (positions > 1),
    }


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed feature indices for each word and its shape (combination of flags), and word counts per text."""
    words = Words(texts)
    hashes = words.hashes()
    shape_features = sum(
        flag.astype(np.uint16) << bit
        for bit, flag in enumerate(compute_word_flags(words, hashes).values())
    )
    # Use even indices for words and odd indices for shapes, so the two feature types never collide.
    word_features, shape_features = (
        (mix64(values) >> 64 - _HASH_BITS).view(np.int64)
        for values in (hashes, shape_features)
    )
    return word_features & ~1, shape_features | 1, words.counts


def _encode_vote_pattern(votes: np.ndarray) -> np.ndarray:
    return np.ravel_multi_index(
        tuple((votes - BAD).T), [3] * len(LABELLING_FUNCTIONS)
    ).astype(np.int32)


def _fit_scorer(
    texts: pa.Array, targets: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression on soft ``targets``.

    The bias is fixed at the prior's log-odds because a balanced sample does not reflect the class distribution.
    """
    word_indices, shape_indices, word_counts = extract_hashed_features(texts)
    row_offsets = get_row_indices(word_counts) << _HASH_BITS
    flat_indices, feature_counts = np.unique(
        np.concatenate([row_offsets | word_indices, row_offsets | shape_indices]),
        return_counts=True,
    )
    row_indices = flat_indices >> _HASH_BITS
    feature_indices = flat_indices & 2**_HASH_BITS - 1
    values = (
        feature_counts
        * np.where(feature_indices & 1, 1, _WORD_WEIGHT)
        / (word_counts[row_indices] + _SMOOTHING_WORDS)
    )
    weights = np.zeros(2**_HASH_BITS)
    bias = float(np.log(prior / (1 - prior)))
    optimiser = Adam([weights], rate=0.5, steps=_TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        errors = (
            sigmoid(
                bias
                + np.bincount(
                    row_indices, values * weights[feature_indices], len(targets)
                )
            )
            - targets
        )
        optimiser.update(
            [
                np.bincount(feature_indices, values * errors[row_indices], len(weights))
                + 0.01 * weights
            ]
        )
    return weights, bias
