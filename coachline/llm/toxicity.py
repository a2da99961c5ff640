"""Toxicity scoring with a subsequence-kernel support vector machine (SVM) trained on labelled sentences.

This is multiple-instance learning (Andrews et al., 2003): a sentence is a bag of words, scored by its most toxic
word. Labels may apply to sentences or whole documents. Every sentence of a non-toxic text is negative. In a toxic
text, the positive sentences are those containing the words whose spelling is most associated with toxic texts.

Words are normalised to lower-case letters, and runs of single letters are merged, so "i.d.i.o.t" and "i d i o t"
become the same token; the kernel handles inserted letters. Logistic regression then maps a text's most toxic word
and passage to a probability. Both are maxima, so the score is not diluted in long texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    get_row_indices,
    concat_ranges,
    reduce_rows,
    is_run_start,
)
from coachline.llm.learning import balanced_sample, collect_texts, lottery, sigmoid
from coachline.llm.string_kernel import KernelMachine, fit_kernel_machine
from coachline.llm.texts import (
    WordCache,
    Words,
    to_large_string_array,
    apply_text_udf,
    broadcast_with_code,
)

PASSAGE_WORDS = 200
MAX_HARD_NEGATIVES = 5000

_LONGEST_WORD = 32
_SPELLED_OUT_LETTERS = 3
_CHAR_NGRAM_SIZE = 5
_SVM_COST = 4.0
_AUGMENTATION_WEIGHT = 0.3
_CHUNK_BYTES = 4 * 2**20
_SENTENCE_ENDS = list(b".!?\n")


class ToxicityModel:
    """A word-level kernel SVM, with calibration weights that map `extract_toxicity_features` to a probability."""

    def __init__(self, svm: KernelMachine, calibration: np.ndarray):
        self.machine, self.calibration = svm, calibration
        self._margins = WordCache(lambda words: _margins(svm, words).tolist())

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text in a chunk, or 0 for a text with no letters."""
        terms = Terms(texts)
        margins = np.array(self._margins(terms.vocabulary.tolist()), np.float32)
        return np.where(
            terms.counts > 0,
            sigmoid(
                np.vecdot(extract_toxicity_features(terms, margins), self.calibration)
            ),
            0.0,
        )

    def column(self, spark: SparkSession, text_column: str) -> Column:
        """Build an expression that scores a text column. The model is broadcast, as its landmarks bound its size."""
        broadcast_model = broadcast_with_code(spark, self)
        return apply_text_udf(
            lambda texts: pa.array(broadcast_model.value.scores(texts)),
            text_column,
            "double",
            _CHUNK_BYTES,
        )


class Terms:
    """Dictionary-encoded, normalised tokens of a chunk: ``codes`` into ``vocabulary``, and ``counts`` per text."""

    def __init__(self, texts: pa.Array):
        self._words = Words(pc.utf8_lower(texts))
        raw_tokens, codes = self._words.distinct()
        has_non_alpha = pc.invert(pc.utf8_is_alpha(raw_tokens))
        stripped = pc.replace_substring_regex(
            raw_tokens.filter(has_non_alpha), r"\PL+", ""
        )
        tokens = pc.replace_with_mask(raw_tokens, has_non_alpha, stripped)
        lengths = pc.utf8_length(tokens).to_numpy()[codes]
        self._kept = np.flatnonzero(lengths)
        codes = codes[self._kept]
        text_ids = get_row_indices(self._words.counts)[self._kept]
        single_letter_idx = np.flatnonzero(lengths[self._kept] == 1)
        runs = np.flatnonzero(
            is_run_start(single_letter_idx - np.arange(len(single_letter_idx)))
            | is_run_start(text_ids[single_letter_idx])
        )
        sizes = np.diff(runs, append=len(single_letter_idx))
        starts = single_letter_idx[runs][sizes >= _SPELLED_OUT_LETTERS]
        sizes = sizes[sizes >= _SPELLED_OUT_LETTERS]
        letter_runs = pa.LargeListArray.from_arrays(
            lengths_to_offsets(sizes), tokens.take(codes[concat_ranges(starts, sizes)])
        )
        codes[starts] = len(tokens) + np.arange(len(starts))
        all_tokens = pa.concat_arrays(
            [tokens, pc.binary_join(letter_runs, pa.scalar("", pa.large_string()))]
        )
        encoded = all_tokens.dictionary_encode()
        self.vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.codes = encoded.indices.to_numpy()[codes]
        self.counts = np.bincount(text_ids, minlength=len(texts))

    def sentences(self) -> np.ndarray:
        """Return each token's sentence ID. IDs increase across the chunk."""
        ends = np.flatnonzero(np.isin(self._words.data, _SENTENCE_ENDS))
        return np.searchsorted(ends, self._words.starts[self._kept]) + get_row_indices(
            self.counts
        )


def extract_toxicity_features(terms: Terms, margins: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, maximum word score, and the top passage's log score sum and log density.

    A passage is a sliding window of `PASSAGE_WORDS` words, or all of a shorter text. Consecutive repeats count once.
    """
    # Use fixed-point integers so that sums do not depend on a text's position in the chunk.
    word_scores = np.rint(1e6 * np.interp(margins, [-0.1, 0.5], [0, 1])).astype(
        np.int64
    )[terms.codes]
    ends = np.repeat(np.cumsum(terms.counts), terms.counts)
    prefix_sums = lengths_to_offsets(
        word_scores * (is_run_start(terms.codes) | is_run_start(ends))
    )
    passage_scores = (
        prefix_sums[np.minimum(np.arange(len(word_scores)) + PASSAGE_WORDS, ends)]
        - prefix_sums[:-1]
    )
    max_word, max_passage = (
        reduce_rows(np.maximum, values, terms.counts) / 1e6
        for values in (word_scores, passage_scores)
    )
    density = 100 * max_passage / terms.counts.clip(1, PASSAGE_WORDS)
    return np.column_stack(
        [np.ones(len(max_passage)), max_word, np.log1p(max_passage), np.log1p(density)]
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 4000,
    sample_bytes: int = 8 * 2**20,
    landmarks: int = 640,
    max_hard_negatives: int = MAX_HARD_NEGATIVES,
) -> ToxicityModel:
    """Fit a model that predicts ``labels.toxic`` (1 or 0) from ``documents.text``, joined on ``doc_id``.

    Training uses a class-balanced sample of at most ``sample_size`` texts and ``sample_bytes`` in total. Negative
    examples are the ``max_hard_negatives`` non-toxic words most similar to toxic ones, plus the most frequent.
    Rows with a null ID, label or text are ignored, and an ID with conflicting labels is toxic. If either class is
    missing, the model predicts non-toxic for every text.
    """
    label = F.col("toxic").cast("int")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.max(label).alias("label"))
    )
    sample, class_counts = balanced_sample(valid_labels, sample_size, lottery("key"))
    examples = collect_texts(
        sample,
        documents.selectExpr("doc_id AS key", "string(text) AS text"),
        sample_bytes,
    )
    odds = (class_counts.get("1", 0) + 1) / (class_counts.get("0", 0) + 1)
    return train(
        to_large_string_array(examples["text"]),
        examples["label"].to_numpy() == 1,
        odds,
        landmarks,
        max_hard_negatives,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite each document's ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    The score depends only on the text, and is 0 if it is null or has no letters. Keeps all rows and needs no shuffle.
    """
    scored = documents.withColumn(
        "score", model.column(documents.sparkSession, text_column)
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, max_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose text scores below ``max_score``, leaving their columns unchanged."""
    return documents.where(model.column(documents.sparkSession, "text") < max_score)


def train(
    texts: pa.Array,
    is_toxic: np.ndarray,
    odds: float,
    landmarks: int,
    max_hard_negatives: int = MAX_HARD_NEGATIVES,
) -> ToxicityModel:
    """Fit and calibrate the SVM on a sample, given the prior ``odds`` that a text in the corpus is toxic."""
    is_unique = _deduplication_mask(texts, is_toxic)
    terms = Terms(texts.filter(is_unique))
    is_toxic = is_toxic[is_unique]
    pa.default_memory_pool().release_unused()
    if not (terms.counts[is_toxic].any() and terms.counts[~is_toxic].any()):
        return ToxicityModel(
            KernelMachine([], np.zeros(0), -1.0), np.array([-10.0, 0.0, 0.0, 0.0])
        )
    pos_weights = _compute_sentence_weights(terms, _flag_toxic_words(terms, is_toxic))
    neg_weights = _compute_sentence_weights(terms, np.repeat(~is_toxic, terms.counts))
    svm = _fit_word_classifier(
        terms.vocabulary,
        _SVM_COST * pos_weights,
        _SVM_COST * neg_weights,
        landmarks,
        max_hard_negatives,
    )
    return ToxicityModel(
        svm,
        _fit_calibration(
            extract_toxicity_features(terms, _margins(svm, terms.vocabulary)),
            is_toxic,
            odds,
        ),
    )


def _compute_sentence_weights(terms: Terms, mask: np.ndarray) -> np.ndarray:
    """Return each word's sentence frequency among the tokens in ``mask``, capped at twice its document frequency."""
    sentence_freq, doc_freq = (
        _count_groups_per_word(terms, ids, mask)
        for ids in (terms.sentences(), get_row_indices(terms.counts))
    )
    return _has_valid_length(terms.vocabulary) * np.minimum(sentence_freq, 2 * doc_freq)


def _has_valid_length(words: np.ndarray) -> np.ndarray:
    return np.fromiter(
        (0 < len(word) <= _LONGEST_WORD for word in words), bool, len(words)
    )


def _fit_word_classifier(
    words: np.ndarray,
    pos_weights: np.ndarray,
    neg_weights: np.ndarray,
    landmarks: int,
    max_hard_negatives: int,
) -> KernelMachine:
    """Fit the SVM with positives and hard negatives as landmarks, then re-rank the hard negatives and refit.

    Only negatives similar to a positive can become support vectors, so training uses just those and frequent words.
    """
    positives = _top_k_indices(pos_weights, max_hard_negatives // 4)
    similarity = _margins(
        KernelMachine(words[positives], np.sqrt(pos_weights[positives]), 0.0), words
    ) * (neg_weights > 0)
    hard_negatives = _top_k_indices(
        similarity * (1 + 0.1 * np.log1p(neg_weights)), max_hard_negatives
    )
    train_idx = pd.unique(
        np.concatenate(
            [
                positives,
                hard_negatives,
                _top_k_indices(neg_weights, max_hard_negatives // 10),
            ]
        )
    )
    augmented, aug_weights = _augment_with_insertions(
        words[positives], (pos_weights - 2 * neg_weights)[positives].clip(0)
    )
    pos_costs = np.append(pos_weights[train_idx], aug_weights)
    neg_costs = np.pad(neg_weights[train_idx], (0, len(aug_weights)))
    for _ in range(2):
        landmark_idx = pd.unique(
            np.concatenate([positives[: landmarks // 2], hard_negatives, train_idx])
        )[:landmarks]
        svm = fit_kernel_machine(
            [*words[train_idx], *augmented], pos_costs, neg_costs, words[landmark_idx]
        )
        hard_negatives = train_idx[
            _top_k_indices(
                np.exp(svm.margins(words[train_idx])) * (neg_weights[train_idx] > 0),
                landmarks,
            )
        ]
    return svm


def _augment_with_insertions(
    words: np.ndarray, weights: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Generate word variants with "_" inserted at each interior position, sharing a fraction of the word's weight."""
    num_variants = np.fromiter(map(len, words), np.int64, len(words)) - 1
    augmented = [
        f"{word[:i]}_{word[i:]}" for word in words for i in range(1, len(word))
    ]
    return augmented, np.repeat(
        _AUGMENTATION_WEIGHT * weights / num_variants.clip(1), num_variants
    )


def _margins(svm: KernelMachine, words: list[str] | np.ndarray) -> np.ndarray:
    """Return each word's margin. Very long words take the maximum over sliding windows to catch toxic substrings."""
    words, window_size = np.asarray(words, object), _LONGEST_WORD // 2
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    is_valid = (lengths > 0) & (lengths <= _LONGEST_WORD)
    is_long = lengths > _LONGEST_WORD
    margins = np.full(len(words), -1, np.float32)
    margins[is_valid] = svm.margins(words[is_valid])
    windows = [
        word[start : start + window_size]
        for word in words[is_long]
        for start in range(0, len(word), window_size // 2)
    ]
    margins[is_long] = reduce_rows(
        np.maximum, svm.margins(windows), -(-lengths[is_long] // (window_size // 2))
    )
    return margins


def _deduplication_mask(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Select one text per label and word-bigram MinHash. Near-duplicates would make all their words look toxic."""
    words = Words(texts)
    hashes = words.hashes()
    prev_hashes = np.where(concat_ranges(0, words.counts) > 0, np.roll(hashes, 1), 0)
    return (
        ~pd.Series(
            reduce_rows(
                np.minimum, mix64(prev_hashes * GOLDEN_GAMMA + hashes), words.counts
            )
            + is_toxic
        )
        .duplicated()
        .to_numpy()
    )


def _flag_toxic_words(terms: Terms, is_toxic: np.ndarray) -> np.ndarray:
    """Flag tokens in toxic texts whose score reaches both a noise threshold and half of their text's maximum.

    A word's score is the highest ratio of toxic to non-toxic frequency among its character n-grams.
    The noise threshold is estimated by scoring with randomly permuted labels.
    """
    ngram_ids, ngrams_per_word = _encode_char_ngrams(terms.vocabulary)
    text_ids = get_row_indices(terms.counts)
    is_valid = _has_valid_length(terms.vocabulary)

    def score_tokens(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pos_freq, neg_freq = (
            _count_groups_per_word(terms, text_ids, mask) * is_valid
            for mask in (labels[text_ids], ~labels[text_ids])
        )
        expected = (
            np.bincount(ngram_ids, neg_freq.repeat(ngrams_per_word))
            * pos_freq.sum()
            / max(neg_freq.sum(), 1)
        )
        ratios = np.bincount(ngram_ids, pos_freq.repeat(ngrams_per_word)) / (
            expected + 1
        )
        token_scores = reduce_rows(
            np.maximum, ratios.astype(np.float32)[ngram_ids], ngrams_per_word
        )[terms.codes]
        return token_scores, reduce_rows(np.maximum, token_scores, terms.counts)

    permuted_labels = np.random.default_rng(0).permutation(is_toxic)
    (scores, max_scores), (_, baseline_scores) = score_tokens(is_toxic), score_tokens(
        permuted_labels
    )
    threshold = min(
        np.quantile(baseline_scores[permuted_labels], 0.9),
        np.median(max_scores[is_toxic]),
    )
    return is_toxic[text_ids] & (
        scores >= np.maximum(threshold, 0.5 * max_scores)[text_ids]
    )


def _encode_char_ngrams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of IDs for the n-grams of `_CHAR_NGRAM_SIZE` characters in each space-padded word."""
    lengths = (
        np.fromiter(map(len, words), np.int64, len(words)).clip(_CHAR_NGRAM_SIZE - 2)
        + 2
    )
    padded = "".join(f" {word} ".ljust(_CHAR_NGRAM_SIZE) for word in words)
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    counts = lengths - _CHAR_NGRAM_SIZE + 1
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(_CHAR_NGRAM_SIZE):
        hashes *= GOLDEN_GAMMA
        hashes += code_points[offset:][starts]
    return pd.factorize(hashes, size_hint=len(words))[0], counts


def _count_groups_per_word(
    terms: Terms, group_ids: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Count the distinct groups containing each vocabulary word, using only the tokens selected by ``mask``."""
    pairs = np.sort(group_ids[mask] * len(terms.vocabulary) + terms.codes[mask])
    return np.bincount(
        pairs[is_run_start(pairs)] % len(terms.vocabulary),
        minlength=len(terms.vocabulary),
    )


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest positive values, largest first."""
    return np.argsort(-values, kind="stable")[: min(k, np.count_nonzero(values > 0))]


def _fit_calibration(
    features: np.ndarray, is_toxic: np.ndarray, odds: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression, reweighting the classes to match the corpus's prior ``odds``.

    Density has the largest penalty, so a few toxic words still count in a long and otherwise non-toxic text.
    """
    sample_weights = np.where(is_toxic, 1.0, is_toxic.sum() / (~is_toxic).sum() / odds)
    weights = np.zeros(features.shape[1])
    penalty = np.array([0.01, 0.3, 0.3, 3.0])
    for _ in range(25):
        probs = sigmoid(features @ weights)
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + np.diag(penalty)
        weights += np.linalg.solve(
            hessian,
            (sample_weights * (is_toxic - probs)) @ features - penalty * weights,
        )
    return weights
