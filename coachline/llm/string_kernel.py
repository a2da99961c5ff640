"""A gap-weighted subsequence kernel on words (Lodhi et al., 2002), and a support vector machine that uses it.

Two words are similar if they share three-character subsequences. Each skipped character only decays the weight of
a match, so a word with inserted characters stays similar to the original.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd

from coachline.llm.arrays import is_run_start

DECAY = 0.8
MAX_GAPS = 3

_GAP_BITS = 2
_CHARACTER_BITS = 20
_WEIGHTS = DECAY ** np.arange(MAX_GAPS + 1, dtype=np.float32)
_WORDS_PER_BATCH = 1024
_NEWTON_STEPS = 30


class KernelMachine:
    """The decision function ``bias + sum(coefficient * kernel(word, landmark))``.

    The kernel is an inner product of subsequence weights, so the sum over the landmarks is precomputed.
    Scoring a word then costs one lookup per subsequence, regardless of the number of landmarks.
    """

    def __init__(self, landmarks: Sequence[str], coefficients: np.ndarray, bias: float):
        self.landmarks = list(landmarks)
        self.coefficients = coefficients
        self.bias = bias
        landmark_indices, keys, weights = _compute_flat_spectra(landmarks)
        codes, unique_keys = pd.factorize(keys)
        self._subsequences = pd.Index(unique_keys)
        # The trailing zero is the weight for subsequences not found in any landmark (index -1).
        self._weights = np.bincount(
            codes, weights * coefficients[landmark_indices], len(unique_keys) + 1
        ).astype(np.float32)

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each non-empty word's decision value: about 1 for the positive class, -1 or less for the negative."""
        margins = np.full(len(words), self.bias, np.float32)
        for rows, starts, keys, weights in _iter_spectra(words):
            margins[rows] += np.add.reduceat(
                weights * self._weights[self._subsequences.get_indexer(keys)], starts
            )
        return margins


def compute_kernel_matrix(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Compute the normalised kernel, from 0 to 1, between each non-empty word and each landmark."""
    landmark_indices, keys, weights = _compute_flat_spectra(landmarks)
    codes, unique_keys = pd.factorize(keys)
    vocabulary = pd.Index(unique_keys)
    landmark_weights = np.zeros((len(unique_keys) + 1, len(landmarks)), np.float32)
    landmark_weights[codes, landmark_indices] = weights
    kernel_matrix = np.zeros((len(words), len(landmarks)), np.float32)
    for rows, starts, keys, weights in _iter_spectra(words):
        key_indices = vocabulary.get_indexer(keys)
        for row, word_key_indices, word_weights in zip(
            rows, np.split(key_indices, starts[1:]), np.split(weights, starts[1:])
        ):
            kernel_matrix[row] = word_weights @ landmark_weights[word_key_indices]
    return kernel_matrix


def fit_kernel_machine(
    words: Sequence[str],
    positive_counts: np.ndarray,
    negative_counts: np.ndarray,
    landmarks: Sequence[str],
) -> KernelMachine:
    """Train a squared-hinge SVM, using ``positive_counts`` and ``negative_counts`` as per-class sample weights.

    The Nystroem map (Williams and Seeger, 2001) whitens each word's kernel values against the landmarks, giving a
    linear problem with at most one feature per landmark. Newton's method then solves it in the primal.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_kernel_matrix(landmarks, landmarks).astype(float)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = np.pad(
        compute_kernel_matrix(words, landmarks) @ whitening.astype(np.float32),
        ((0, 0), (0, 1)),
        constant_values=1,
    )
    batches = np.array_split(np.arange(len(words)), -(-len(words) // _WORDS_PER_BATCH))
    penalty = np.append(np.ones(whitening.shape[1]), 1e-3)

    def compute_loss(weights: np.ndarray) -> float:
        margins = features @ weights.astype(np.float32)
        positive_slack = np.maximum(1 - margins, 0)
        negative_slack = np.maximum(1 + margins, 0)
        return (
            penalty @ weights**2
            + positive_counts @ positive_slack**2
            + negative_counts @ negative_slack**2
        )

    weights = np.zeros(len(penalty))
    for _ in range(_NEWTON_STEPS):
        margins = features @ weights.astype(np.float32)
        active_positive = positive_counts * (margins < 1)
        active_negative = negative_counts * (margins > -1)
        hessian = np.diag(penalty)
        rhs = np.zeros(len(penalty))
        for batch in batches:
            rows = batch[(active_positive + active_negative)[batch] > 0]
            support_vectors = features[rows].astype(float)
            hessian += (
                support_vectors.T * (active_positive + active_negative)[rows]
            ) @ support_vectors
            rhs += (active_positive - active_negative)[rows] @ support_vectors
        newton_weights = np.linalg.solve(hessian, rhs)
        candidate_weights = min(
            (
                weights + 0.5**halvings * (newton_weights - weights)
                for halvings in range(5)
            ),
            key=compute_loss,
        )
        if compute_loss(candidate_weights) > 0.999 * compute_loss(weights):
            break
        weights = candidate_weights
    return KernelMachine(landmarks, whitening @ weights[:-1], float(weights[-1]))


def _iter_spectra(words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield subsequences and their L2-normalised weights as ragged arrays, in batches of equal-length words.

    Words are padded with a space on both sides. Each batch is (row indices, row start offsets, keys, weights).
    """
    words = np.asarray(words, object)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        positions = np.array(list(combinations(range(length + 2), 3)))
        positions = positions[np.ptp(positions, axis=1) <= 2 + MAX_GAPS]
        first, second, third = positions.T
        same_length_rows = np.flatnonzero(lengths == length)
        for rows in np.split(
            same_length_rows,
            range(_WORDS_PER_BATCH, len(same_length_rows), _WORDS_PER_BATCH),
        ):
            code_points = np.frombuffer(
                f" {'  '.join(words[rows])} ".encode("utf-32-le"), "<u4"
            ).reshape(len(rows), -1)
            shifted_chars = (
                code_points.astype(np.int64) % 2**_CHARACTER_BITS
            ) << _GAP_BITS
            packed_keys = (shifted_chars << 2 * _CHARACTER_BITS).take(first, axis=1)
            packed_keys |= (shifted_chars << _CHARACTER_BITS).take(second, axis=1)
            packed_keys |= shifted_chars.take(third, axis=1) | (third - first - 2)
            packed_keys.sort(axis=1)
            keys = packed_keys.ravel() >> _GAP_BITS
            is_group_start = is_run_start(keys)
            is_group_start[:: len(positions)] = True
            group_ids = np.cumsum(is_group_start) - 1
            weights = np.bincount(
                group_ids, _WEIGHTS[packed_keys.ravel() & (2**_GAP_BITS - 1)]
            ).astype(np.float32)
            starts = group_ids[:: len(positions)]
            norms = np.sqrt(np.add.reduceat(weights * weights, starts))
            yield rows, starts, keys[is_group_start], weights / np.repeat(
                norms, np.diff(starts, append=len(weights))
            )


def _compute_flat_spectra(words: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Return the word indices, subsequence keys and weights of all ``words`` as three parallel arrays."""
    parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))]
    for rows, starts, keys, weights in _iter_spectra(words):
        parts.append(
            (np.repeat(rows, np.diff(starts, append=len(keys))), keys, weights)
        )
    return tuple(map(np.concatenate, zip(*parts)))
