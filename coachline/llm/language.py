"""Language identification with a byte-level convolutional network.

Each text is lower-cased and split into fixed-length windows that cover all of it. The network embeds the bytes,
convolves each window with filters of several widths, applies max pooling, and outputs a softmax over the
languages. A text's probabilities are the mean over its windows, weighted by letter count, so the score of a
mixed-language text approximates the proportion of its main language.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachline.llm.arrays import get_row_indices, concat_ranges, row_sums
from coachline.llm.learning import Adam, balanced_sample, lottery, softmax
from coachline.llm.texts import (
    to_large_string_array,
    get_bytes_and_offsets,
    apply_text_udf,
    to_struct_array,
)

UNDETERMINED = "und"
WINDOW_SIZE = 64
FILTER_WIDTHS = (2, 3, 5)

_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap so that the widest filter is applied at every position in the text.
_WINDOW_STRIDE = WINDOW_SIZE - _MAX_FILTER_WIDTH + 1
_SPACE_BYTE = 0x20
_LETTER_PATTERN = r"\pL"
_BATCH_SIZE = 64


class ByteCNN:
    """Embedding, multi-width convolution, max pooling, ReLU and softmax, over rows of `WINDOW_SIZE` bytes.

    All filters share one matrix sized for the widest filter; a mask zeroes the unused weights of narrower ones.
    """

    def __init__(self, num_classes: int, rng: np.random.Generator):
        widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
        self._mask = (
            np.repeat(np.arange(_MAX_FILTER_WIDTH), _EMBEDDING_DIM)[:, None] < widths
        )
        self.embedding = rng.normal(0, 0.5, (256, _EMBEDDING_DIM)).astype(np.float32)
        self.filters = (rng.normal(0, 0.2, self._mask.shape) * self._mask).astype(
            np.float32
        )
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = rng.normal(0, 0.1, (len(widths), num_classes)).astype(np.float32)
        self.output_bias = np.zeros(num_classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as `gradients`."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def quantise(self) -> None:
        """Round weights to 7 fractional bits. Sums are then exact, so scores do not depend on batching."""
        for param in self.parameters:
            param[:] = np.rint(param * 128) / 128

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict each window's class probabilities, in batches small enough to fit in the CPU cache."""
        pooled = np.empty((len(windows), len(self.filter_bias)))
        for start in range(0, len(windows), _BATCH_SIZE):
            pooled[start : start + _BATCH_SIZE] = self._convolve(
                windows[start : start + _BATCH_SIZE]
            )[1].max(axis=0)
        return softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy loss. They flow only through each filter's argmax position."""
        patches, activations = self._convolve(windows)
        row_indices = np.arange(len(windows))
        max_patches = patches[activations.argmax(axis=0), row_indices[:, None]]
        hidden = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        grad_logits = softmax(hidden @ self.output + self.output_bias)
        grad_logits[row_indices, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)
        embedded = self.embedding.take(max_patches, axis=0).reshape(
            *grad_pooled.shape, -1
        )
        grad_filters = np.einsum("wfi,wf->if", embedded, grad_pooled) * self._mask
        grad_bytes = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        grad_embedding = np.column_stack(
            [np.bincount(max_patches.ravel(), column, 256) for column in grad_bytes.T]
        )
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input byte patches and the filter activations, both indexed by position and then by window."""
        patches = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        embedded = self.embedding.take(patches, axis=0).reshape(
            -1, _MAX_FILTER_WIDTH * _EMBEDDING_DIM
        )
        return patches, (embedded @ self.filters).reshape(
            _WINDOW_STRIDE, len(windows), -1
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted network and its language labels. Only kilobytes in size, so it is serialised with each task."""

    languages: list[str]
    network: ByteCNN

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` for each text in a batch."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            windows, window_counts = extract_windows(texts)
            letter_counts = (
                ((windows >= ord("a")) & (windows <= ord("z"))) | (windows > 0x7F)
            ).sum(axis=1)
            has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            class_scores = row_sums(
                self.network.probabilities(windows) * letter_counts[:, None],
                window_counts,
            )[has_letters]
            predictions[has_letters] = np.array(self.languages, object)[
                class_scores.argmax(axis=1)
            ]
            scores[has_letters] = class_scores.max(axis=1) / class_scores.sum(axis=1)
        return to_struct_array(lang_pred=predictions, score=scores)

    def column(self, text_col: str) -> Column:
        """Return the predictions for ``text_col`` as a struct column."""
        return apply_text_udf(
            self.predict, text_col, "struct<lang_pred: string, score: double>"
        )


def fit_language_model(
    documents_df: DataFrame,
    sample_size: int = 12_000,
    windows_per_text: int = 4,
    steps: int = 1200,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier to predict ``lang`` from ``text``, ignoring rows where ``lang`` is null.

    Training uses at most ``sample_size`` documents, sampled evenly across languages by a hash of ``doc_id``, and
    ``windows_per_text`` windows at random offsets in each. The language distribution of the full table is the prior.
    Without training data, the model has no languages and predicts `UNDETERMINED` for every text.
    """
    num_positions = F.greatest(F.char_length("text") - _WINDOW_STRIDE, F.lit(0)) + 1
    starts = [
        (lottery("doc_id", F.lit(i)) * num_positions).cast("int") + 1
        for i in range(windows_per_text)
    ]
    excerpts_col = F.array(
        *(F.substring("text", start, _WINDOW_STRIDE) for start in starts)
    ).alias("stretches")
    candidates_df = documents_df.select(
        "doc_id", excerpts_col, F.col("lang").cast("string").alias("label")
    )
    sample_df, language_counts = balanced_sample(
        candidates_df, sample_size, lottery("doc_id")
    )
    excerpts = sample_df.select("label", F.explode("stretches").alias("text")).toArrow()
    excerpts = excerpts.filter(
        pc.match_substring_regex(excerpts["text"], _LETTER_PATTERN)
    )
    excerpts = excerpts.group_by(["label", "text"]).aggregate([])
    excerpts = excerpts.sort_by([("label", "ascending"), ("text", "ascending")])
    languages, labels = np.unique(excerpts["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteCNN(len(languages), rng)
    if len(languages) > 1:
        windows, window_counts = extract_windows(
            to_large_string_array(excerpts["text"])
        )
        _train(
            network,
            windows[np.cumsum(window_counts) - window_counts],
            labels,
            steps,
            rng,
        )
        network.output_bias += np.log(
            [language_counts[language] for language in languages] / np.bincount(labels)
        )
        network.quantise()
    return LanguageModel(list(languages), network)


def identify_languages(
    documents_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` (0 to 1) columns, without a shuffle.

    Predictions depend only on the text. Null texts and texts without letters get `UNDETERMINED` with score 0, and
    ties go to the language that sorts first. All rows are preserved, including duplicates.
    """
    prediction = model.column(text_col)
    return documents_df.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    documents_df: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows predicted as one of ``languages`` (default: any known) with a score of at least ``min_score``."""
    prediction = model.column("text")
    allowed_languages = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    return documents_df.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def extract_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case the texts and pad both ends with spaces, then return all windows and the window count per text."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    window_counts = -(-np.diff(offsets) // _WINDOW_STRIDE)
    text_indices = get_row_indices(window_counts)
    window_starts = concat_ranges(0, window_counts) * _WINDOW_STRIDE
    padded = np.pad(data, (1, WINDOW_SIZE), constant_values=_SPACE_BYTE)
    windows = sliding_window_view(np.maximum(padded, _SPACE_BYTE), WINDOW_SIZE)[
        offsets[text_indices] + window_starts
    ]
    windows[window_starts == 0, 0] = _SPACE_BYTE
    windows[
        np.arange(WINDOW_SIZE)
        > (np.diff(offsets)[text_indices] - window_starts)[:, None]
    ] = _SPACE_BYTE
    return windows, window_counts


def _train(
    network: ByteCNN,
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
):
    """Run minibatch gradient descent, truncating 25% of the windows to simulate short texts and final windows."""
    optimiser = Adam(network.parameters, rate=0.01, steps=steps)
    for _ in range(steps):
        batch_indices = rng.integers(len(windows), size=_BATCH_SIZE)
        lengths = np.where(
            rng.random(_BATCH_SIZE) < 0.25,
            rng.integers(_MAX_FILTER_WIDTH, WINDOW_SIZE, _BATCH_SIZE),
            WINDOW_SIZE,
        )
        batch = np.where(
            np.arange(WINDOW_SIZE) < lengths[:, None],
            windows[batch_indices],
            _SPACE_BYTE,
        )
        optimiser.update(network.gradients(batch, labels[batch_indices]))
