"""Finite-difference checks of the hand-written CNN and LSTM gradients."""

import numpy as np
import pytest

from coachline.llm.language import WINDOW_SIZE, ByteCNN
from coachline.llm.lstm import SequenceLabeller


def cast_to_float64(network):
    for name, values in vars(network).items():
        if values.dtype == np.float32:
            setattr(network, name, values.astype(float))
    return network


def assert_gradients(parameters, gradients, loss_fn):
    rng = np.random.default_rng(0)
    for parameter, gradient in zip(parameters, gradients, strict=True):
        step = 1e-7 * rng.normal(size=parameter.shape) * (gradient != 0)
        baseline_loss = loss_fn()
        parameter += step
        assert step.any() and loss_fn() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        parameter -= step


def test_cnn_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = cast_to_float64(ByteCNN(3, rng))
    windows = rng.integers(256, size=(6, WINDOW_SIZE))
    labels = np.arange(6) % 3
    assert_gradients(
        network.parameters,
        network.gradients(windows, labels),
        lambda: -np.log(network.probabilities(windows)[range(6), labels]).mean(),
    )


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = cast_to_float64(SequenceLabeller(5, rng))
    lengths = np.array([3, 0, 6, 1])
    features = rng.normal(size=(10, 5))
    labels = np.arange(10) % 2
    assert_gradients(
        network.parameters,
        network.gradients(features, lengths, labels),
        lambda: -np.log(
            np.abs(1 - labels - network.probabilities(features, lengths))
        ).mean(),
    )


def test_lstm_is_bidirectional_and_does_not_leak_across_sequences():
    rng = np.random.default_rng(0)
    network = cast_to_float64(SequenceLabeller(5, rng))
    lengths = np.array([2, 5, 3])
    features = rng.normal(size=(10, 5))
    baseline = network.probabilities(features, lengths)
    features[4] += 1
    changed = np.abs(network.probabilities(features, lengths) - baseline) > 1e-12
    assert changed.tolist() == [False] * 2 + [True] * 5 + [False] * 3
