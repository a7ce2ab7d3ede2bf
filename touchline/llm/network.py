"""A two-layer neural network for binary classification, with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32

# Every nth row of each class is held out from training to calibrate the temperature.
CALIBRATION_STRIDE = 5

_TRAINING_STEPS = 1200
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 2e-3
_TEMPERATURE_GRID = np.geomspace(0.1, 20, 200)


@dataclass(frozen=True)
class Network:
    """A classifier with standardised inputs, one ReLU layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        return _forward(self.weights, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train and calibrate a network deterministically. With no rows, it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    first_layer = rng.normal(0, np.sqrt(1 / num_features), (num_features, HIDDEN_UNITS))
    weights = [first_layer, np.zeros(HIDDEN_UNITS), np.zeros(HIDDEN_UNITS), np.zeros(1)]
    if not len(labels):
        return Network(np.zeros(num_features), np.ones(num_features), weights)
    held_out = np.zeros(len(labels), bool)
    for label in (0, 1):
        held_out[
            np.flatnonzero(labels == label)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True
    network = Network(features.mean(axis=0), features.std(axis=0) + 0.02, weights)
    _train_with_adam(
        weights,
        (features[~held_out] - network.centre) / network.scale,
        labels[~held_out],
        rng,
    )
    temperature = fit_temperature(network.logits(features[held_out]), labels[held_out])
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss, or return 1 for empty input.

    Uses Platt's label smoothing so that a small, perfectly classified sample does not make the
    network overconfident.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    scaled = logits / _TEMPERATURE_GRID[:, None]
    return float(
        _TEMPERATURE_GRID[
            (np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()
        ]
    )


def _train_with_adam(
    weights: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimise log loss with Adam and linear learning rate decay, updating ``weights`` in place."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden, logits = _forward(weights, inputs[batch_indices])
        grad_logits = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
        grad_hidden = np.outer(grad_logits, weights[2]) * (hidden > 0)
        gradients = [
            inputs[batch_indices].T @ grad_hidden + _WEIGHT_DECAY * weights[0],
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits + _WEIGHT_DECAY * weights[2],
            grad_logits.sum(keepdims=True),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights[0] + weights[1], 0)
    return hidden, hidden @ weights[2] + weights[3]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
