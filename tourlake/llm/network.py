"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 1_500
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_FOLDS = 4
_TEMPERATURES = np.geomspace(0.1, 20, 200)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum rounds each row identically regardless of the other rows in the batch.
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(
            np.einsum("ij,jk->ik", inputs, self.hidden_weights) + self.hidden_bias, 0
        )
        return (hidden * self.output_weights).sum(axis=1) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def _fit(
    features: np.ndarray,
    labels: np.ndarray,
    feature_weights: np.ndarray | float,
    seed: int,
) -> Network:
    """Minimise cross-entropy with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    mean = features.mean(axis=0)
    scale = (features.std(axis=0) + 1e-3) / feature_weights
    inputs = (features - mean) / scale
    weights = [
        rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS),
        np.zeros(1),
    ]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(inputs), size=_BATCH_ROWS)
        hidden = np.maximum(inputs[batch_indices] @ weights[0] + weights[1], 0)
        output_errors = (
            sigmoid(hidden @ weights[2] + weights[3]) - labels[batch_indices]
        ) / _BATCH_ROWS
        hidden_errors = np.outer(output_errors, weights[2]) * (hidden > 0)
        gradients = [
            inputs[batch_indices].T @ hidden_errors + _WEIGHT_DECAY * weights[0],
            hidden_errors.sum(axis=0),
            hidden.T @ output_errors + _WEIGHT_DECAY * weights[2],
            output_errors.sum(keepdims=True),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(mean, scale, *weights)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximises the likelihood of the labels.

    Labels are Laplace-smoothed to avoid overconfidence on small samples with no misclassifications.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    return min(
        _TEMPERATURES,
        key=lambda t: np.sum(np.logaddexp(0, logits / t) - targets * logits / t),
    ).item()


def train_network(
    features: np.ndarray,
    labels: np.ndarray,
    feature_weights: np.ndarray | float = 1.0,
    seed: int = 0,
) -> Network:
    """Train on all rows, scaling each feature to the standard deviation given by ``feature_weights``.

    The temperature is fitted on out-of-fold logits from cross-validation.
    """
    network = _fit(features, labels, feature_weights, seed)
    if len(labels) < _FOLDS:
        return network
    fold_ids = np.arange(len(labels)) % _FOLDS
    logits = np.zeros(len(labels))
    for fold in range(_FOLDS):
        holdout_mask = fold_ids == fold
        fold_network = _fit(
            features[~holdout_mask], labels[~holdout_mask], feature_weights, seed
        )
        logits[holdout_mask] = fold_network.logits(features[holdout_mask])
    return replace(network, temperature=fit_temperature(logits, labels))
