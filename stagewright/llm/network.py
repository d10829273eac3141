"""A two-layer MLP classifier calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 1500
_BATCH_SIZE = 256
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.002
_CALIBRATION_FRACTION = 0.2


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class for each row."""
        return _forward(self.weights, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> MLPClassifier:
    """Train on 80% of the rows and fit the temperature on the held-out 20%.

    Unless both classes are present, the model always predicts the Laplace-smoothed positive rate.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    weights = [
        rng.normal(0, n_features**-0.5, (n_features, hidden_units)),
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)]),
    ]
    if len(np.unique(labels)) < 2:
        return MLPClassifier(np.zeros(n_features), np.ones(n_features), weights)

    features = features.astype(np.float64)
    shuffled_idx = rng.permutation(len(labels))
    calibration_idx, train_idx = np.split(
        shuffled_idx, [int(_CALIBRATION_FRACTION * len(shuffled_idx))]
    )
    centre = features[train_idx].mean(axis=0)
    scale = features[train_idx].std(axis=0) + 1e-3
    _train(weights, (features[train_idx] - centre) / scale, labels[train_idx], rng)
    model = MLPClassifier(centre, scale, weights)
    temperature = fit_temperature(
        model.logits(features[calibration_idx]), labels[calibration_idx]
    )
    return replace(model, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 for empty input.

    Uses Platt's label smoothing to avoid overconfidence on a small, perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.05, 20, 241), key=loss))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _compute_gradients(
    weights: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list:
    hidden_weights, _, output_weights, _ = weights
    hidden, logits = _forward(weights, inputs)
    grad_logits = (_sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, output_weights) * (hidden > 0)
    return [
        inputs.T @ grad_hidden + _WEIGHT_DECAY * hidden_weights,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits + _WEIGHT_DECAY * output_weights,
        grad_logits.sum(keepdims=True),
    ]


def _train(
    weights: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Update `weights` in place using mini-batch Adam with linear learning rate decay to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_SIZE)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = _compute_gradients(weights, inputs[batch_idx], labels[batch_idx])
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
