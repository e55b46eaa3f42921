"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from quotelake.llm.training import log_loss, prior_logit, sigmoid, smooth_labels

_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 81)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (features - self.centre) / self.spread)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def train_network(
    features: np.ndarray, labels: np.ndarray, *, hidden_size: int = 32, seed: int = 0
) -> Network:
    """Fit the weights on a stratified 80% of the rows and calibrate the temperature on the held-out 20%.

    If fewer than two classes are present, the network predicts the positive-class prior for every input.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    params = [
        rng.normal(0, n_features**-0.5, (n_features, hidden_size)),
        np.zeros(hidden_size),
        np.zeros(hidden_size),
        np.array([prior_logit(labels)]),
    ]
    if len(set(labels)) < 2:
        return Network(np.zeros(n_features), np.ones(n_features), params)

    holdout = (
        np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
        % _CALIBRATION_STRIDE
        == 0
    )
    mean = features[~holdout].mean(axis=0)
    std = features[~holdout].std(axis=0) + 1e-3
    _optimise_with_adam(
        params, (features[~holdout] - mean) / std, labels[~holdout], rng
    )
    network = Network(mean, std, params)
    if not holdout.any():
        return network
    logits = network.logits(features[holdout])
    targets = smooth_labels(labels[holdout])
    return replace(
        network,
        temperature=min(_TEMPERATURES, key=lambda t: log_loss(logits / t, targets)),
    )


def _forward(
    params: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = params
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _compute_gradients(
    params: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    weight_decay: float,
) -> list[np.ndarray]:
    hidden_weights, _, output_weights, _ = params
    hidden, logits = _forward(params, inputs)
    grad_logits = (sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, output_weights) * (hidden > 0)
    return [
        inputs.T @ grad_hidden + weight_decay * hidden_weights,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits + weight_decay * output_weights,
        grad_logits.sum(keepdims=True),
    ]


def _optimise_with_adam(
    params: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
    steps: int = 1500,
    batch_size: int = 128,
    learning_rate: float = 0.01,
    weight_decay: float = 0.002,
) -> None:
    """Minimise the log loss with Adam, updating ``params`` in place. The learning rate decays linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=batch_size)
        step_size = (
            learning_rate
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = _compute_gradients(
            params, inputs[batch], labels[batch], weight_decay
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
