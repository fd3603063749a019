"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from linkcorpus.llm.fitting import Adam, sigmoid

_BATCH_ROWS = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.002
_MAX_Z_SCORE = 6.0
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True, eq=False)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and ``temperature``-scaled logits."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, inputs: np.ndarray, labels: np.ndarray, width: int, steps: int
    ) -> "Network":
        """Minimise cross-entropy over ``steps`` mini-batches. Training is deterministic.

        Unless both classes are present, the network always predicts the smoothed positive rate.
        """
        rng = np.random.default_rng(0)
        n_features = inputs.shape[1]
        has_both_classes = 0 < labels.sum() < len(labels)
        network = cls(
            centre=(
                inputs.mean(axis=0, dtype=float)
                if has_both_classes
                else np.zeros(n_features)
            ),
            spread=(
                inputs.std(axis=0, dtype=float) + 1e-4
                if has_both_classes
                else np.ones(n_features)
            ),
            hidden_weights=rng.normal(0, n_features**-0.5, (n_features, width)),
            hidden_bias=np.zeros(width),
            output_weights=np.zeros(width),
            output_bias=np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
        )
        optimiser = Adam(network.parameters)
        for step in range(steps if has_both_classes else 0):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            gradients = network.gradients(inputs[batch_indices], labels[batch_indices])
            optimiser.step(gradients, _LEARNING_RATE * (1 - step / steps))
        return network

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        z_scores = np.clip(
            (inputs - self.centre) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        hidden = np.maximum(z_scores @ self.hidden_weights + self.hidden_bias, 0)
        return z_scores, hidden, hidden @ self.output_weights + self.output_bias

    def gradients(
        self, inputs: np.ndarray, labels: np.ndarray, decay: float = _WEIGHT_DECAY
    ) -> list[np.ndarray]:
        """Return the mean cross-entropy gradients for all :attr:`parameters`, with weight decay."""
        z_scores, hidden, logits = self._layers(inputs)
        logit_grads = (sigmoid(logits) - labels) / len(labels)
        hidden_grads = np.outer(logit_grads, self.output_weights) * (hidden > 0)
        return [
            z_scores.T @ hidden_grads + decay * self.hidden_weights,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads + decay * self.output_weights,
            logit_grads.sum(keepdims=True),
        ]

    def calibrated(self, inputs: np.ndarray, labels: np.ndarray) -> "Network":
        """Return a copy whose temperature minimises log loss on held-out rows (Guo et al., 2017).

        A log-normal prior keeps the temperature near 1 when there are few held-out rows.
        """
        margins = self._layers(inputs)[2] * (2 * labels - 1)
        losses = [
            np.logaddexp(0, -margins / t).sum() + 2 * np.log(t) ** 2
            for t in _TEMPERATURES
        ]
        return replace(self, temperature=float(_TEMPERATURES[np.argmin(losses)]))

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self._layers(inputs)[2] / self.temperature)
