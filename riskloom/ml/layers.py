"""Mini-batch forward and backward passes for a small MLP with ReLU hidden layers and one sigmoid output.

All weights and biases are stored in one flat vector, which is easy to send to tasks and to average.
"""

import sys
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Layers:
    """MLP architecture: layer ``sizes`` from input to output, and ``dropout`` rates for the first hidden layers."""

    sizes: tuple[int, ...]
    dropout: tuple[float, ...] = ()

    def initial_parameters(
        self, base_rate: float, rng: np.random.Generator
    ) -> np.ndarray:
        """Initialize small uniform weights and set the output bias to the log-odds of the positive class rate."""
        layer_params = [
            rng.uniform(-1, 1, (n_in + 1) * n_out) / np.sqrt(n_in)
            for n_in, n_out in pairwise(self.sizes)
        ]
        layer_params[-1][-1] = np.log(base_rate / (1 - base_rate))
        return np.concatenate(layer_params).astype(np.float32)

    def _weights(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return one matrix view of the parameters per layer, with the bias in the last row."""
        shapes = [(n_in + 1, n_out) for n_in, n_out in pairwise(self.sizes)]
        end_offsets = np.cumsum([n_rows * n_cols for n_rows, n_cols in shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(parameters, end_offsets[:-1]), shapes)
        ]

    def predict(self, parameters: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return positive class probabilities as a one-column matrix, with dropout disabled."""
        *hidden_weights, output_weights = self._weights(parameters)
        for weights in hidden_weights:
            inputs = np.maximum(inputs @ weights[:-1] + weights[-1], 0)
        return _sigmoid(inputs @ output_weights[:-1] + output_weights[-1])

    def loss_and_gradient(
        self,
        parameters: np.ndarray,
        inputs: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[float, np.ndarray]:
        """Compute a batch's mean cross-entropy with dropout, and its gradient in the same layout as ``parameters``."""
        weights = self._weights(parameters)
        activations, masks = [inputs], []
        for layer_index, layer in enumerate(weights[:-1]):
            pre_activations = activations[-1] @ layer[:-1] + layer[-1]
            mask = (pre_activations > 0).astype(pre_activations.dtype)
            if layer_index < len(self.dropout):
                mask *= (
                    rng.random(pre_activations.shape, dtype=np.float32)
                    >= self.dropout[layer_index]
                )
                mask /= 1 - self.dropout[layer_index]
            activations.append(pre_activations * mask)
            masks.append(mask)
        logits = (activations[-1] @ weights[-1][:-1] + weights[-1][-1]).ravel()
        loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))

        gradient = np.empty_like(parameters)
        deltas = ((_sigmoid(logits) - labels) / len(inputs))[:, None]
        for layer_index, layer_grad in reversed(
            list(enumerate(self._weights(gradient)))
        ):
            layer_grad[:-1], layer_grad[-1] = activations[
                layer_index
            ].T @ deltas, deltas.sum(axis=0)
            if layer_index:
                deltas = deltas @ weights[layer_index][:-1].T * masks[layer_index - 1]
        return loss, gradient


def adam_step(state: np.ndarray, gradient: np.ndarray, step: int, rate: float) -> None:
    """Apply one Adam update in place to ``state``: the parameters and both moment estimates (Kingma and Ba, 2015)."""
    parameters, first_moment, second_moment = state
    first_moment += (1 - 0.9) * (gradient - first_moment)
    second_moment += (1 - 0.999) * (gradient * gradient - second_moment)
    parameters -= (
        rate
        * (first_moment / (1 - 0.9**step))
        / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
    )
