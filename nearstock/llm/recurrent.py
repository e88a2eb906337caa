"""A bidirectional GRU with attention pooling, including backpropagation.

A batch of windows has shape (step, window, feature), with a (step, window) mask marking the non-padding steps.
Internally, arrays have shape (step, direction, feature, window), so one matrix product advances both directions.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values.clip(-60, 60)))


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights. Each direction's matrices stack the update gate, reset gate and candidate state."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "state": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3 * hidden_size, 1)), "offset": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


class ForwardPass:
    """A forward pass that computes ``logits``, one per window, and caches activations for backpropagation."""

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        self._weights = weights
        hidden_size = weights["state"].shape[2]
        self._inputs = _stack_bidirectional(inputs).swapaxes(2, 3)
        self._present = _stack_bidirectional(mask)[:, :, None].astype(inputs.dtype)
        self._states = np.zeros(
            (len(inputs) + 1, 2, hidden_size, inputs.shape[1]), inputs.dtype
        )
        self._steps = []
        for step, state in enumerate(self._states[:-1]):
            input_proj = weights["input"] @ self._inputs[step] + weights["bias"]
            state_proj = weights["state"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            recurrent = state_proj[:, 2 * hidden_size :]
            candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * recurrent)
            self._states[step + 1] = state + self._present[step] * update * (
                candidate - state
            )
            self._steps.append((update, reset, recurrent, candidate))

        self._read = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores = np.where(
            mask, weights["attention"] @ self._read, inputs.dtype.type(-1e4)
        )
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = np.einsum("tw,thw->hw", self._attention, self._read)
        self.logits = weights["output"] @ self._pooled + weights["offset"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients with respect to the weights and inputs."""
        weights = self._weights
        hidden_size = self._weights["state"].shape[2]
        grad_pooled = weights["output"][:, None] * grad_logits
        grad_attention = np.einsum("hw,thw->tw", grad_pooled, self._read)
        grad_scores = self._attention * (
            grad_attention - (self._attention * grad_attention).sum(axis=0)
        )
        grad_outputs = (
            self._attention[:, None] * grad_pooled
            + grad_scores[:, None] * weights["attention"][:, None]
        )
        grad_states = np.stack(
            [grad_outputs[:, :hidden_size], grad_outputs[::-1, hidden_size:]], axis=1
        )

        grad_input_proj = []
        grad_state_proj = []
        grad_carry = 0
        for step, (update, reset, recurrent, candidate) in reversed(
            list(enumerate(self._steps))
        ):
            grad_state = grad_states[step] + grad_carry
            grad_delta = grad_state * self._present[step] * update
            grad_candidate = grad_delta * (1 - candidate**2)
            grad_update = grad_delta * (candidate - self._states[step]) * (1 - update)
            grad_reset = grad_candidate * recurrent * reset * (1 - reset)
            grad_input_proj.append(
                np.concatenate([grad_update, grad_reset, grad_candidate], axis=1)
            )
            grad_state_proj.append(
                np.concatenate(
                    [grad_update, grad_reset, grad_candidate * reset], axis=1
                )
            )
            grad_carry = (
                grad_state
                - grad_delta
                + weights["state"].swapaxes(1, 2) @ grad_state_proj[-1]
            )

        grad_input_proj = np.stack(grad_input_proj[::-1])
        grad_state_proj = np.stack(grad_state_proj[::-1])
        grad_inputs = grad_input_proj.swapaxes(2, 3) @ weights["input"]
        gradients = {
            "input": (grad_input_proj @ self._inputs.swapaxes(2, 3)).sum(axis=0),
            "state": (grad_state_proj @ self._states[:-1].swapaxes(2, 3)).sum(axis=0),
            "bias": grad_input_proj.sum(axis=(0, 3))[:, :, None],
            "attention": np.einsum("tw,thw->h", grad_scores, self._read),
            "output": self._pooled @ grad_logits,
            "offset": grad_logits.sum(keepdims=True),
        }
        return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """Adam with decoupled weight decay (AdamW; Loshchilov and Hutter, 2019). Updates ``weights`` in place."""

    def __init__(
        self,
        weights: Weights,
        weight_decay: float,
        betas: tuple[float, float] = (0.9, 0.99),
    ):
        self._weights = weights
        self._weight_decay = weight_decay
        self._decays = betas
        self._steps = 0
        self._moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        beta1, beta2 = self._decays
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += (1 - beta1) * (gradients[name] - first_moment)
            second_moment += (1 - beta2) * (gradients[name] ** 2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - beta2**self._steps)) + 1e-6
            self._weights[name] *= 1 - learning_rate * self._weight_decay
            self._weights[name] -= (
                learning_rate * first_moment / (1 - beta1**self._steps) / denominator
            )
