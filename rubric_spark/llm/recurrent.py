"""The toxicity model's network: a bidirectional GRU layer, attention pooling and a single output logit.

The GRU follows Cho et al. (2014) and the pooling follows Felbo et al. (2017). Inputs have shape (steps, windows, features).
Internally, windows are the last axis and both directions are stacked, so each step is a few large vectorized operations.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Randomly initialize both directions' update, reset and candidate gates, and the attention and output layers."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def compute_logits(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Run the forward pass and return one logit per window."""
    _, pooled = _attention_pool(weights, _compute_hidden_states(weights, inputs))
    return weights["output"] @ pooled + weights["output_bias"]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean cross-entropy loss with respect to the weights and the inputs."""
    cache = []
    states = _compute_hidden_states(weights, inputs, cache)
    attention, pooled = _attention_pool(weights, states)
    d_logits = (
        sigmoid(weights["output"] @ pooled + weights["output_bias"]) - labels
    ) / len(labels)
    d_pooled = np.outer(weights["output"], d_logits)
    d_scores = attention * np.einsum("thw,hw->tw", states - pooled, d_pooled)
    d_states = (
        attention[:, None] * d_pooled
        + d_scores[:, None] * weights["attention"][:, None]
    )
    gradients = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    }
    gradients["attention"] = np.einsum("thw,tw->h", states, d_scores)
    gradients["output"] = pooled @ d_logits
    gradients["output_bias"] = d_logits.sum(keepdims=True)

    hidden_size = weights["recurrent"].shape[-1]
    d_inputs = np.zeros_like(inputs)
    d_state = 0
    for step in reversed(range(len(inputs))):
        step_inputs, prev_state, update, reset, candidate_proj, candidate = cache[step]
        d_state = d_state + np.stack(
            [d_states[step, :hidden_size], d_states[-1 - step, hidden_size:]]
        )
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        gradients["input"] += d_input_proj @ step_inputs
        gradients["recurrent"] += d_hidden_proj @ prev_state.mT
        gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_forward, d_backward = d_input_proj.mT @ weights["input"]
        d_inputs[step] += d_forward
        d_inputs[-1 - step] += d_backward
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
    return gradients, d_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with the paper's decay rates. Updates the weights in place.

    ``lr_multipliers`` holds learning rate multipliers for a subset of the weights.
    """

    def __init__(
        self, weights: Weights, learning_rate: float, lr_multipliers: Weights
    ) -> None:
        self.paces = lr_multipliers
        self.weights = weights
        self.learning_rate = learning_rate
        self.moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }
        self.steps = 0

    def step(self, gradients: Weights) -> None:
        self.steps += 1
        step_size = (
            self.learning_rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self.weights[name] -= (
                step_size
                * self.paces.get(name, 1)
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return both directions' hidden states at each step. ``cache`` collects the activations for backpropagation."""
    n_steps, n_windows, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    states = np.empty((n_steps, 2 * hidden_size, n_windows), inputs.dtype)
    state = np.zeros((2, hidden_size, n_windows), inputs.dtype)
    for step in range(n_steps):
        step_inputs = inputs[[step, -1 - step]]
        input_proj = weights["input"] @ step_inputs.mT
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate_proj = hidden_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * candidate_proj)
        if cache is not None:
            cache.append((step_inputs, state, update, reset, candidate_proj, candidate))
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state
    return states


def _attention_pool(
    weights: Weights, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    scores = weights["attention"] @ states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return attention, np.einsum("thw,tw->hw", states, attention)
