"""Forward and backward passes for a bidirectional GRU layer with attention pooling.

Inputs have shape ``(step, window, feature)``. Internally, the window (batch) axis comes last and
both directions are stacked, so each time step takes only a few large vectorized operations.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def init_gru_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Each direction's gates are stacked as update, reset, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "state": sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


@dataclass(frozen=True)
class Pass:
    """The result of a forward pass: per-window ``logits`` and activations for backpropagation."""

    weights: Weights
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    logits: np.ndarray

    @classmethod
    def run(
        cls, weights: Weights, inputs: np.ndarray, mask: np.ndarray, learn: bool = False
    ) -> "Pass":
        """Run the bidirectional forward pass. ``mask`` is false at padded positions."""
        (seq_len, batch_size, _), hidden_size = inputs.shape, weights["state"].shape[-1]
        inputs = np.stack([inputs, inputs[::-1]], axis=1).swapaxes(2, 3)
        update_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(
            inputs.dtype
        )
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        steps = []
        states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
        for step in range(seq_len):
            input_proj = weights["input"] @ inputs[step]
            input_proj += weights["gate_bias"]
            state_proj = weights["state"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            update = gates[:, :hidden_size] * update_mask[step]
            reset = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :]
                + reset * state_proj[:, 2 * hidden_size :]
            )
            if learn:
                steps.append(
                    (state, update, reset, candidate, state_proj[:, 2 * hidden_size :])
                )
            state = state + update * (candidate - state)
            states[step, :hidden_size], states[-1 - step, hidden_size:] = state

        attn_scores = np.where(mask, weights["attention"] @ states, -np.inf)
        attention = np.exp(attn_scores - attn_scores.max(axis=0))
        attention /= attention.sum(axis=0)
        logits = (attention * (weights["output"] @ states)).sum(axis=0) + weights[
            "output_bias"
        ]
        return cls(weights, inputs, steps, states, attention, logits)

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients for the weights and inputs."""
        weights = self.weights
        hidden_size = self.weights["state"].shape[-1]
        grad_step_logits = self.attention * grad_logits
        step_logits = weights["output"] @ self.states
        grad_attn_scores = grad_step_logits * (
            step_logits - (self.logits - weights["output_bias"])
        )
        grad_states = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["attention"][:, None] * grad_attn_scores[:, None]
        )
        grad_states = np.stack(
            [grad_states[:, :hidden_size], grad_states[::-1, hidden_size:]], axis=1
        )

        grad_input_proj = np.empty(
            (len(self.steps), 2, 3 * hidden_size, len(grad_logits)), self.states.dtype
        )
        grad_state = 0.0
        grad_state_weights = np.zeros_like(weights["state"])
        for step in reversed(range(len(self.steps))):
            state, update, reset, candidate, candidate_state_proj = self.steps[step]
            grad_state = grad_state + grad_states[step]
            grad_update = grad_state * (candidate - state) * update * (1 - update)
            grad_candidate = grad_state * update * (1 - candidate * candidate)
            grad_reset = grad_candidate * candidate_state_proj * reset * (1 - reset)
            grad_input_proj[step] = np.concatenate(
                [grad_update, grad_reset, grad_candidate], axis=1
            )
            grad_state_proj = np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset], axis=1
            )
            grad_state_weights += grad_state_proj @ state.swapaxes(1, 2)
            grad_state = (
                grad_state * (1 - update)
                + weights["state"].swapaxes(1, 2) @ grad_state_proj
            )

        grad_inputs = grad_input_proj.swapaxes(2, 3) @ weights["input"]
        grad_weights = {
            "input": (grad_input_proj @ self.inputs.swapaxes(2, 3)).sum(axis=0),
            "state": grad_state_weights,
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[:, :, None],
            "attention": np.einsum("shw,sw->h", self.states, grad_attn_scores),
            "output": np.einsum("shw,sw->h", self.states, grad_step_logits),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]
