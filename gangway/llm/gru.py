"""Forward and backward passes of a bidirectional GRU with attention pooling, in NumPy.

Array axes are ordered as time, direction (where present), feature, window. With the window (batch)
axis last, each time step takes only a few large vectorized operations.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]

# Added to the attention scores of padding positions, so they get zero weight in any window that has a word.
_MASKED_LOGIT = np.float32(-1e4)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initialize_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Return small random weights. Each direction's matrix rows are ordered as reset gate, update gate, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "bias": (2, 3 * hidden_size, 1),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
        "offset": (1,),
    }
    return {
        name: rng.normal(0, 0.1, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Stack two sequences given in text order, reversing `backward` to match its processing order."""
    return np.stack([forward, backward[::-1]], axis=1)


@dataclass(frozen=True)
class Reading:
    """The result of a forward pass over a batch of windows: `logits` and the activations cached for backpropagation."""

    weights: Weights
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray

    @classmethod
    def of(
        cls,
        weights: Weights,
        inputs: np.ndarray,
        is_padding: np.ndarray,
        *,
        training: bool = False
    ) -> "Reading":
        """Run the GRU over `inputs` in both directions, apply attention pooling, and score each window."""
        hidden_size = weights["recurrent"].shape[2]
        states = np.empty((len(inputs), 2 * hidden_size, inputs.shape[2]), inputs.dtype)
        state = np.zeros((2, hidden_size, inputs.shape[2]), inputs.dtype)
        steps = []
        for t in range(len(inputs)):
            step_input = inputs[[t, -1 - t]]
            input_proj = weights["input"] @ step_input + weights["bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            candidate_proj = hidden_proj[:, 2 * hidden_size :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :] + reset * candidate_proj
            )
            if training:
                steps.append(
                    (step_input, state, reset, update, candidate_proj, candidate)
                )
            state = state + update * (candidate - state)
            states[t, :hidden_size], states[-1 - t, hidden_size:] = state

        scores = weights["attention"] @ states + _MASKED_LOGIT * is_padding
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,tfn->fn", attention, states)
        return cls(
            weights,
            steps,
            states,
            attention,
            pooled,
            weights["output"] @ pooled + weights["offset"],
        )

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate `d_logits` through time and return the gradients of the weights and of the inputs."""
        weights = self.weights
        hidden_size = self.weights["recurrent"].shape[2]
        d_pooled = np.outer(weights["output"], d_logits)
        d_scores = self.attention * ((self.states - self.pooled) * d_pooled).sum(axis=1)
        d_states = (
            self.attention[:, None] * d_pooled
            + weights["attention"][:, None] * d_scores[:, None]
        )
        gradients = {name: np.zeros_like(value) for name, value in weights.items()} | {
            "attention": np.einsum("tn,tfn->f", d_scores, self.states),
            "output": self.pooled @ d_logits,
            "offset": d_logits.sum(keepdims=True),
        }

        d_outputs = _stack_directions(
            d_states[:, :hidden_size], d_states[:, hidden_size:]
        )
        d_state = 0
        d_step_inputs = []
        for d_output, (
            step_input,
            state,
            reset,
            update,
            candidate_proj,
            candidate,
        ) in zip(d_outputs[::-1], self.steps[::-1]):
            d_state = d_state + d_output
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_update = d_state * (candidate - state) * update * (1 - update)
            d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            gradients["input"] += d_input_proj @ step_input.mT
            gradients["recurrent"] += d_hidden_proj @ state.mT
            gradients["bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_step_inputs.append(weights["input"].mT @ d_input_proj)
            d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
        d_inputs_reversed = np.array(d_step_inputs)
        return gradients, d_inputs_reversed[::-1, 0] + d_inputs_reversed[:, 1]
