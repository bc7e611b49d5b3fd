"""A bidirectional gated recurrent network with attention pooling, and its gradients, in NumPy.

Arrays are laid out as (step, direction, unit, sequence), so one call advances both directions of a whole batch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def initial_weights(n_inputs: int, n_units: int, rng: np.random.Generator) -> Weights:
    """Random weights. The rows of the gates are those of reset, update and proposal, in this order."""
    weights = {
        "from_input": rng.normal(0, n_inputs**-0.5, (2, 3 * n_units, n_inputs)),
        "from_state": rng.normal(0, 0.5 * n_units**-0.5, (2, 3 * n_units, n_units)),
        "gate_bias": np.zeros((2, 3 * n_units, 1)),
        "output": rng.normal(0, 1, 2 * n_units),
        "output_bias": np.zeros(1),
    }
    # Attention starts out on the steps that speak most for the label.
    return {
        name: values.astype(np.float32)
        for name, values in {**weights, "attention": weights["output"]}.items()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def run_network(
    weights: Weights, inputs: np.ndarray, present: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """The logit of each sequence of ``inputs`` (step, sequence, feature), over the steps that are ``present``.

    Also returns a function from the gradient at the logits to those of the weights and the inputs.
    """
    (n_steps, n_sequences), n_units = present.shape, weights["from_state"].shape[2]
    both_inputs = _both_ways(inputs)
    both_present = _both_ways(present)[:, :, None].astype(inputs.dtype)
    states = np.zeros((n_steps + 1, 2, n_units, n_sequences), inputs.dtype)
    steps = []
    for step in range(n_steps):
        driven = weights["from_input"] @ both_inputs[step].mT + weights["gate_bias"]
        recalled = weights["from_state"] @ states[step]
        gates = sigmoid(driven[:, :-n_units] + recalled[:, :-n_units])
        reset, update = gates[:, :n_units], gates[:, n_units:] * both_present[step]
        proposal = np.tanh(driven[:, -n_units:] + reset * recalled[:, -n_units:])
        states[step + 1] = states[step] + update * (proposal - states[step])
        steps.append((reset, update, proposal, recalled[:, -n_units:]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    interest = np.where(present, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(interest - interest.max(axis=0))
    attention /= attention.sum(axis=0)
    votes = weights["output"] @ outputs
    pooled = (attention * votes).sum(axis=0)

    def backward(at_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        at_votes = at_logits * attention
        at_interest = at_votes * (votes - pooled)
        at_outputs = weights["output"][:, None] * at_votes[:, None]
        at_outputs += weights["attention"][:, None] * at_interest[:, None]
        at_states = np.stack(
            [at_outputs[:, :n_units], at_outputs[::-1, n_units:]], axis=1
        )

        at_driven, at_recalled = np.empty(
            (2, n_steps, 2, 3 * n_units, n_sequences), inputs.dtype
        )
        at_state = np.zeros_like(states[0])
        for step in reversed(range(n_steps)):
            reset, update, proposal, recalled = steps[step]
            at_state = at_state + at_states[step]
            at_proposal = at_state * update * (1 - proposal**2)
            at_reset = at_proposal * recalled * reset * (1 - reset)
            at_update = at_state * (proposal - states[step]) * update * (1 - update)
            np.concatenate(
                [at_reset, at_update, at_proposal], axis=1, out=at_driven[step]
            )
            np.concatenate(
                [at_reset, at_update, at_proposal * reset],
                axis=1,
                out=at_recalled[step],
            )
            at_state = (
                at_state * (1 - update) + weights["from_state"].mT @ at_recalled[step]
            )

        gradients = {
            "from_input": (at_driven @ both_inputs).sum(axis=0),
            "from_state": (at_recalled @ states[:-1].mT).sum(axis=0),
            "gate_bias": at_driven.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tus,ts->u", outputs, at_interest),
            "output": np.einsum("tus,ts->u", outputs, at_votes),
            "output_bias": at_logits.sum(keepdims=True),
        }
        at_inputs = at_driven.mT @ weights["from_input"]
        return gradients, at_inputs[:, 0] + at_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


def _both_ways(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)
