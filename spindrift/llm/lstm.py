"""A bidirectional LSTM in NumPy that gives every item of a sequence a probability.

Sequences lie end to end in one matrix. They advance together, longest first, and each drops out
when it ends, so nothing is padded or cut. Both directions run in the same array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from spindrift.llm.arrays import offsets, owners
from spindrift.llm.logistic import sigmoid

Weights = dict[str, np.ndarray]
# A sequence's features, one row per item, and its labels.
Example = tuple[np.ndarray, np.ndarray]


def initial_weights(features: int, hidden: int, random: np.random.Generator) -> Weights:
    """Small random weights. The gates are input, forget, output and candidate, in that order."""

    def normal(scale: float, *shape: int) -> np.ndarray:
        return (scale * random.standard_normal(shape)).astype(np.float32)

    gate_bias = np.zeros((2, 1, 4 * hidden), np.float32)
    gate_bias[..., hidden : 2 * hidden] = 1
    return {
        "embed": normal(0.1, features, hidden),
        "from_item": normal(hidden**-0.5, 2, hidden, 4 * hidden),
        "from_state": normal(0.5 * hidden**-0.5, 2, hidden, 4 * hidden),
        "gate_bias": gate_bias,
        "read_out": normal(hidden**-0.5, 2, hidden, 1),
        "bias": np.zeros(1, np.float32),
    }


def run(
    weights: Weights, features: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """Each item's log-odds, and a function from a loss's slope by them to that by the weights."""
    order, steps = _schedule(lengths)
    items = np.tanh(features @ weights["embed"])
    gates = items[order] @ weights["from_item"] + weights["gate_bias"]
    hidden = items.shape[1]
    admit, forget, emit, candidate = np.split(gates, 4, axis=2)
    cells, states, cells_before, states_before = np.zeros(
        (4, *admit.shape), items.dtype
    )
    for now, before in steps:
        if before:
            cells_before[:, now], states_before[:, now] = (
                cells[:, before],
                states[:, before],
            )
            gates[:, now] += states_before[:, now] @ weights["from_state"]
        gates[:, now, :-hidden] = sigmoid(gates[:, now, :-hidden])
        candidate[:, now] = np.tanh(candidate[:, now])
        cells[:, now] = (
            forget[:, now] * cells_before[:, now] + admit[:, now] * candidate[:, now]
        )
        states[:, now] = emit[:, now] * np.tanh(cells[:, now])

    def by_item(scheduled: np.ndarray) -> np.ndarray:
        return sum(
            values[np.argsort(places)] for values, places in zip(scheduled, order)
        )

    def backward(by_log_odds: np.ndarray) -> Weights:
        by_output = by_log_odds[order][..., None]
        by_state = by_output * weights["read_out"].mT
        by_cell = np.zeros_like(cells)
        squashed = np.tanh(cells)
        through_state = emit * (1 - squashed**2)
        by_gates = np.concatenate([candidate, cells_before, squashed, admit], axis=2)
        by_gates[..., :-hidden] *= gates[..., :-hidden] * (1 - gates[..., :-hidden])
        by_gates[..., -hidden:] *= 1 - candidate**2
        for now, before in reversed(steps):
            cell = by_cell[:, now] + by_state[:, now] * through_state[:, now]
            by_gates[:, now] *= np.concatenate(
                [cell, cell, by_state[:, now], cell], axis=2
            )
            if before:
                by_cell[:, before] = cell * forget[:, now]
                by_state[:, before] += by_gates[:, now] @ weights["from_state"].mT
        return {
            "embed": features.T
            @ (by_item(by_gates @ weights["from_item"].mT) * (1 - items**2)),
            "from_item": items[order].mT @ by_gates,
            "from_state": states_before.mT @ by_gates,
            "gate_bias": by_gates.sum(axis=1, keepdims=True),
            "read_out": states.mT @ by_output,
            "bias": by_log_odds.sum(keepdims=True),
        }

    return by_item(states @ weights["read_out"])[:, 0] + weights["bias"], backward


def train(
    examples: Sequence[Example],
    hidden: int,
    epochs: int,
    seed: int,
    batch_size: int = 32,
    learning_rate: float = 0.01,
) -> Weights:
    """Minimise the log-loss with Adam, at a rate that falls to zero over the `epochs`."""
    random = np.random.default_rng(seed)
    weights = initial_weights(examples[0][0].shape[1], hidden, random)
    mean, square = (
        {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
    )
    lengths = np.array([len(labels) for _, labels in examples])
    batches = []
    for _ in range(epochs):
        # Sequences of similar length share a batch, since the longest sets its number of steps.
        ranked = np.argsort(lengths * random.uniform(0.5, 1.5, len(lengths)))
        parts = np.array_split(ranked, -(-len(ranked) // batch_size))
        batches += [parts[index] for index in random.permutation(len(parts))]

    for step, batch in enumerate(batches, start=1):
        chosen = zip(*(examples[index] for index in batch))
        features, labels = (
            np.concatenate(arrays, dtype=np.float32) for arrays in chosen
        )
        log_odds, backward = run(weights, features, lengths[batch])
        rate = (
            learning_rate
            * (1 - step / len(batches))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, slope in backward((sigmoid(log_odds) - labels) / len(labels)).items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope**2 - square[name])
            weights[name] -= rate * mean[name] / (np.sqrt(square[name]) + 1e-7)
    return weights


def _schedule(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice | None]]]:
    """The items in the order in which each direction meets them, and the steps through that order.

    A step is the places of its items, and those of the items just before them in their sequences.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    widths = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    starts, step = offsets(widths), owners(widths)
    sequence = longest_first[np.arange(len(step)) - starts[step]]
    bounds = offsets(lengths)
    order = np.stack([bounds[sequence] + step, bounds[sequence + 1] - 1 - step])
    now = list(map(slice, starts[:-1], starts[1:]))
    before = [None, *map(slice, starts[:-2], starts[:-2] + widths[1:])]
    return order, list(zip(now, before))
