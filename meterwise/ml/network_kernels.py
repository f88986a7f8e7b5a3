"""What one task of the neural regressor does with its rows. All weights travel as one flat vector."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterwise.runtime import ship_with_tasks

ship_with_tasks(__name__)

# Longer gradients are cut to this length, so that one wild trip cannot throw the weights off.
_LONGEST_GRADIENT = 1.0

# Decay of Adam's two running means, and its guard against division by zero (Kingma and Ba 2015).
_ADAM_DECAY = (0.9, 0.999)
_ADAM_EPSILON = 1e-8


def as_matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def layers(
    weights: np.ndarray, widths: Sequence[int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of the flat vector as one matrix and one bias for each layer."""
    views, start = [], 0
    for inputs, outputs in pairwise(widths):
        block = weights[start : start + (inputs + 1) * outputs].reshape(
            inputs + 1, outputs
        )
        views.append((block[:-1], block[-1]))
        start += block.size
    return views


def initial_weights(widths: Sequence[int], seed: int) -> np.ndarray:
    """Random matrices that keep the signal's scale, and small positive biases so that no unit starts dead."""
    random = np.random.default_rng(seed)
    weights = np.full(
        sum((inputs + 1) * outputs for inputs, outputs in pairwise(widths)), 0.1
    )
    for matrix, _ in layers(weights, widths):
        matrix[:] = random.normal(0, np.sqrt(2 / sum(matrix.shape)), matrix.shape)
    return weights


def activations(
    network: Sequence[tuple[np.ndarray, np.ndarray]], inputs: np.ndarray
) -> list[np.ndarray]:
    """The inputs and each layer's outputs. Hidden layers are rectified and the last is linear."""
    outputs = [inputs]
    for depth, (matrix, bias) in enumerate(network, start=1):
        summed = outputs[-1] @ matrix + bias
        outputs.append(summed if depth == len(network) else np.maximum(summed, 0))
    return outputs


def loss_and_gradient(
    network, inputs: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """The mean squared error of a batch, and its gradient as a flat vector."""
    *seen, predicted = activations(network, inputs)
    errors = predicted - labels[:, None]
    blame, pieces = errors * (2 / len(labels)), []
    for (matrix, _), layer_inputs in zip(
        reversed(network), reversed(seen), strict=True
    ):
        pieces += [blame.sum(axis=0), (layer_inputs.T @ blame).ravel()]
        blame = (blame @ matrix.T) * (layer_inputs > 0)
    return float(np.vdot(errors, errors)) / len(labels), np.concatenate(pieces[::-1])


class DescentState(NamedTuple):
    """The weights, Adam's uncorrected running means of their gradients and squared gradients, and its step count."""

    weights: np.ndarray
    first_moment: np.ndarray
    second_moment: np.ndarray
    updates: int

    @classmethod
    def initial(cls, widths: Sequence[int], seed: int) -> DescentState:
        weights = initial_weights(widths, seed)
        return cls(weights, np.zeros_like(weights), np.zeros_like(weights), 0)


class Descent:
    """Mini-batch descent that goes on from a given state, by plain gradient steps ('sgd') or by 'adam'."""

    def __init__(
        self, state: DescentState, widths: Sequence[int], solver: str, rate: float
    ):
        self.vectors = np.array(state[:-1])
        self.updates = state.updates
        self.network = layers(self.vectors[0], widths)
        self.solver, self.rate = solver, rate

    def step(self, inputs: np.ndarray, labels: np.ndarray) -> float:
        """Learn from one batch and return its summed squared error before the step."""
        loss, direction = loss_and_gradient(self.network, inputs, labels)
        direction /= max(np.sqrt(direction @ direction) / _LONGEST_GRADIENT, 1)
        weights, first_moment, second_moment = self.vectors
        self.updates += 1
        if self.solver == "adam":
            fast, slow = _ADAM_DECAY
            first_moment[:] = fast * first_moment + (1 - fast) * direction
            second_moment[:] = slow * second_moment + (1 - slow) * direction**2
            scale = np.sqrt(second_moment / (1 - slow**self.updates)) + _ADAM_EPSILON
            direction = first_moment / (1 - fast**self.updates) / scale
        weights -= self.rate * direction
        return loss * len(labels)


def share(part: int, values: np.ndarray, updates: int) -> pa.Table:
    """What a partition, or a group of them, contributes to an epoch's averages."""
    return pa.table({"part": [part], "values": [values], "updates": [updates]})


def add_shares(shares: pa.Table) -> pa.Table:
    """One share for several, with the most updates that any made.

    They are added in the order of their parts, not of their arrival, as descent would magnify any difference.
    """
    shares = shares.sort_by("part")
    total = as_matrix(shares["values"].combine_chunks()).sum(axis=0)
    return share(shares["part"][0].as_py(), total, max(shares["updates"].to_pylist()))


def shuffled_batches(
    rows: np.ndarray, batch_rows: int, random: np.random.Generator
) -> Iterator[tuple]:
    """Inputs and labels in random batches. The label is the last column."""
    rows = random.permutation(rows)
    for start in range(0, len(rows), batch_rows):
        batch = rows[start : start + batch_rows]
        yield batch[:, :-1], batch[:, -1]
