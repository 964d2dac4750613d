"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over hashed features.

The input matrix has one column per item and one row per feature template. Its entries are hash slots below ``N_SLOTS``.
``offsets`` splits the items into chains. Computation is vectorised across chains, with one NumPy step per position.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwarden.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack,
    concat_ranges,
    unpack,
)
from cardwarden.llm.fitting import minimize

N_SLOTS = 1 << 18
PIECE_ITEMS = 256

# One row per labelled chain, with its items' feature slots and labels packed as binary.
EXAMPLE_SCHEMA = "slots binary, labels binary"


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: emission weights per feature slot, start scores and label transition scores."""

    weights: np.ndarray
    opening: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, n_labels: int, l2: float, max_steps: int = 80
    ) -> Self:
        """Fit by maximum likelihood on ``EXAMPLE_SCHEMA`` rows that fit on the driver. With no rows, the model predicts label 0."""
        table = examples.toArrow().sort_by(
            [("slots", "ascending"), ("labels", "ascending")]
        )
        weights = np.zeros((N_SLOTS, n_labels), np.float32)
        if not len(table):
            return cls(weights, np.zeros(n_labels), np.zeros((n_labels, n_labels)))
        labels, offsets = unpack(table["labels"], np.int8)
        used_slots, slots = np.unique(
            unpack(table["slots"], np.int32)[0], return_inverse=True
        )
        objective = NegativeLogLikelihood(
            slots.reshape(len(labels), -1).T, labels, offsets, n_labels, l2
        )
        parameters = minimize(
            objective,
            np.zeros((len(used_slots) + 1 + n_labels) * n_labels),
            max_steps,
            tolerance=1e-4,
        )
        weights[used_slots], start_scores, transitions = objective.split(parameters)
        return cls(weights, start_scores, transitions)

    def decode(
        self, slots: np.ndarray, offsets: np.ndarray, chunk_size: int = PIECE_ITEMS
    ) -> np.ndarray:
        """Return the most probable labels for each chain using the Viterbi algorithm. Ties go to the lower label."""
        scores = _emissions(self.weights, slots).astype(float)
        lattice = _Lattice(
            np.union1d(offsets, self._cut_long_chains(scores, offsets, chunk_size))
        )
        path_scores = np.ascontiguousarray(scores[lattice.items].T)
        path_scores[:, lattice.first] += self.opening[:, None]
        for prev, curr in lattice.steps:
            path_scores[:, curr] += (
                path_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        for prev, curr in reversed(lattice.steps):
            path_scores[:, prev] += self.transitions[
                :, path_scores[:, curr].argmax(axis=0)
            ]
        labels = np.empty(len(lattice.items), np.int8)
        labels[lattice.items] = path_scores.argmax(axis=0)
        return labels

    def _cut_long_chains(
        self, scores: np.ndarray, offsets: np.ndarray, chunk_size: int
    ) -> np.ndarray:
        """Return offsets that split long chains into chunks for parallel decoding, without changing the best path.

        The best score through each chunk, for every pair of labels, determines the best path's label at each boundary.
        Those labels are then enforced by modifying ``scores`` in place.
        """
        long_chains = np.flatnonzero(np.diff(offsets) > 2 * chunk_size)
        if not len(long_chains):
            return offsets
        n_chunks = -(-np.diff(offsets)[long_chains] // chunk_size)
        chain_idx = np.repeat(long_chains, n_chunks)
        chunk_in_chain = concat_ranges(np.zeros_like(long_chains), n_chunks)
        starts = offsets[chain_idx] + chunk_in_chain * chunk_size
        last_items = np.minimum(starts + chunk_size, offsets[chain_idx + 1]) - 1

        chunk_scores = (
            np.where(
                (chunk_in_chain > 0)[:, None, None], self.transitions, self.opening
            )
            + scores[starts, None]
        )
        for items in starts + np.arange(1, chunk_size)[:, None]:
            next_scores = (chunk_scores[..., None] + self.transitions).max(
                axis=2
            ) + scores[np.minimum(items, last_items), None]
            chunk_scores = np.where(
                (items <= last_items)[:, None, None], next_scores, chunk_scores
            )
        for chunk in range(1, len(starts)):
            chunk_scores[chunk] += chunk_scores[chunk - 1].max(axis=0)[:, None]
        label = chunk_scores[-1].max(axis=0).argmax()
        for chunk in reversed(range(len(starts))):
            scores[last_items[chunk], np.arange(len(self.opening)) != label] = -np.inf
            label = chunk_scores[chunk, :, label].argmax()
            scores[starts[chunk]] += (self.transitions[label] - self.opening) * (
                chunk_in_chain[chunk] > 0
            )
        return starts


def build_example_batch(
    slots: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    """Pack the non-empty chains into a record batch with ``EXAMPLE_SCHEMA``."""
    offsets = np.unique(offsets)
    columns = [
        pack(slots.T.astype(np.int32).ravel(), offsets * len(slots)),
        pack(labels.astype(np.int8), offsets),
    ]
    return pa.record_batch(columns, names=["slots", "labels"])


class NegativeLogLikelihood:
    """The L2-regularised negative log-likelihood of labelled chains and its gradient, computed by forward-backward."""

    def __init__(
        self,
        slots: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        n_labels: int,
        l2: float,
    ) -> None:
        self._lattice = _Lattice(offsets)
        self._n_labels = n_labels
        self._l2 = l2
        self._slots = np.ascontiguousarray(slots[:, self._lattice.items])
        self._truth = np.eye(n_labels)[labels[self._lattice.items]]
        self._true_moves = np.zeros((n_labels, n_labels))
        for prev, curr in self._lattice.steps:
            self._true_moves += self._truth[prev].T @ self._truth[curr]

    def split(
        self, parameters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split a flat parameter vector into emission weights, start scores and transition scores."""
        rows = parameters.reshape(-1, self._n_labels)
        return (
            rows[: -self._n_labels - 1],
            rows[-self._n_labels - 1],
            rows[-self._n_labels :],
        )

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, start_scores, transitions = self.split(parameters)
        scores = _emissions(weights, self._slots)
        scores[self._lattice.first] += start_scores
        scores -= scores.max(axis=1, keepdims=True)
        log_partition, marginals, expected_transitions = self._forward_backward(
            np.exp(scores), np.exp(transitions)
        )
        loss = (
            log_partition
            - np.vdot(scores, self._truth)
            - np.vdot(transitions, self._true_moves)
        )

        residuals = np.ascontiguousarray((marginals - self._truth).T)
        weight_grad = [
            sum(np.bincount(row, column, len(weights)) for row in self._slots)
            for column in residuals
        ]
        start_grad = residuals[:, self._lattice.first].sum(axis=1)
        gradient = np.vstack(
            [
                np.transpose(weight_grad),
                start_grad,
                expected_transitions - self._true_moves,
            ]
        ).ravel()
        return (
            loss + self._l2 * (parameters @ parameters) / 2,
            gradient + self._l2 * parameters,
        )

    def _forward_backward(
        self, node_potentials: np.ndarray, edge_potentials: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        forward = node_potentials.copy()
        backward = np.ones_like(node_potentials)
        scales = node_potentials.sum(axis=1, keepdims=True)
        forward[self._lattice.first] /= scales[self._lattice.first]
        for prev, curr in self._lattice.steps:
            forward[curr] *= forward[prev] @ edge_potentials
            scales[curr] = forward[curr].sum(axis=1, keepdims=True)
            forward[curr] /= scales[curr]
        transition_sums = np.zeros_like(edge_potentials)
        for prev, curr in reversed(self._lattice.steps):
            message = node_potentials[curr] * backward[curr] / scales[curr]
            backward[prev] = message @ edge_potentials.T
            transition_sums += forward[prev].T @ message
        return (
            np.log(scales).sum(),
            forward * backward,
            transition_sums * edge_potentials,
        )


class _Lattice:
    """Chain ``items`` in time-major order: all first items, then all second items, and so on, longest chains first.

    Each entry in ``steps`` is a pair of slices: the items at one position that have a successor, and their successors.
    """

    def __init__(self, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        n_active_chains = (
            len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
        )
        starts = lengths_to_offsets(n_active_chains)
        position = parent_indices(starts)
        self.items = (
            offsets[np.argsort(-lengths, kind="stable")][
                np.arange(starts[-1]) - starts[position]
            ]
            + position
        )
        step_offsets = starts.tolist()
        self.first = slice(0, step_offsets[1])
        self.steps = [
            (slice(a, a + c - b), slice(b, c))
            for a, b, c in zip(step_offsets, step_offsets[1:], step_offsets[2:])
        ]


def _emissions(weights: np.ndarray, slots: np.ndarray) -> np.ndarray:
    scores = np.zeros((slots.shape[1], weights.shape[1]), weights.dtype)
    for row in slots:
        scores += weights.take(row, axis=0)
    return scores
