"""A linear-chain conditional random field (CRF) over items with named binary features."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tablecook.llm.arrays import RaggedArray, sizes_to_offsets

# A sequence of items, each represented by its feature names.
Chain = Sequence[Iterable[str]]


class _ChainBatch:
    """A batch of chains stored in flat arrays, so that each dynamic programming step is vectorized across chains."""

    def __init__(self, chains: Sequence[Chain], feature_ids: Mapping[str, int]) -> None:
        items = [
            [feature_ids[name] for name in item if name in feature_ids]
            for chain in chains
            for item in chain
        ]
        flat_ids = np.fromiter(
            (feature_id for item in items for feature_id in item), np.int64
        )
        self.features = RaggedArray(
            flat_ids, sizes_to_offsets([len(item) for item in items])
        )
        self._sizes = np.array([len(chain) for chain in chains if chain], np.int64)
        self.firsts = sizes_to_offsets(self._sizes)[:-1]
        self.lasts = self.firsts + self._sizes - 1

    def steps(self) -> Iterator[np.ndarray]:
        """Yield the item indices across all chains for each time step, starting with the second."""
        return (
            self.firsts[self._sizes > step] + step
            for step in range(1, self._sizes.max(initial=0))
        )


class ChainModel(NamedTuple):
    """A CRF model that scores a label sequence by summing the corresponding ``weights``.

    ``weights`` has one column per state. Its rows hold the feature weights (indexed by ``numbers``), then the
    transition weights from each previous state, and finally the start weights.
    """

    numbers: dict[str, int]
    weights: np.ndarray

    @property
    def transitions(self) -> np.ndarray:
        return self.weights[len(self.numbers) : -1]

    def item_scores(self, batch: _ChainBatch) -> np.ndarray:
        features = batch.features
        weights_by_state = (
            RaggedArray(column[features.values], features.offsets)
            for column in self.weights.T
        )
        scores = np.column_stack([weights.sums() for weights in weights_by_state])
        scores[batch.firsts] += self.weights[-1]
        return scores

    def decode(self, chains: Sequence[Chain]) -> np.ndarray:
        """Find each chain's most likely state sequence with the Viterbi algorithm and return them concatenated."""
        batch = _ChainBatch(chains, self.numbers)
        best_scores = self.item_scores(batch)
        steps = list(batch.steps())
        backpointers = np.zeros(best_scores.shape, np.int64)
        for indices in steps:
            path_scores = best_scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        states = best_scores.argmax(axis=1)
        for indices in reversed(steps):
            states[indices - 1] = backpointers[indices, states[indices]]
        return states


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def _forward_backward(
    model: ChainModel, batch: _ChainBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-item state marginals and expected transition counts with the forward-backward algorithm."""
    scores = model.item_scores(batch)
    exp_transitions = np.exp(model.transitions)
    steps = list(batch.steps())
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    forward = _normalize_rows(emissions)
    backward = np.ones_like(emissions)
    expected_counts = np.zeros_like(exp_transitions)
    for indices in steps:
        forward[indices] = _normalize_rows(
            forward[indices - 1] @ exp_transitions * emissions[indices]
        )
    for indices in reversed(steps):
        weighted_backward = emissions[indices] * backward[indices]
        prev_backward = weighted_backward @ exp_transitions.T
        normalizer = (forward[indices - 1] * prev_backward).sum(axis=1, keepdims=True)
        expected_counts += exp_transitions * (
            (forward[indices - 1] / normalizer).T @ weighted_backward
        )
        backward[indices - 1] = _normalize_rows(prev_backward)
    return _normalize_rows(forward * backward), expected_counts


def fit_chain_model(
    chains: Sequence[Chain],
    labels: Sequence[int],
    n_states: int,
    n_epochs: int = 80,
    l2_penalty: float = 0.3,
) -> ChainModel:
    """Fit a CRF by L2-regularized maximum likelihood. ``labels`` holds the labels of all items, in order.

    The regularization term is ``l2_penalty`` / 2 times the sum of squared weights. Training uses Rprop: each epoch
    updates every weight in the direction of its gradient, with a step size that grows until the sign changes.
    """
    names = sorted({name for chain in chains for item in chain for name in item})
    model = ChainModel(
        {name: i for i, name in enumerate(names)},
        np.zeros((len(names) + n_states + 1, n_states)),
    )
    batch = _ChainBatch(chains, model.numbers)
    one_hot = np.eye(n_states)[np.array(labels, np.int64)]
    item_ids = batch.features.owners()
    observed_counts = sum(
        one_hot[indices - 1].T @ one_hot[indices] for indices in batch.steps()
    )

    step_size = np.full(model.weights.shape, 0.05)
    prev_direction = np.zeros(model.weights.shape)
    for _ in range(n_epochs):
        marginals, expected_counts = _forward_backward(model, batch)
        errors = one_hot - marginals
        feature_gradient = np.transpose(
            [
                np.bincount(batch.features.values, error[item_ids], len(names))
                for error in errors.T
            ]
        )
        gradient = np.vstack(
            [
                feature_gradient,
                observed_counts - expected_counts,
                errors[batch.firsts].sum(axis=0),
            ]
        )
        direction = np.sign(gradient - l2_penalty * model.weights)
        sign_product = direction * prev_direction
        step_size = np.minimum(
            step_size
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            0.5,
        )
        prev_direction = np.where(sign_product < 0, 0, direction)
        model.weights[:] += step_size * prev_direction
    return model
