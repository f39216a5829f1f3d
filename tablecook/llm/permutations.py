"""Encode vectors as rankings of their nearest pivots, and search a single shard of bounded size.

Vectors with similar directions have similar pivot rankings. The Spearman footrule distance, the sum of the absolute
rank differences over all pivots, compares two rankings without reading the vectors.
"""

from __future__ import annotations

import numpy as np

from tablecook.llm.arrays import RaggedArray, sizes_to_offsets

_BATCH_ROWS = 1024


def as_matrix(vectors: RaggedArray, dim: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, truncated or zero-padded to ``dim`` columns."""
    if np.all(vectors.sizes == dim):
        return vectors.values.reshape(-1, dim).astype(np.float64)
    matrix = np.zeros((len(vectors.sizes), dim))
    positions = vectors.positions()
    in_bounds = positions < dim
    matrix[vectors.owners()[in_bounds], positions[in_bounds]] = vectors.values[
        in_bounds
    ]
    return matrix


def row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(matrix, axis=1, initial=0)


def select_farthest_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` normalized pivots by farthest-first traversal, so that dense clusters get few pivots."""
    norms = row_norms(sample)
    unit_vectors = sample / np.where(norms > 0, norms, 1)[:, None]
    selected = []
    max_similarity = np.full(len(sample), -np.inf)
    for _ in range(min(count, len(sample))):
        selected.append(int(max_similarity.argmin()))
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[selected[-1]]
        )
    return unit_vectors[selected]


def nearest_pivots(
    matrix: np.ndarray, pivots: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the indices of each row's top ``prefix_length`` pivots by inner product, nearest first."""
    rankings = np.zeros((len(matrix), prefix_length), np.uint16)
    for start in range(0, len(matrix), _BATCH_ROWS):
        batch = slice(start, start + _BATCH_ROWS)
        neg_scores = -matrix[batch] @ pivots.T
        nearest = np.argpartition(neg_scores, prefix_length - 1, axis=1)[
            :, :prefix_length
        ]
        rankings[batch] = np.take_along_axis(
            nearest, np.take_along_axis(neg_scores, nearest, 1).argsort(axis=1), 1
        )
    return rankings


class InvertedIndex:
    """A posting list per pivot: the shard rows that have it among their nearest pivots, and its rank in each."""

    def __init__(self, rankings: np.ndarray, pivot_count: int) -> None:
        self._count, self._posted = rankings.shape
        self._chance = self._posted / pivot_count * 2 / 3
        order = np.argsort(rankings.ravel(), kind="stable")
        split_points = sizes_to_offsets(
            np.bincount(rankings.ravel(), minlength=pivot_count)
        )[1:-1]
        self._rows = np.split((order // self._posted).astype(np.int32), split_points)
        self._ranks = np.split((order % self._posted).astype(np.uint16), split_points)

    def footrule(self, ranking: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance from ``ranking``. A missing pivot ranks just after the last one.

        Only the posting lists of the query's pivots are read. Starting from the distance between two disjoint
        rankings, each shared pivot subtracts twice the gap between its larger rank and the ranking length.
        """
        pivots = ranking.tolist()
        posting_lists = [self._rows[pivot] for pivot in pivots]
        query_ranks = np.repeat(
            np.arange(self._posted, dtype=np.uint16),
            [len(postings) for postings in posting_lists],
        )
        max_ranks = np.maximum(
            np.concatenate([self._ranks[pivot] for pivot in pivots]), query_ranks
        )
        weighted_overlap = np.bincount(
            np.concatenate(posting_lists), self._posted - max_ranks, self._count
        )
        return self._posted * (self._posted + 1) - 2 * weighted_overlap

    def promise(self, ranking: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Score each row by its estimated inner product. Rows with equal norms rank in footrule distance order."""
        similarity = 1 - self.footrule(ranking) / (self._posted * (self._posted + 1))
        # The square root is an optimistic estimate of the cosine, so high-norm vectors are less likely to be missed.
        return norms * np.sqrt(similarity + self._chance)
