"""Bin packing for a bounded batch of items: Martello-Toth reduction followed by best-fit decreasing.

Item set A dominates set B if B can be partitioned into groups that each weigh no more than a distinct item
of A. If one feasible set containing an item dominates all others, some optimal packing uses that set as a
bin. These bins are fixed, and the heuristic packs only the remaining items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable

import numpy as np


class _UnpackedItems:
    """Weights not yet assigned to a bin, stored as an ascending list and as a count per weight."""

    def __init__(self, weights: Iterable[int], capacity: int) -> None:
        self.ascending = sorted(weights)
        self._counts = np.bincount(
            np.array(self.ascending, np.int64), minlength=capacity + 1
        )

    def take_largest(self, max_weight: int) -> int:
        """Remove and return the largest weight not exceeding ``max_weight``, or 0 if there is none."""
        index = bisect_right(self.ascending, max_weight)
        if not index:
            return 0
        weight = self.ascending.pop(index - 1)
        self._counts[weight] -= 1
        return weight

    def put_back(self, weights: Iterable[int]) -> None:
        for weight in weights:
            insort(self.ascending, weight)
            self._counts[weight] += 1

    def has_pair(self, weight_threshold: int, sum_threshold: int, max_sum: int) -> bool:
        """Check for two items, each heavier than ``weight_threshold``, with a sum in ``(sum_threshold, max_sum]``."""
        lighter_weights = (
            weight_threshold
            + 1
            + np.flatnonzero(self._counts[weight_threshold + 1 : max_sum // 2 + 1])
        )
        lower = np.maximum(lighter_weights, sum_threshold + 1 - lighter_weights)
        upper = max_sum - lighter_weights
        cumulative_counts = np.cumsum(self._counts[: max_sum + 1])
        return bool(
            np.any(
                cumulative_counts[upper] - cumulative_counts[lower - 1]
                > (lower == lighter_weights)
            )
        )


def _take_dominant_items(
    unpacked: _UnpackedItems, residual_capacity: int
) -> list[int] | None:
    """Remove and return a provably dominant set of at most two items that fits ``residual_capacity``, or None."""
    three_items_fit = (
        len(unpacked.ascending) >= 3
        and sum(unpacked.ascending[:3]) <= residual_capacity
    )
    first = unpacked.take_largest(residual_capacity)
    second = unpacked.take_largest(residual_capacity - first)
    candidates = [weight for weight in (first, second) if weight]
    # No item that fits is heavier than the first. Unless three items fit, only a pair can be undominated:
    # one whose sum exceeds the first weight and whose lighter item exceeds the second.
    if first in (0, residual_capacity) or not (
        three_items_fit or unpacked.has_pair(second, first, residual_capacity)
    ):
        return candidates
    unpacked.put_back(candidates)
    return None


def reduce_by_dominance(
    weights: Iterable[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return bins that belong to an optimal packing, and the remaining weights in descending order."""
    unpacked = _UnpackedItems(weights, capacity)
    fixed_bins = []
    max_weight = capacity
    while weight := unpacked.take_largest(max_weight):
        dominant_items = _take_dominant_items(unpacked, capacity - weight)
        if dominant_items is None:
            unpacked.put_back([weight])
            max_weight = weight - 1
        else:
            fixed_bins.append([weight, *dominant_items])
    return fixed_bins, unpacked.ascending[::-1]


def best_fit(weights: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each weight in order to the fullest bin that fits it, opening a new bin if none does."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for weight in weights:
        position = bisect_left(open_bins, (weight, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        residual_capacity, bin_index = open_bins.pop(position)
        bins[bin_index].append(weight)
        if residual_capacity > weight:
            insort(open_bins, (residual_capacity - weight, bin_index))
    return bins
