"""Set similarity join within one bounded block: prefix filtering under several orderings, then verification.

Under any global ordering of shingles, two sets with enough overlap must share a shingle in their prefixes.
Each additional ordering is another filter that keeps every true match and prunes most remaining false positives.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from tablecook.llm.arrays import RaggedArray, concat_ranges, splitmix64


class PrefixIndex:
    """Inverted index of set prefixes. Every row of ``sets`` must be sorted by the same global ordering."""

    def __init__(self, sets: RaggedArray, min_overlaps: np.ndarray) -> None:
        remaining = np.repeat(sets.sizes, sets.sizes) - sets.positions()
        in_prefix = remaining >= np.repeat(min_overlaps, sets.sizes)
        self._prefixes = sets.where(in_prefix)
        self._rest = remaining[in_prefix]
        self._owners = self._prefixes.owners()
        self._by_shingle = np.argsort(self._prefixes.values)
        self._shingles = self._prefixes.values[self._by_shingle]

    def partners(self, row: int, required_overlaps: np.ndarray) -> np.ndarray:
        """Return a mask of sets sharing a prefix shingle with ``row`` early enough to reach ``required_overlaps``."""
        prefix_span = self._prefixes.span(row)
        starts = np.searchsorted(
            self._shingles, self._prefixes.values[prefix_span], side="left"
        )
        counts = (
            np.searchsorted(
                self._shingles, self._prefixes.values[prefix_span], side="right"
            )
            - starts
        )
        hits = self._by_shingle[concat_ranges(starts, counts)]
        hit_rows = self._owners[hits]
        can_match = (
            np.minimum(np.repeat(self._rest[prefix_span], counts), self._rest[hits])
            >= required_overlaps[hit_rows]
        )
        is_candidate = np.zeros(len(required_overlaps), bool)
        is_candidate[hit_rows[can_match]] = True
        return is_candidate


def _reorder_sets(sets: RaggedArray, seed: int) -> RaggedArray:
    return RaggedArray(
        sets.values[np.lexsort((splitmix64(sets.values, seed), sets.owners()))],
        sets.offsets,
    )


def merge_linked_labels(
    shared: RaggedArray,
    sizes: np.ndarray,
    labels: np.ndarray,
    sides: np.ndarray,
    threshold: Fraction,
    orders: int,
) -> np.ndarray:
    """Return a copy of ``labels`` in which each connected component of similar sets has its minimum label.

    Pairs that already share a label are skipped, so a cluster of near-duplicates costs about one comparison
    per member if a central member comes first.

    :param shared: each set's shingles that also occur in another set, rarest first. This is the first of ``orders``
        orderings; the rest are pseudo-random. Unshared shingles match nothing and sort first in every ordering.
    :param sizes: the full set sizes, including unshared shingles.
    :param sides: the join side of each set. Sets on the same side are not compared.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_overlaps = -(-numerator * sizes // denominator)
    shared_sizes = shared.sizes
    indexes = [
        PrefixIndex(_reorder_sets(shared, seed) if seed else shared, min_overlaps)
        for seed in range(orders)
    ]
    unique_shingles, shingle_ids = np.unique(shared.values, return_inverse=True)
    encoded_sets = RaggedArray(shingle_ids, shared.offsets)
    in_current_set = np.zeros(len(unique_shingles), np.int32)

    labels = labels.copy()
    for row in range(len(sizes) - 1):
        required_overlaps = -(
            -numerator * (sizes + sizes[row]) // (numerator + denominator)
        )
        passes_size_filter = required_overlaps <= np.minimum(
            shared_sizes, shared_sizes[row]
        )
        is_candidate = (
            (labels != labels[row]) & (sides != sides[row]) & passes_size_filter
        )
        is_candidate[:row] = False
        for index in indexes:
            if is_candidate.any():
                is_candidate &= index.partners(row, required_overlaps)
        if not len(candidates := np.flatnonzero(is_candidate)):
            continue

        candidate_sets = encoded_sets.take(candidates)
        in_current_set[encoded_sets.row(row)] = 1
        overlaps = RaggedArray(
            in_current_set[candidate_sets.values], candidate_sets.offsets
        ).sums()
        in_current_set[encoded_sets.row(row)] = 0
        linked_labels = np.append(
            labels[candidates[overlaps >= required_overlaps[candidates]]], labels[row]
        )
        labels[np.isin(labels, linked_labels)] = linked_labels.min()
    return labels
