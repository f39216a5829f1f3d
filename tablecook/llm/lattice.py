"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import numpy as np

from tablecook.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges

# Longer words are split into consecutive spans of this many bytes. With the per-byte scaling below, a span's
# probability stays within the range of a double, provided that every piece has a probability of at least 1e-9.
SPAN_BYTES = 64
_BYTE_SCALE = 3e4
_END = 256


class PieceTrie:
    """A byte-level trie of vocabulary pieces. Every single byte is also a piece, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from node and byte to child (0 if none), and from node to the piece ending there (-1 if none)."""
        nodes = {b"": 0}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        parents, symbols = zip(
            *((nodes[prefix[:-1]], prefix[-1]) for prefix in nodes if prefix)
        )
        children = np.zeros((len(nodes), _END + 1), np.min_scalar_type(len(nodes)))
        children[parents, symbols] = np.arange(1, len(nodes))
        node_to_piece = np.full(len(nodes), -1, np.int32)
        node_to_piece[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        return children, node_to_piece


class Lattice:
    """A lattice of all piece occurrences in a batch of words, each prefixed with a space.

    All spans are stored in one array, each followed by a sentinel. A step holds the pieces with the same length
    and start offset within their spans, so the computation is vectorized across spans.
    """

    def __init__(self, trie: PieceTrie, words: RaggedArray) -> None:
        word_sizes = words.sizes + 1
        self._span_counts = -(-word_sizes // SPAN_BYTES)
        span_offsets = (
            concat_ranges(np.zeros_like(word_sizes), self._span_counts) * SPAN_BYTES
        )
        self._span_sizes = np.minimum(
            np.repeat(word_sizes, self._span_counts) - span_offsets, SPAN_BYTES
        )
        bounds = sizes_to_offsets(self._span_sizes + 1)
        self._starts = bounds[:-1]
        self._ends = bounds[1:] - 1
        self._size = bounds[-1]
        symbols = np.full(self._size, _END, np.int16)
        symbols[concat_ranges(self._starts, self._span_sizes)] = np.insert(
            words.values, words.offsets[:-1], ord(" ")
        )

        children, node_to_piece = trie.tables
        self._steps: list[tuple[np.ndarray, int, np.ndarray]] = []
        for offset in range(self._span_sizes.max(initial=0)):
            starts = self._starts[self._span_sizes > offset] + offset
            nodes, length = children[0, symbols[starts]], 1
            while len(starts):
                piece_ids = node_to_piece[nodes]
                matched = np.flatnonzero(piece_ids >= 0)
                self._steps.append((starts[matched], length, piece_ids[matched]))
                nodes = children[nodes, symbols[starts + length]]
                active = np.flatnonzero(nodes)
                starts = starts[active]
                nodes = nodes[active]
                length = length + 1

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each position's scaled forward probability, summed over all segmentations of its span up to it."""
        forward = np.zeros(self._size)
        forward[self._starts] = 1
        for starts, length, piece_ids in self._steps:
            forward[starts + length] += forward[starts] * (
                probabilities[piece_ids] * _BYTE_SCALE**length
            )
        return forward

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations."""
        span_log_probs = np.log(
            self._forward(probabilities)[self._ends]
        ) - self._span_sizes * np.log(_BYTE_SCALE)
        return RaggedArray(span_log_probs, sizes_to_offsets(self._span_counts)).sums()

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting each segmentation of a word by its posterior probability."""
        forward = self._forward(probabilities)
        backward = np.zeros(self._size)
        backward[self._ends] = (
            np.repeat(word_counts, self._span_counts) / forward[self._ends]
        )
        counts = np.zeros(len(probabilities))
        for starts, length, piece_ids in reversed(self._steps):
            contribution = backward[starts + length] * (
                probabilities[piece_ids] * _BYTE_SCALE**length
            )
            backward[starts] += contribution
            np.add.at(counts, piece_ids, forward[starts] * contribution)
        return counts
