"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process this many bytes of text at a time, regardless of Spark's batch size.
CHUNK_BYTES = 4 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a seeded pseudo-random permutation of the 64-bit integers."""
    mixed = values.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose item sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` each. ``texts`` must not contain nulls."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)


class RaggedArray(NamedTuple):
    """Variable-length rows stored in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
        return cls(values, sizes_to_offsets(pc.list_value_length(lists).to_numpy()))

    @classmethod
    def of_binary(cls, blobs: pa.Array, dtype: np.dtype | type) -> RaggedArray:
        blobs = blobs.cast(pa.large_binary())
        _, offsets, data = blobs.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            blobs.offset : blobs.offset + len(blobs) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def span(self, row_index: int) -> slice:
        return slice(self.offsets[row_index], self.offsets[row_index + 1])

    def row(self, row_index: int) -> np.ndarray:
        return self.values[self.span(row_index)]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[row_indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values with a boolean mask, preserving the number of rows."""
        return RaggedArray(self.values[mask], sizes_to_offsets(mask)[self.offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or zero for an empty row. Values may be vectors."""
        sums = np.zeros(
            (len(self.offsets) - 1, *self.values.shape[1:]), self.values.dtype
        )
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return sums

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Encode each row as bytes so that Spark can transfer it without processing individual elements."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, offsets, data]
        )
