"""Split texts into words and word shingles on executors. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablecook.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
)

SHINGLE_WORDS = 5
MAX_CACHED_BYTES = 48 << 20
# Text chunk size for cached operations, which gain nothing from larger chunks.
CACHED_CHUNK_BYTES = 1600 << 10


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Dictionary-encode the words of non-null ``texts``, returning the distinct words and each text's indices."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().dictionary_encode()
    indices = RaggedArray(
        encoded.indices.to_numpy(), sizes_to_offsets(words.value_lengths().to_numpy())
    )
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_index = pc.index(encoded.dictionary, "").as_py()
    return encoded.dictionary, (
        indices if empty_index < 0 else indices.where(indices.values != empty_index)
    )


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> RaggedArray:
    """Return each text's distinct ``width``-word shingles as ascending 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    distinct_words, word_indices = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, distinct_words.cast(pa.large_binary()).to_pylist()
        ),
        np.uint64,
    )

    # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
    starts = sizes_to_offsets(word_indices.sizes + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_indices.sizes)] = word_hashes[
        word_indices.values
    ]
    window_hashes = padded[: starts[-1]].copy()
    for step in range(1, width):
        window_hashes ^= window_hashes >> np.uint64(29)
        window_hashes *= np.uint64(0xBF58476D1CE4E5B9)
        window_hashes += padded[step : starts[-1] + step]

    counts = np.maximum(word_indices.sizes - width + 1, word_indices.sizes > 0)
    shingles = RaggedArray(
        splitmix64(window_hashes[concat_ranges(starts[:-1], counts)]).view(np.int64),
        sizes_to_offsets(counts),
    )
    for row in range(len(texts)):
        shingles.row(row).sort()
    is_first_occurrence = np.ones(len(shingles.values), bool)
    is_first_occurrence[1:] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets[:-1][counts > 0]] = True
    return shingles.where(is_first_occurrence)


class WordCache:
    """Memoizes an expensive per-word function within one task. The cache is reset when full."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._words = self._results = None

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        if (
            self._words is None
            or self._words.nbytes + self._results.nbytes > MAX_CACHED_BYTES
        ):
            self._words, self._results = distinct_words, self._compute(distinct_words)
            return self._results
        # Build the hash table on the input words, the much smaller side, and probe it with the cached words.
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, self._compute(new_words)])
        # The old buffers are too small to reuse for later arrays, so release them from Arrow's memory pool.
        pa.default_memory_pool().release_unused()
        return self._results.take(cache_indices)
