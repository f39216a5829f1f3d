"""Find the shingles each document shares with other documents, using exact corpus-wide counts.

Each shingle occurrence is shuffled to the task that counts it, and shuffled back to its document only if it is
shared. Occurrences are packed into one bundle per input chunk and target partition, so each costs little more
than its eight bytes. The number of partitions scales with the text size, which bounds the data per task.

Hot shingles (those in very many documents) would overload the task that counts them. They are detected by
sampling, bypass the exact count and go directly to their documents with an estimated count. This affects only
the order of a document's shingles, and any order is correct as long as it is the same for all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, pmod, xxhash64

from tablecook.llm.arrays import RaggedArray, run_offsets, splitmix64, text_slices
from tablecook.llm.batches import use_small_batches
from tablecook.llm.words import shingle_sets
from tablecook.operators import keys

TEXT_BYTES_PER_TASK = 8 << 20
# The sample is sized to contain a hot shingle this many times. Hot shingles beyond the cap are counted exactly.
_HEAVY_SAMPLE_HITS = 20
MAX_HEAVY_SHINGLES = 200_000

_BUNDLE_SCHEMA = (
    "task INT, is_counted BOOLEAN, doc_ids BINARY, shingles BINARY, counts BINARY"
)
_PROFILE_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, shared ARRAY<BIGINT>, commonness DOUBLE, twin_key BINARY"


class _Occurrences(NamedTuple):
    """Document-shingle pairs with each shingle's document frequency.

    In counted occurrences, a count of 0 marks a document header, whose ``shingles`` entry holds the set size.
    """

    doc_ids: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray

    @classmethod
    def unbundled(cls, batches: list[pa.RecordBatch]) -> _Occurrences:
        def unpack_column(name: str) -> np.ndarray:
            return np.concatenate(
                [
                    RaggedArray.of_binary(batch[name], np.int64).values
                    for batch in batches
                ]
            )

        return cls(*map(unpack_column, cls._fields))

    def bundled(self, num_partitions: int, is_counted: bool) -> pa.RecordBatch:
        """Pack occurrences into one row per target partition, keyed by document if counted and by shingle if not."""
        hashes = (
            splitmix64(self.doc_ids) if is_counted else self.shingles.view(np.uint64)
        )
        partition_ids = (hashes % np.uint64(num_partitions)).astype(
            np.min_scalar_type(num_partitions)
        )
        order = np.argsort(partition_ids, kind="stable")
        offsets = run_offsets(partition_ids[order])

        def pack_column(values: np.ndarray) -> pa.Array:
            return (
                RaggedArray(values[order], offsets)
                if len(values)
                else RaggedArray(values, offsets * 0)
            ).to_binary()

        target_partitions = pa.array(partition_ids[order[offsets[:-1]]], pa.int32())
        columns = [
            target_partitions,
            pa.repeat(is_counted, len(target_partitions)),
            *map(pack_column, self),
        ]
        return pa.record_batch(columns, ["task", "is_counted", *self._fields])


def _find_heavy_shingles(
    documents: DataFrame, document_count: int, width: int
) -> pa.Table:
    """Return up to :data:`MAX_HEAVY_SHINGLES` rows, each a hot ``shingle`` and its estimated ``documents`` count."""
    if not keys.is_hot_key(document_count):
        return pa.schema({"shingle": pa.int64(), "documents": pa.int64()}).empty_table()

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield pa.record_batch(
                    {"shingle": shingle_sets(batch["text"][row_slice], width).values}
                )

    sample_modulus = max(1, keys.HEAVY_KEY_ROWS // _HEAVY_SAMPLE_HITS)
    sample = documents.where(pmod(xxhash64("doc_id"), sample_modulus) == 0).mapInArrow(
        extract_shingles, "shingle BIGINT"
    )
    estimates = sample.groupBy("shingle").agg(
        (count("*") * sample_modulus).alias("documents")
    )
    hot_shingles = estimates.where(keys.is_hot_key(col("documents")))
    return (
        hot_shingles.orderBy(desc("documents"), "shingle")
        .limit(MAX_HEAVY_SHINGLES)
        .toArrow()
    )


def _partition_occurrences(
    chunk: pa.RecordBatch, width: int, hot_shingles: pa.Table, num_partitions: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = chunk["doc_id"].to_numpy()
    sets = shingle_sets(chunk["text"], width)
    shingle_doc_ids = np.repeat(doc_ids, sets.sizes)
    hot_indices = (
        pc.index_in(sets.values, hot_shingles["shingle"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    is_hot = hot_indices >= 0
    estimates = hot_shingles["documents"].to_numpy()[hot_indices[is_hot]]
    yield _Occurrences(doc_ids, sets.sizes, np.zeros_like(doc_ids)).bundled(
        num_partitions, is_counted=True
    )
    yield _Occurrences(shingle_doc_ids[is_hot], sets.values[is_hot], estimates).bundled(
        num_partitions, is_counted=True
    )
    yield _Occurrences(
        shingle_doc_ids[~is_hot], sets.values[~is_hot], estimates[:0]
    ).bundled(num_partitions, is_counted=False)


def _filter_shared_shingles(uncounted: _Occurrences) -> _Occurrences:
    order = np.argsort(uncounted.shingles)
    run_lengths = np.diff(run_offsets(uncounted.shingles[order]))
    counts = np.repeat(run_lengths, run_lengths)
    shared_indices = order[counts > 1]
    return _Occurrences(
        uncounted.doc_ids[shared_indices],
        uncounted.shingles[shared_indices],
        counts[counts > 1],
    )


def _build_profile_batch(counted: _Occurrences, threshold: Fraction) -> pa.RecordBatch:
    order = np.lexsort((counted.shingles, counted.counts, counted.doc_ids))
    doc_ids, shingles, counts = (values[order] for values in counted)
    offsets = run_offsets(doc_ids)
    doc_ids, sizes, shared_sizes = (
        doc_ids[offsets[:-1]],
        shingles[offsets[:-1]],
        np.diff(offsets) - 1,
    )

    numerator, denominator = threshold.as_integer_ratio()
    can_match = (sizes > 0) & (denominator * shared_sizes >= numerator * sizes)
    matches_same_profile = denominator * shared_sizes >= numerator * (
        2 * sizes - shared_sizes
    )
    shared = RaggedArray(shingles, offsets).where(
        (counts > 0) & np.repeat(can_match, shared_sizes + 1)
    )
    mean_log_counts = RaggedArray(
        np.log(np.maximum(counts, 1)), offsets
    ).sums() / np.maximum(sizes, 1)

    def compute_dedup_key(row: int) -> bytes:
        prefix = [sizes[row], 0] if matches_same_profile[row] else [0, doc_ids[row]]
        return xxhash.xxh3_128_digest(np.concatenate([prefix, shared.row(row)]))

    dedup_keys = pa.array(
        [
            compute_dedup_key(row) if can_match[row] else None
            for row in range(len(doc_ids))
        ],
        pa.binary(),
    )
    columns = [doc_ids, sizes, shared.to_lists(), mean_log_counts, dedup_keys]
    return pa.record_batch(
        columns, ["doc_id", "n_shingles", "shared", "commonness", "twin_key"]
    )


def shingle_profiles(
    documents: DataFrame,
    document_count: int,
    text_bytes: int,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return one shingle profile per document. ``documents`` must have a unique ``doc_id`` and non-null ``text``.

    ``n_shingles`` is the set size and ``commonness`` is the mean log document frequency of the shingles. If a
    document shares enough shingles to possibly reach ``threshold``, ``shared`` lists them rarest first and
    ``twin_key`` is set. Documents with the same key, such as exact duplicates, match each other and the same
    other documents.
    """
    use_small_batches(documents.sparkSession)
    hot_shingles = _find_heavy_shingles(documents, document_count, width)
    num_partitions = max(1, math.ceil(text_bytes / TEXT_BYTES_PER_TASK))

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield from _partition_occurrences(
                    batch[row_slice], width, hot_shingles, num_partitions
                )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uncounted = []
        for batch in batches:
            yield batch.filter(batch["is_counted"])
            uncounted.append(batch.filter(pc.invert(batch["is_counted"])))
        if uncounted:
            yield _filter_shared_shingles(_Occurrences.unbundled(uncounted)).bundled(
                num_partitions, is_counted=True
            )

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if counted := list(batches):
            yield _build_profile_batch(_Occurrences.unbundled(counted), threshold)

    occurrences = documents.mapInArrow(
        emit_occurrences, _BUNDLE_SCHEMA
    ).repartitionById(num_partitions, "task")
    return (
        occurrences.mapInArrow(count_shingles, _BUNDLE_SCHEMA)
        .repartitionById(num_partitions, "task")
        .mapInArrow(build_profiles, _PROFILE_SCHEMA)
    )
