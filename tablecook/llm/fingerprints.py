"""Document fingerprints as bottom-k MinHash sketches: the ``k`` smallest word shingle hashes, in ascending order.

A fingerprint contains every hash in its set up to its own maximum, so it is a uniform sample that is consistent
across texts with the same shingles. It gives overlap and cardinality estimates with an error of about
``1 / sqrt(k)``, and exact results for sets smaller than ``k``. Identical texts have identical fingerprints.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tablecook.llm.arrays import text_slices
from tablecook.llm.columns import let, sanitize_text
from tablecook.llm.words import SHINGLE_WORDS, shingle_sets

SKETCH_SIZE = 128
_MAX_HASH = 2**63 - 1


def fingerprint(
    text_column: str = "text", k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the fingerprint of each value in a text column. Nulls and texts without words give an empty array."""

    @arrow_udf("array<bigint>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_batches = (
            shingle_sets(texts[row_slice], shingle_words)
            for row_slice in text_slices(texts)
        )
        return pa.concat_arrays(
            [
                shingles.where(shingles.positions() < k).to_lists()
                for shingles in shingle_batches
            ]
        )

    return compute_sketches(sanitize_text(text_column))


def fingerprint_documents(
    documents: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a column with the :func:`fingerprint` of ``text`` to ``documents``, without a shuffle.

    All rows, including duplicates, and all other columns are preserved. An existing ``fingerprint`` is replaced.
    """
    return documents.withColumn("fingerprint", fingerprint("text", k, shingle_words))


def union_fingerprints(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the fingerprint of the union of two shingle sets.

    For text chunks that overlap by one word less than the shingle size, this is the fingerprint of the full text.
    """
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_fingerprints(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys``, including null keys, and merge the ``fingerprint`` values as in :func:`union_fingerprints`.

    For ``k`` up to 1000, Spark keeps only the ``k`` smallest hashes per key in each task, so groups can be any size.
    """
    hashes = df.select(
        struct(*keys).alias("key"), explode_outer("fingerprint").alias("hash")
    ).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    bottom_k = hashes.withColumn("place", rank).where(col("place") <= k)
    sketches = bottom_k.groupBy("key").agg(
        sort_array(collect_list("hash")).alias("fingerprint")
    )
    return sketches.select("key.*", "fingerprint")


def _count_comparable_hashes(sketch: Column, other: Column, k: int) -> Column:
    """Count the hashes in ``sketch`` within the range covered by ``other``, where set membership is known exactly."""
    threshold = coalesce(get(other, k - 1), lit(_MAX_HASH))
    return let(
        threshold, lambda limit: size(F.filter(sketch, lambda value: value <= limit))
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity, from 0 to 1. Return 1 if both fingerprints are empty and null if either is null."""

    def compute_similarity(n_common: Column) -> Column:
        return n_common / (
            _count_comparable_hashes(left, right, k)
            + _count_comparable_hashes(right, left, k)
            - n_common
        )

    return when(left == right, 1.0).otherwise(
        let(array_size(array_intersect(left, right)), compute_similarity)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    Returns null if ``query`` is empty, or its set is so much smaller that none of its hashes fall within the range
    covered by ``reference``.
    """
    return try_divide(
        array_size(array_intersect(query, reference)),
        _count_comparable_hashes(query, reference, k),
    )


def estimate_cardinality(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles with the k-minimum values (KMV) estimator."""
    hash_space_fraction = (
        get(sketch, k - 1).cast("decimal(20, 0)") + _MAX_HASH + 2
    ).cast("double") / 2.0**64
    return coalesce((k - 1) / hash_space_fraction, array_size(sketch).cast("double"))


def fingerprint_to_hex(sketch: Column) -> Column:
    """Format a fingerprint as a hexadecimal string with 16 digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )
