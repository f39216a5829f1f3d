"""Bounded sampling for models and indexes that are fitted in a single process."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, xxhash64


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the smallest hashes, in hash order, regardless of partitioning.

    Rows are prefiltered by a hash threshold; otherwise every task would send its own ``max_rows`` rows.
    """
    normalized_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    distinct_count = df.agg(approx_count_distinct(normalized_hash)).first()[0]
    return (
        df.where(normalized_hash <= 2 * max_rows / max(distinct_count, 1))
        .distinct()
        .orderBy(normalized_hash)
        .limit(max_rows)
    )
