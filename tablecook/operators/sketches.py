"""Approximate statistics for sizing and tuning loads. Tasks shuffle small, mergeable sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    to_json,
    trunc,
    when,
    xxhash64,
)

from tablecook.functions.calendar import seconds_between
from tablecook.functions.names import column
from tablecook.functions.text import RAW_SEPARATOR, split_fields

# 2**14 HyperLogLog buckets give a standard error of 0.8 percent.
_LOG2_BUCKETS = 14
# Pre-merge the per-task frequent-items sketches in this many groups to avoid merging them all in one task.
_MERGE_GROUPS = 256

# Maximum run time before an activity is stopped.
ACTIVITY_TIMEOUT = timedelta(hours=15)


def estimate_key_growth(
    df: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return ``row_count`` and estimated distinct ``month_keys`` and ``keys_so_far`` per ``month_start``."""
    # xxhash64 skips nulls, so also hash a null indicator for each key column.
    key_hash = xxhash64(*map(column, keys), *(column(name).isNull() for name in keys))
    monthly_sketches = df.groupBy(
        trunc(column(time_column).cast("date"), "month").alias("month_start")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(key_hash, _LOG2_BUCKETS).alias("sketch"),
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        "row_count",
        hll_sketch_estimate("sketch").alias("month_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def find_hot_keys(
    df: DataFrame, keys_by_kind: Mapping[str, Sequence[str]], share: float = 0.02
) -> DataFrame:
    """Find keys frequent enough to skew a shuffle, in a single pass that shuffles sketches instead of keys.

    Returns ``key_kind``, the key columns (null if not part of that kind) and ``estimated_rows``. Every key
    with at least ``share`` of the rows is returned, and none with less than half that. These bounds are
    guaranteed because the frequent-items sketch is sized for an error below ``share / 8``.

    :param keys_by_kind: maps each ``key_kind`` to its key columns.
    """
    key_names = dict.fromkeys(name for names in keys_by_kind.values() for name in names)
    key_schema = df.select(*map(column, key_names)).schema
    candidate_count = math.ceil(2 / share)
    max_items_tracked = math.ceil(32 / share)
    key_structs = (
        struct(
            lit(kind).alias("key_kind"),
            to_json(struct(*map(column, names))).alias("key"),
        )
        for kind, names in keys_by_kind.items()
    )
    partial_sketches = (
        df.select(
            inline(array(*key_structs)),
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("key_kind", "merge_group")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(key, {max_items_tracked})").alias("sketch"),
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {candidate_count})"
    )
    merged = partial_sketches.groupBy("key_kind").agg(
        F.sum("total").alias("total"), top_k.alias("top")
    )
    return (
        merged.select("key_kind", "total", inline("top"))
        .where(col("count") >= 0.75 * share * col("total"))
        .select("key_kind", from_json("item", key_schema).alias("key"), "count")
        .select("key_kind", "key.*", col("count").alias("estimated_rows"))
    )


def profile_fields(
    lines: DataFrame, by: Sequence[str] = (), separator: str = RAW_SEPARATOR
) -> DataFrame:
    """Profile raw lines by ``field_no``: present and non-empty counts, maximum length and estimated cardinality.

    Requires no catalog. Useful for choosing the key and partition columns of a new feed.
    """
    fields = lines.select(
        *by,
        posexplode(split_fields(col("line_text"), separator)).alias("place", "text"),
    )
    return fields.groupBy(*by, (col("place") + 1).alias("field_no")).agg(
        count("*").alias("present_count"),
        count_if(col("text") != "").alias("filled_count"),
        F.max(length("text")).alias("max_length"),
        hll_sketch_estimate(
            hll_sketch_agg(_hash_if_non_empty("text"), _LOG2_BUCKETS)
        ).alias("distinct_estimate"),
    )


def _hash_if_non_empty(column_name: str) -> Column:
    return when(col(column_name) != "", xxhash64(column_name))


def summarize_activity_durations(
    attempts: DataFrame, timeout: timedelta = ACTIVITY_TIMEOUT
) -> DataFrame:
    """Return attempt and timeout counts and approximate p50 and p95 durations per job and activity."""
    seconds = floor(seconds_between(col("started_at"), col("ended_at"))).cast("long")
    finished_attempts = attempts.where(col("ended_at") >= col("started_at"))
    durations = finished_attempts.select(
        "attempt_id", "job_name", "activity", seconds.alias("seconds")
    ).distinct()
    quantiles = percentile_approx("seconds", [0.5, 0.95], 1_000)
    return durations.groupBy("job_name", "activity").agg(
        count("*").alias("attempt_count"),
        count_if(col("seconds") >= timeout.total_seconds()).alias("timeout_count"),
        quantiles[0].alias("p50_seconds"),
        quantiles[1].alias("p95_seconds"),
    )
