"""Operators that deduplicate a versioned table to the latest rows per key. Null versions sort lowest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    max_by,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tablecook.functions.names import column
from tablecook.operators.keys import (
    KEY_ROW_COUNT,
    get_top_hot_keys,
    null_safe_join,
    count_rows_per_key,
    skew_aware_left_join,
)


def get_max_versions(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the max version and row count per key, using partial aggregation before the shuffle."""
    return count_rows_per_key(df, keys, F.max(column(version_col)).alias(version_col))


def _matches_target_version(version_col: str) -> Column:
    return col(KEY_ROW_COUNT).isNotNull() & column(version_col).eqNullSafe(
        col("_wanted")
    )


def get_rows_at_versions(
    df: DataFrame, versions_df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the full rows that match their key's version in ``versions_df`` (see :func:`get_max_versions`)."""
    target_versions_df = versions_df.withColumnRenamed(version_col, "_wanted")
    return skew_aware_left_join(
        df, target_versions_df, keys, where=_matches_target_version(version_col)
    ).drop("_wanted", KEY_ROW_COUNT)


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    max_versions_df: DataFrame | None = None,
) -> DataFrame:
    """Return all rows at each key's max version, including ties and exact duplicates.

    A ranking window lets each task drop stale rows before the shuffle, but sends all ties for a key to one
    task. To avoid that skew, the max versions of hot keys are broadcast and their rows stay spread across tasks.

    :param max_versions_df: precomputed :func:`get_max_versions` output covering at least the hot keys.
        Passing it saves a scan of ``df``.
    """
    hot_keys_df = get_top_hot_keys(
        get_max_versions(df, keys, version_col)
        if max_versions_df is None
        else max_versions_df
    )
    is_cold_key = col(KEY_ROW_COUNT).isNull()
    key_columns = list(map(column, keys))
    joined_df = null_safe_join(
        df, hot_keys_df.withColumnRenamed(version_col, "_wanted"), keys, "left"
    )
    # Using a hash as the leading sort key also avoids most comparisons of long, similar keys in the window sort.
    bucket = when(is_cold_key, xxhash64(*key_columns)).otherwise(spark_partition_id())
    bucketed_df = joined_df.where(
        is_cold_key | _matches_target_version(version_col)
    ).withColumn("_place", bucket)
    rank = F.rank().over(
        Window.partitionBy("_place", *key_columns).orderBy(column(version_col).desc())
    )
    return (
        bucketed_df.withColumn("_rank", rank)
        .where("_rank = 1")
        .drop("_wanted", KEY_ROW_COUNT, "_place", "_rank")
    )


def get_rows_as_of(
    df: DataFrame, keys: Sequence[str], version_col: str, cutoff: Column
) -> DataFrame:
    """Return a point-in-time view: the rows at each key's latest version at or before ``cutoff``."""
    eligible_df = df.where(column(version_col) <= cutoff)
    return get_rows_at_versions(
        eligible_df, get_max_versions(eligible_df, keys, version_col), keys, version_col
    )


def flag_latest(
    df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    flag_col: str,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose version equals their key's max in ``reference_df``."""
    target_versions_df = get_max_versions(
        reference_df, keys, version_col
    ).withColumnRenamed(version_col, "_wanted")
    return (
        skew_aware_left_join(df, target_versions_df, keys)
        .withColumn(flag_col, _matches_target_version(version_col))
        .drop("_wanted", KEY_ROW_COUNT)
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return exactly one row per key: the first when sorted descending by the ``order_by`` columns.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles only one row per task.
    """
    window = Window.partitionBy(*map(column, keys)).orderBy(
        *(column(name).desc() for name in order_by)
    )
    return (
        df.withColumn("_place", row_number().over(window))
        .where("_place = 1")
        .drop("_place")
    )


def count_version_ties(
    df: DataFrame, keys: Sequence[str], version_col: str, value_col: str
) -> DataFrame:
    """Return ``max_version``, ``row_count``, ``rows_at_max`` and the distinct count ``values_at_max`` per key.

    Multiple rows at the max version are ties, which cooking retains; multiple values mean the tied rows
    conflict. Null counts as a distinct value. Uses a single scan with multi-stage aggregation.
    """
    key_columns = list(map(column, keys))
    value_counts_df = df.groupBy(
        *key_columns, column(version_col), column(value_col)
    ).agg(count("*").alias("_rows"))
    version_counts_df = value_counts_df.groupBy(*key_columns, column(version_col)).agg(
        F.sum("_rows").alias("_rows"), count("*").alias("_values")
    )

    def get_value_at_max_version(name: str) -> Column:
        # max_by ignores null versions. A key with only null versions has a single group, so fall back to max.
        return coalesce(max_by(name, column(version_col)), F.max(name))

    return version_counts_df.groupBy(*key_columns).agg(
        F.max(column(version_col)).alias("max_version"),
        F.sum("_rows").alias("row_count"),
        get_value_at_max_version("_rows").alias("rows_at_max"),
        get_value_at_max_version("_values").alias("values_at_max"),
    )
