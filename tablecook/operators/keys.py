"""Join, skew handling and upsert helpers. Key comparisons are null-safe throughout the library."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tablecook.errors import SettingError
from tablecook.functions.names import column, quote_name

# Name of the column that holds the row count per key.
KEY_ROW_COUNT = "_key_rows"
HEAVY_KEY_ROWS = 50_000
MAX_BROADCAST_KEYS = 10_000


def is_hot_key(row_count: int | Column) -> bool | Column:
    """Return whether a key with this many rows is too large for a single task."""
    return row_count > HEAVY_KEY_ROWS


def can_broadcast(key_count: int) -> bool:
    """Return whether ``key_count`` is within the broadcast limit."""
    return key_count <= MAX_BROADCAST_KEYS


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``.

    ``right`` should have one row per key. Adaptive query execution (AQE) then splits a hot key in ``left``
    across tasks, and broadcasts ``right`` if its runtime size allows.
    """
    if not keys:
        raise SettingError("at least one key column is needed")
    right_aliases = {key: f"_other_key_{index}" for index, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quote_name(key)} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(join_condition), how
    ).drop(*right_aliases.values())


def get_top_hot_keys(weighed: DataFrame) -> DataFrame:
    """Return the top hot keys by :data:`KEY_ROW_COUNT`, capped at the broadcast limit and marked for broadcast."""
    hot_keys = weighed.where(is_hot_key(col(KEY_ROW_COUNT)))
    return broadcast(hot_keys.orderBy(desc(KEY_ROW_COUNT)).limit(MAX_BROADCAST_KEYS))


def skew_aware_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    where: Column | None = None,
    weighed: DataFrame | None = None,
) -> DataFrame:
    """Left join to ``lookup``, which has one row per key, keeping partitions balanced despite key skew.

    Lookup rows for up to :data:`MAX_BROADCAST_KEYS` of the hottest keys are broadcast. Rows matched that way
    need no further lookup, so the shuffle join for the remaining keys spreads them across partitions.

    :param where: filter on the joined rows. For hot keys, it is applied before the shuffle.
    :param weighed: lookup rows for candidate hot keys, with :data:`KEY_ROW_COUNT`; defaults to ``lookup``.
    """
    key_columns = list(map(column, keys))
    left_columns = list(map(column, rows.columns))
    lookup_values = struct(
        *(column(name) for name in lookup.columns if name not in keys)
    )
    predicate = lit(True) if where is None else where
    is_cold_key = col("_heavy").isNull()

    broadcast_lookup = get_top_hot_keys(lookup if weighed is None else weighed).select(
        *key_columns, lookup_values.alias("_heavy")
    )
    broadcast_joined = (
        null_safe_join(rows, broadcast_lookup, keys, "left")
        .select("*", "_heavy.*")
        .where(is_cold_key | predicate)
    )

    # Using a hash as the first join key also avoids most comparisons of long, similar keys during the sort.
    key_hash = xxhash64(*key_columns)
    salted = broadcast_joined.select(
        *left_columns,
        "_heavy",
        when(is_cold_key, key_hash).otherwise(spark_partition_id()).alias("_place"),
    )
    shuffle_lookup = lookup.select(
        key_hash.alias("_place"), *key_columns, lookup_values.alias("_light")
    )
    joined = null_safe_join(salted, shuffle_lookup, ["_place", *keys], "left")
    return (
        joined.withColumn("_found", coalesce("_heavy", "_light"))
        .select(*left_columns, "_found.*")
        .where(predicate)
    )


def salted_inner_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join, salting each key according to its output size.

    AQE cannot handle this kind of skew because it only measures a join's inputs.
    """
    right_counts = count_rows_per_key(other, keys).withColumnRenamed(
        KEY_ROW_COUNT, "_partners"
    )
    key_stats = null_safe_join(
        count_rows_per_key(rows, keys), right_counts, keys, "inner"
    )
    salt_count = least(
        ceil(col(KEY_ROW_COUNT) / HEAVY_KEY_ROWS * col("_partners")), col(KEY_ROW_COUNT)
    ).alias("_splits")
    key_stats = key_stats.select(
        *map(column, keys),
        salt_count,
        greatest(KEY_ROW_COUNT, "_partners").alias(KEY_ROW_COUNT),
    )
    salt = pmod(xxhash64(*map(column, rows.columns)), col("_splits"))
    salted_left = skew_aware_left_join(
        rows, key_stats, keys, where=col("_splits").isNotNull()
    ).withColumn("_split", salt)
    replicated_right = skew_aware_left_join(other, key_stats, keys).withColumn(
        "_split", expr("explode(sequence(0, _splits - 1))")
    )
    return null_safe_join(
        salted_left, replicated_right, [*keys, "_split"], "inner"
    ).drop("_split", "_splits", KEY_ROW_COUNT)


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return null_safe_join(rows, other.select(*map(column, keys)), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return null_safe_join(rows, other.select(*map(column, keys)), keys, "left_anti")


def count_rows_per_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key, with :data:`KEY_ROW_COUNT` and any additional ``aggregates``."""
    return rows.groupBy(*map(column, keys)).agg(
        *aggregates, count("*").alias(KEY_ROW_COUNT)
    )


def upsert_rows(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    retained_keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``current``, replacing rows with matching keys and inserting the rest.

    :param retained_keys: if given, keep only the current rows with these keys. Must not overlap ``incoming``.
    """
    retained_rows = (
        anti_join(current, incoming, keys)
        if retained_keys is None
        else semi_join(current, retained_keys, keys)
    )
    return retained_rows.unionByName(incoming)
