"""Audits that compare two states of a table to find what loads changed or missed.

Comparisons are exact. Null equals null and NaN equals NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_union,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    get,
    last,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from tablecook.frames import collect_distinct_values
from tablecook.functions.names import column
from tablecook.operators.keys import anti_join
from tablecook.operators.versions import flag_latest


def reconcile_slices(
    lake_df: DataFrame, target_df: DataFrame, slice_columns: Sequence[str]
) -> DataFrame:
    """Return ``matched_rows``, ``lake_only_rows``, ``target_only_rows`` and ``in_sync`` for each slice.

    Duplicates are counted. Both sides are aggregated per distinct row to avoid a many-to-many join on duplicates.
    """
    combined_df = lake_df.withColumn("_in_lake", lit(True)).unionByName(
        target_df.withColumn("_in_lake", lit(False))
    )
    row_counts = combined_df.groupBy(*map(column, lake_df.columns)).agg(
        count_if("_in_lake").alias("_lake"), count_if(~col("_in_lake")).alias("_target")
    )
    matched = least("_lake", "_target")
    return row_counts.groupBy(*map(column, slice_columns)).agg(
        F.sum(matched).alias("matched_rows"),
        F.sum(col("_lake") - matched).alias("lake_only_rows"),
        F.sum(col("_target") - matched).alias("target_only_rows"),
        bool_and(col("_lake") == col("_target")).alias("in_sync"),
    )


def find_missed_changes(
    source_df: DataFrame,
    landed_df: DataFrame,
    row_id_col: str,
    keys: Sequence[str],
    version_col: str,
    was_visible: Column,
    initial_watermark: Column,
) -> DataFrame:
    """Return the source rows that incremental loads missed, with ``reason`` and ``is_latest`` columns.

    The reason is ``pending`` if the last run could not see the row, ``no_version`` if its version is null or not
    above the initial watermark, and otherwise ``late``, meaning it arrived after the watermark had passed its
    version. The cooked table is incorrect if a missed row is the latest for its key.

    :param was_visible: whether a source row was visible to the last run.
    """
    has_version = coalesce(column(version_col) > initial_watermark, lit(False))
    reason = (
        when(~was_visible, "pending").when(~has_version, "no_version").otherwise("late")
    )
    classified_df = source_df.select(
        *map(column, [row_id_col, *keys, version_col]), reason.alias("reason")
    )
    return flag_latest(
        anti_join(classified_df, landed_df, [row_id_col]),
        source_df,
        keys,
        version_col,
        "is_latest",
    )


def diff_snapshots(
    snapshots: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` in each full snapshot relative to the previous one.

    A key has changed if its set of distinct rows differs. Most rows are unchanged between snapshots, so each
    distinct row is shuffled with its set of snapshot dates, and only keys are shuffled after that.

    :param date_col: the date column that identifies each snapshot. The result also has ``previous_<date_col>``.
    """
    dates = lit(collect_distinct_values(snapshots, date_col)).cast("array<date>")
    key_columns = list(map(column, keys))
    presence_df = snapshots.groupBy(
        *(column(name) for name in snapshots.columns if name != date_col)
    ).agg(
        collect_set(array_position(dates, column(date_col)).cast("int")).alias(
            "_seen_in"
        )
    )
    seen_in = col("_seen_in")
    snapshot_index = col("_copy")
    indices_to_compare = array_union(
        seen_in, transform(seen_in, lambda index: index + 1)
    )
    in_current = array_contains(seen_in, snapshot_index)
    in_previous = array_contains(seen_in, snapshot_index - 1)
    changes_df = (
        presence_df.select(
            *key_columns, seen_in, explode(indices_to_compare).alias("_copy")
        )
        .where(snapshot_index.between(2, size(dates)))
        .groupBy(snapshot_index, *key_columns)
        .agg(
            when(~bool_or(in_previous), "added")
            .when(~bool_or(in_current), "removed")
            .when(bool_or(in_current != in_previous), "changed")
            .alias("change_kind")
        )
    )
    return changes_df.dropna(subset="change_kind").select(
        get(dates, snapshot_index - 1).alias(date_col),
        *key_columns,
        get(dates, snapshot_index - 2).alias(f"previous_{date_col}"),
        "change_kind",
    )


def compute_merge_stats(
    snapshots: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Compute statistics for upserting the snapshots into an empty table in date order, without running the merge.

    For each snapshot, counts the keys that are ``inserted``, ``updated``, ``unchanged``, ``rejected`` as duplicates,
    or ``absent`` (in the serving table but not the snapshot). ``serving_rows`` is the row count after the merge.
    """
    values = struct(*(column(name) for name in snapshots.columns if name != date_col))
    incoming_df = snapshots.groupBy(*map(column, keys), column(date_col)).agg(
        when(count("*") == 1, first(values)).alias("_accepted")
    )
    # Each key now has one row per snapshot, however many duplicates it had.
    preceding_window = (
        Window.partitionBy(*map(column, keys))
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_df = incoming_df.withColumn(
        "_served", last("_accepted", ignorenulls=True).over(preceding_window)
    )
    accepted = col("_accepted")
    existing = col("_served")
    snapshot_stats = history_df.groupBy(column(date_col)).agg(
        count_if(accepted.isNotNull() & existing.isNull()).alias("inserted"),
        count_if(accepted != existing).alias("updated"),
        count_if(accepted == existing).alias("unchanged"),
        count_if(accepted.isNull()).alias("rejected"),
        count(existing).alias("_returning"),
    )
    # An unpartitioned window is safe here because there is only one row per snapshot.
    serving_rows = F.sum("inserted").over(Window.orderBy(date_col))
    absent = serving_rows - col("inserted") - col("_returning")
    return snapshot_stats.withColumns(
        {"absent": absent, "serving_rows": serving_rows}
    ).drop("_returning")
