"""Gap detection for time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lead, lit, struct

from tablecook.operators.keys import null_safe_join


def find_interval_gaps(
    intervals: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    is_covering: Column,
) -> DataFrame:
    """Return each key's maximal gaps (``gap_start``, ``gap_end``) in the intervals matching ``is_covering``.

    The search is limited to the overall span of all the key's intervals. Ends are exclusive, intervals may
    overlap, and those that do not end after they start are ignored.

    Uses a sweep line over the points where coverage changes. Shared boundaries of adjacent intervals cancel
    out during aggregation, and the running sum is partitioned by day so that no task sorts an entire key.
    """
    intervals = intervals.where(col(end_column) > col(start_column))
    spans = intervals.groupBy(*keys).agg(
        F.min(start_column).alias(start_column), F.max(end_column).alias(end_column)
    )

    def explode_boundaries(df: DataFrame, weight: int) -> DataFrame:
        boundaries = ((start_column, weight), (end_column, -weight))
        events = (
            struct(col(name).alias("at"), lit(delta).alias("step"))
            for name, delta in boundaries
        )
        return df.select(*keys, inline(array(*events)))

    # The span has weight -1 and each covering interval +1, so the running sum is negative exactly in gaps.
    coverage_changes = (
        explode_boundaries(intervals.where(is_covering), 1)
        .unionByName(explode_boundaries(spans, -1))
        .groupBy(*keys, "at")
        .agg(F.sum("step").alias("step"))
        .where(col("step") != 0)
        .withColumn("day", col("at").cast("date"))
    )
    key_window = Window.partitionBy(*keys).orderBy("day")
    daily_totals = coverage_changes.groupBy(*keys, "day").agg(
        F.sum("step").alias("net"), F.min("at").alias("first")
    )
    daily_offsets = daily_totals.select(
        *keys,
        "day",
        (F.sum("net").over(key_window) - col("net")).alias("sum_before"),
        lead("first").over(key_window).alias("next_after"),
    )
    day_window = Window.partitionBy(*keys, "day").orderBy("at")
    segments = null_safe_join(
        coverage_changes, daily_offsets, [*keys, "day"], "inner"
    ).select(
        *keys,
        col("at").alias("gap_start"),
        coalesce(lead("at").over(day_window), "next_after").alias("gap_end"),
        (col("sum_before") + F.sum("step").over(day_window)).alias("coverage"),
    )
    return segments.where(col("coverage") < 0).drop("coverage")
