"""Bucket rows by time slice and by trailing period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tablecook.functions.calendar import (
    SLICE_ANCHOR,
    SLICE_OFFSET_DAYS,
    Frequency,
    Period,
    time_slice,
    trailing_period,
)
from tablecook.functions.names import column


def aggregate_by_time_slice(
    df: DataFrame,
    time_column: str,
    sum_columns: Sequence[str],
    frequencies: Sequence[str] = tuple(Frequency),
    anchor: date = SLICE_ANCHOR,
    offset_days: int = SLICE_OFFSET_DAYS,
) -> DataFrame:
    """Return ``row_count`` and the total of each of ``sum_columns`` per ``frequency`` and time slice.

    Slices consist of whole days, so rows are pre-aggregated by day once and then rolled up into slices.
    """
    event_time = column(time_column)
    sums = [F.sum(column(name)).alias(name) for name in sum_columns]
    daily_totals = (
        df.where(event_time.isNotNull())
        .groupBy(event_time.cast("date").alias("day"))
        .agg(count("*").alias("row_count"), *sums)
    )

    def build_slice_struct(frequency: str) -> Column:
        bounds = time_slice(col("day"), frequency, anchor, offset_days)
        return bounds.withField("frequency", lit(str(frequency)))

    sliced = daily_totals.select(
        "*", inline(array(*map(build_slice_struct, frequencies)))
    )
    # Cast back to the daily type, since a second sum would widen decimal precision again.
    totals = [
        F.sum(column(field.name)).cast(field.dataType).alias(field.name)
        for field in daily_totals.schema[1:]
    ]
    return sliced.groupBy("frequency", "slice_start", "slice_end").agg(*totals)


def explode_trailing_periods(
    df: DataFrame,
    time_column: str,
    as_of: date,
    frequencies: Sequence[str] = tuple(Frequency),
) -> DataFrame:
    """Emit each row once per matching trailing period, with ``frequency``, ``period_start`` and ``period_end``."""
    event_time = column(time_column)
    periods = {
        str(frequency): trailing_period(frequency, as_of) for frequency in frequencies
    }
    period_structs = (
        struct(
            lit(name).alias("frequency"),
            lit(period.start).alias("period_start"),
            lit(period.end).alias("period_end"),
        )
        for name, period in periods.items()
    )
    # A single range filter spanning all periods can be pushed down to the scan.
    span = Period(
        min(period.start for period in periods.values()),
        max(period.end for period in periods.values()),
    )
    exploded = df.where(span.holds(event_time)).select(
        "*", inline(array(*period_structs))
    )
    return exploded.where(
        (event_time >= col("period_start")) & (event_time < col("period_end"))
    )
