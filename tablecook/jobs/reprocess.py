"""Handle late-arriving data by reloading only the trailing period of a partitioned table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from tablecook.errors import SettingError
from tablecook.functions.calendar import trailing_period
from tablecook.functions.names import column
from tablecook.sources.definition import Partition
from tablecook.sources.stored import StoredTable


def reprocess_period(
    source_df: DataFrame,
    target: StoredTable,
    time_column: str,
    frequency: str,
    as_of: date,
) -> None:
    """Replace the target's rows in the trailing period with the source's, in a single commit.

    The target must be partitioned by the start date of each row's day, month or similar interval. Partitions
    outside the period are untouched, and partitions left empty are dropped. If a partition extends beyond the
    period, such as a monthly partition in a daily run, its rows outside the period are preserved.

    :param source_df: must have the target's columns, including the partition column.
    """
    period = trailing_period(frequency, as_of)
    partition_column = _get_date_partition_column(target)
    in_period = column(time_column).isNotNull() & period.holds(column(time_column))
    incoming_df = source_df.where(in_period)

    # Of the partitions that start before the period, only the latest can overlap it.
    rewrite_start = period.start
    partition_starts = (
        date.fromisoformat(value) for (value,) in target.partitions() if value
    )
    if previous_start := max(
        (start for start in partition_starts if start < period.start), default=None
    ):
        overlap_df = target.read([(previous_start,)]).where(in_period)
        if not overlap_df.unionByName(
            incoming_df.where(column(partition_column) == previous_start)
        ).isEmpty():
            rewrite_start = previous_start

    def should_rewrite(partition: Partition) -> bool:
        (value,) = partition
        return (
            value is not None
            and rewrite_start <= date.fromisoformat(value) < period.end
        )

    target.rewrite(
        lambda existing_df: existing_df.where(~in_period).unionByName(incoming_df),
        should_rewrite,
    )


def _get_date_partition_column(target: StoredTable) -> str:
    definition = target.definition()
    if not definition or [
        definition.schema[name].dataType for name in definition.partition_by
    ] != [DateType()]:
        raise SettingError(f"{target} must be partitioned by one date column")
    return definition.partition_by[0]
