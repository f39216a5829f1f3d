"""Running totals per time slice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from tablecook.functions.calendar import time_slice
from tablecook.functions.names import column
from tablecook.sources.paths import ScratchFolder
from tablecook.sources.stored import StoredTable
from tablecook.streaming.batches import (
    SLICE_MONTH,
    MicroBatch,
    StreamRunConfig,
    materialize_batch,
)


def maintain_slice_totals(
    changes: DataFrame,
    folder: str,
    keys: Sequence[str],
    time_column: str,
    amounts: Sequence[str],
    run: StreamRunConfig,
    frequency: str = "monthly",
) -> StreamingQuery:
    """Maintain the ``row_count``, the sums of ``amounts`` and the latest event time per key and time slice.

    Changes can arrive arbitrarily late, so a watermark cannot be used to expire state. The table in ``folder`` is the
    only state: each micro-batch's totals are merged into the affected month partitions and committed with the batch
    ID, which makes replays idempotent.
    """
    event_time = column(time_column)
    last_time_column = f"last_{time_column}"
    group_keys = [*keys, "slice_start", "slice_end", SLICE_MONTH]
    table = StoredTable(changes.sparkSession, folder, [SLICE_MONTH])

    def aggregate(df: DataFrame) -> DataFrame:
        sums = (F.sum(column(name)).alias(name) for name in ("row_count", *amounts))
        return df.groupBy(*map(column, group_keys)).agg(
            *sums, F.max(column(last_time_column)).alias(last_time_column)
        )

    def upsert_batch(batch: MicroBatch) -> None:
        if batch.is_in(table):
            return
        with ScratchFolder(table.history) as scratch:
            batch_df = materialize_batch(table.spark, aggregate(batch.rows), scratch)
            table.rewrite_keys(
                batch_df,
                group_keys,
                lambda df: aggregate(df.unionByName(batch_df)),
                batch.progress,
            )

    sliced_df = changes.where(event_time.isNotNull()).select(
        "*", inline(array(time_slice(event_time, frequency)))
    )
    month = trunc(col("slice_start").cast("date"), "month")
    increments_df = sliced_df.withColumns(
        {SLICE_MONTH: month, "row_count": lit(1), last_time_column: event_time}
    )
    increments_df = increments_df.select(
        *map(column, [*group_keys, "row_count", *amounts, last_time_column])
    )
    table.create(aggregate(increments_df).schema)
    return run.for_each_batch(increments_df, upsert_batch)
