"""Shared streaming helpers for starting queries and detecting replayed micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablecook.errors import SettingError
from tablecook.sources.paths import SharedPath
from tablecook.sources.stored import StoredTable
from tablecook.workspace import materialize_rows

# Partition columns for time-slice tables, which limit how much data each batch touches.
SLICE_MONTH = "slice_month"
SLICE_DAY = "slice_day"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. On restart, Spark replays the last one with the same batch ID and the same rows."""

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def label(self) -> str:
        return f"{self.stream_id}-{self.number:06d}"

    @property
    def progress(self) -> dict[str, object]:
        """The table properties to commit with this batch's rows."""
        return {"stream_id": self.stream_id, "batch_number": self.number}

    def is_in(self, table: StoredTable) -> bool:
        """Return whether this batch is already committed to ``table``. Raises if another writer populated it."""
        definition = table.definition()
        properties = definition.properties if definition else {}
        if properties.get("stream_id") == self.stream_id:
            return properties["batch_number"] >= self.number
        if definition and not table.read().isEmpty():
            raise SettingError(
                f"{table} was not filled from this checkpoint; its rows would be doubled"
            )
        return False


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint and trigger settings for a streaming job.

    :param checkpoint: a folder on shared storage, unique to the job. A restarted job resumes from it.
    :param every: the trigger interval for a long-running job, such as ``"1 minute"``. By default the job
        processes all available data and stops.
    """

    checkpoint: str
    every: str | None = None

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[MicroBatch], None]
    ) -> StreamingQuery:
        """Start the streaming query and call ``handler`` on each micro-batch."""
        spark = stream.sparkSession

        def on_batch(df: DataFrame, batch_id: int) -> None:
            handler(
                MicroBatch(
                    df,
                    batch_id,
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                )
            )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(on_batch)
            .trigger(**trigger)
            .start(checkpointLocation=self.checkpoint)
        )


def materialize_batch(
    spark: SparkSession, df: DataFrame, scratch: SharedPath
) -> DataFrame:
    """Write a batch to ``scratch`` once and read it back through ``spark`` for reuse in later steps."""
    materialize_rows(df, scratch)
    return spark.read.schema(df.schema).parquet(str(scratch))
