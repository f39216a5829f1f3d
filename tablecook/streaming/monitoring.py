"""Streaming jobs that monitor the run log.

Duplicate log rows can arrive any number of times and arbitrarily late, so no watermark could safely expire the
deduplication state. That state lives in stored tables rather than Spark's state store, which would also shuffle
all duplicates of a row to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower
from pyspark.sql.streaming import StreamingQuery

from tablecook.operators.keys import semi_join, anti_join
from tablecook.operators.runlog import SLICE_KEY, get_slice_states
from tablecook.sources.definition import Partition
from tablecook.sources.paths import ScratchFolder
from tablecook.sources.stored import StoredTable
from tablecook.streaming.batches import (
    SLICE_DAY,
    MicroBatch,
    StreamRunConfig,
    materialize_batch,
)

# Partition column of the alerts table: the date on which the attempt ended.
ALERT_DAY = "alert_day"


def _append_new_attempts(
    table: StoredTable, attempts: DataFrame, partitions: set[Partition]
) -> None:
    """Deduplicate ``attempts`` and append those not already in ``table``, so replaying a batch is a no-op."""
    staged = table.stage(
        anti_join(attempts.distinct(), table.read(partitions), ["attempt_id"])
    )
    if staged.count:
        staged.append()
    else:
        staged.change.discard()


def raise_failure_alerts(
    attempts: DataFrame, folder: str, run_config: StreamRunConfig
) -> StreamingQuery:
    """Append exactly one row to the table in ``folder`` for each attempt that ended in an execution failure.

    Alerts are partitioned by day, and each batch checks for duplicates only in the affected partitions.
    """
    alerts_table = StoredTable(attempts.sparkSession, folder, [ALERT_DAY])
    failures = attempts.where(
        col("ended_at").isNotNull() & (lower("status") == "failedexecution")
    )
    alert_columns = [
        "attempt_id",
        "factory_id",
        "job_name",
        "activity",
        "dataset",
        "slice_start",
        "slice_end",
    ]
    alerts_df = failures.select(
        *alert_columns, "error_message", col("ended_at").alias("alerted_for")
    )
    alerts_df = alerts_df.withColumn(ALERT_DAY, col("alerted_for").cast("date"))
    alerts_table.create(alerts_df.schema)

    def process_batch(batch: MicroBatch) -> None:
        _append_new_attempts(
            alerts_table, batch.rows, alerts_table.partitions_of(batch.rows)
        )

    return run_config.for_each_batch(alerts_df, process_batch)


def maintain_slice_states(
    attempts: DataFrame, folder: str, run_config: StreamRunConfig
) -> StreamingQuery:
    """Maintain one row per slice with the state, ID and error of its latest attempt, and its ``attempt_count``.

    Attempt history is stored in ``<folder>.attempts``. Both tables are partitioned by slice start date. Each
    batch reads only the affected partitions and recomputes only the slices that it contains.
    """
    spark = attempts.sparkSession
    states_table, attempts_table = (
        StoredTable(spark, path, [SLICE_DAY]) for path in (folder, f"{folder}.attempts")
    )
    day = col("slice_start").cast("date").alias(SLICE_DAY)
    input_df = attempts.select(
        *SLICE_KEY,
        "attempt_id",
        "job_name",
        "started_at",
        "slice_state",
        "error_message",
        day,
    )

    def compute_states(df: DataFrame) -> DataFrame:
        return get_slice_states(df).drop("job_name").select("*", day)

    def process_batch(batch: MicroBatch) -> None:
        with ScratchFolder(states_table.history) as scratch:
            batch_df = materialize_batch(
                spark, batch.rows.distinct(), scratch / "arrived"
            )
            partitions = attempts_table.partitions_of(batch_df)
            _append_new_attempts(attempts_table, batch_df, partitions)
            history_df = semi_join(
                attempts_table.read(partitions),
                batch_df.select(SLICE_KEY).distinct(),
                SLICE_KEY,
            )
            updates_df = materialize_batch(
                spark, compute_states(history_df), scratch / "changed"
            )
            states_table.upsert(updates_df, [*SLICE_KEY, SLICE_DAY], within=partitions)

    attempts_table.create(input_df.schema)
    states_table.create(compute_states(attempts_table.read([])).schema)
    return run_config.for_each_batch(input_df, process_batch)
