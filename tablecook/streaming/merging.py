"""Streaming merge of source snapshots into a serving table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tablecook.functions.names import column, find_name
from tablecook.operators.keys import (
    KEY_ROW_COUNT,
    count_rows_per_key,
    semi_join,
    anti_join,
)
from tablecook.operators.repeats import split_repeats
from tablecook.operators.versions import deduplicate_by_key
from tablecook.sources.paths import ScratchFolder
from tablecook.sources.rejects import RejectsTable
from tablecook.sources.stored import StoredTable
from tablecook.streaming.batches import MicroBatch, StreamRunConfig, materialize_batch

_BATCH_NUMBER = "_batch_number"


def _get_newly_rejected(
    df: DataFrame, snapshot_key: Sequence[str], batch: MicroBatch
) -> DataFrame:
    """Filter duplicate-key rows to those from this batch, plus earlier rows whose key was unique until now."""
    is_new = col(_BATCH_NUMBER) == batch.number
    previously_unique = count_rows_per_key(df.where(~is_new), snapshot_key).where(
        col(KEY_ROW_COUNT) == 1
    )
    return (
        df.where(is_new)
        .union(semi_join(df.where(~is_new), previously_unique, snapshot_key))
        .drop(_BATCH_NUMBER)
    )


def merge_snapshot_stream(
    snapshots: DataFrame,
    serving: StoredTable,
    keys: Sequence[str],
    date_col: str,
    run_config: StreamRunConfig,
) -> StreamingQuery:
    """Upsert each key's row from the latest snapshot in which that key appears exactly once.

    Snapshots may arrive out of order, several at a time, or split across batches. Serving rows retain their
    ``date_col``, so an older snapshot never overwrites a newer one and replays are idempotent.

    Rows with duplicate keys within a snapshot go to ``<serving folder>.rejected``. If the duplicate arrives in a later
    batch, the key falls back to an older snapshot, so all received rows are retained in ``<serving folder>.copies``.
    """
    spark = serving.spark
    snapshot_key = [*keys, date_col]
    rejects = RejectsTable.beside(spark, serving.path)
    key_partitions = [name for name in serving.partition_by if find_name(name, keys)]
    archive = StoredTable(spark, f"{serving.path}.copies", key_partitions)

    def process_batch(batch: MicroBatch) -> None:
        with ScratchFolder(serving.history) as scratch:
            batch_df = materialize_batch(spark, batch.rows, scratch / "rows")
            if not batch.is_in(archive):
                archive.stage(
                    batch_df.withColumn(_BATCH_NUMBER, lit(batch.number))
                ).noting(batch.progress).append()
            batch_keys = batch_df.select(*map(column, keys)).distinct()
            history_df = semi_join(
                archive.read(archive.partitions_of(batch_df)), batch_keys, keys
            )
            split = split_repeats(
                materialize_batch(spark, history_df, scratch / "known"),
                snapshot_key,
                scratch / "repeated",
            )
            rejects.set_aside(
                _get_newly_rejected(split.rejected, snapshot_key, batch), batch.label
            )

            def merge_latest(existing_df: DataFrame) -> DataFrame:
                valid_df = anti_join(existing_df, split.keys, snapshot_key)
                return deduplicate_by_key(
                    valid_df.unionByName(split.accepted.drop(_BATCH_NUMBER)),
                    keys,
                    [date_col],
                )

            serving.rewrite_keys(batch_df, keys, merge_latest)

    serving.create(snapshots.schema)
    return run_config.for_each_batch(snapshots, process_batch)
