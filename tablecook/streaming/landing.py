"""Streaming ingestion of source changes into a raw change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablecook.sources.raw import (
    FORMAT_FILES,
    WATERMARKS_FILE,
    RawFolder,
    write_raw_files,
)
from tablecook.streaming.batches import MicroBatch, StreamRunConfig


def land_changes(
    changes: DataFrame, raw_folder: str, run_config: StreamRunConfig
) -> StreamingQuery:
    """Append every row of a stream to a raw change log, exactly once.

    Each batch is written as one run in the log, with the batch ID as its watermark. The watermark does not depend
    on the data, so late rows and rows without a version, which an incremental extract would miss, are included.
    """
    raw = RawFolder(changes.sparkSession, raw_folder)

    def process_batch(batch: MicroBatch) -> None:
        base_version = raw.settle()
        watermarks = raw.marks_to_continue_from()
        source = f"stream.{batch.stream_id}"
        if int(watermarks.by_source.get(source, -1)) >= batch.number:
            return
        with raw.begin() as txn:
            row_count = write_raw_files(
                batch.rows, txn.files, watermarks.next_run_folder
            )["rows"]
            watermarks.after_run(source, str(batch.number), row_count).save(txn.files)
            txn.publish(
                [*FORMAT_FILES, watermarks.next_run_folder, WATERMARKS_FILE],
                base_version,
            )

    return run_config.for_each_batch(changes, process_batch)
