"""Configure the size of the Arrow batches that Spark sends to Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tablecook.llm.arrays import CHUNK_BYTES

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the user or cluster has already configured a size.

    Each batch is copied several times off-heap, so Spark's default of 64 MB adds a few hundred megabytes per
    task. The setting is left on the session because results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, CHUNK_BYTES * 3 // 4)
