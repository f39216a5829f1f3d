"""Quarantine storage for rows that a job rejected, so they can be inspected instead of being dropped."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablecook.sources.paths import SharedPath
from tablecook.sources.stored import StoredTable


class RejectsTable:
    """A stored table of rejected rows, with one ``rejected_in`` partition per run or batch.

    Writes are idempotent: a rerun overwrites its own partition, so no row is stored twice.
    """

    def __init__(self, spark: SparkSession, path: str | SharedPath) -> None:
        self._table = StoredTable(spark, path, partition_by=["rejected_in"])

    @classmethod
    def beside(cls, spark: SparkSession, folder: str | SharedPath) -> RejectsTable:
        """Return the rejects table at ``<folder>.rejected`` for the job that writes ``folder``."""
        return cls(spark, f"{SharedPath.of(spark, folder)}.rejected")

    def set_aside(self, df: DataFrame, label: str) -> int:
        """Overwrite only the ``label`` partition with ``df`` and return the row count."""
        return self.set_aside_labelled(
            df.withColumn("rejected_in", lit(label)), [label]
        )

    def set_aside_labelled(self, df: DataFrame, labels: Iterable[str | None]) -> int:
        """Like :meth:`set_aside`, for several ``labels`` at once. Each row carries its label in ``rejected_in``."""
        staged = self._table.stage(df, redefine=True)
        return staged.replace_partitions(clear=[(label,) for label in labels])

    def read(self, label: str | None = None) -> DataFrame:
        """Read the rows rejected under ``label``, or all rejected rows if no label is given."""
        return self._table.read([(label,)] if label else None)
