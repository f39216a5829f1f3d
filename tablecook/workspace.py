"""Workspaces for intermediate results, on shared storage that survives executor loss."""

from __future__ import annotations

import uuid
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from tablecook.errors import SettingError
from tablecook.frames import write_with_metrics
from tablecook.functions.names import quote_name, quote_literal
from tablecook.sources.paths import ScratchFolder, SharedPath


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Local sessions fall back to the warehouse."""
    if (
        location := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return SharedPath.of(spark, location)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise SettingError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return SharedPath.of(spark, spark.conf.get("spark.sql.warehouse.dir"))


class MaterializedRows(NamedTuple):
    """A materialized DataFrame and its write metrics: the row count (key ``rows``) and any custom metrics."""

    rows: DataFrame
    measures: dict


def materialize_rows(
    rows: DataFrame, folder: SharedPath, **metrics: Column
) -> MaterializedRows:
    """Write ``rows`` to Parquet and read them back to truncate lineage and give Spark accurate size statistics."""
    observed_metrics = write_with_metrics(
        rows, lambda rows: rows.write.parquet(str(folder)), **metrics
    )
    return MaterializedRows(
        rows.sparkSession.read.schema(rows.schema).parquet(str(folder)),
        observed_metrics,
    )


class Workspace:
    """A subfolder of the shared folder and a catalog database, both scoped to a single run."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.name = f"tablecook_{uuid.uuid4().hex[:12]}"
        self.root = get_shared_folder(spark) / self.name

    def folder(self, name: str) -> str:
        return str(self.root / name)

    @cached_property
    def database(self) -> str:
        """The name of the run's database, which is created on first use."""
        location = quote_literal(self.folder("warehouse"))
        self.spark.sql(f"CREATE DATABASE {quote_name(self.name)} LOCATION {location}")
        return self.name

    def keep(self, rows: DataFrame, **metrics: Column) -> MaterializedRows:
        """Materialize an intermediate result in a new workspace subfolder."""
        return materialize_rows(
            rows, self.root / f"kept-{uuid.uuid4().hex[:12]}", **metrics
        )


class ScratchSpace:
    """Context manager that stores intermediate results in the shared folder and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = ScratchFolder(get_shared_folder(spark))

    def keep(self, rows: DataFrame, **metrics: Column) -> MaterializedRows:
        return materialize_rows(
            rows, self._folder.path / f"kept-{uuid.uuid4().hex[:12]}", **metrics
        )

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()
