"""Manage external ORC tables in the session catalog."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, when
from pyspark.sql.types import StructType

from tablecook.errors import SettingError
from tablecook.functions.names import (
    NULL_PARTITION,
    percent_decode,
    quote_name,
    quote_literal,
)
from tablecook.sources.definition import Partition
from tablecook.sources.paths import SharedPath

_create_database_lock = threading.Lock()


@dataclass(frozen=True)
class TableName:
    """The qualified name of a catalog table or view. ``str()`` returns the quoted SQL identifier."""

    database: str
    table: str

    def __str__(self) -> str:
        return quote_name(self.database, self.table)

    @classmethod
    def parse(cls, identifier: str) -> TableName:
        database, _, table = identifier.replace("`", "").rpartition(".")
        return cls(database or "default", table)


def get_table_details(spark: SparkSession, name: TableName) -> dict[str, str]:
    """Return catalog metadata such as ``Type`` and ``Location``, or an empty dict if the table does not exist."""
    if not spark.catalog.tableExists(str(name)):
        return {}
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }


def check_replaceable(spark: SparkSession, name: TableName) -> None:
    """Raise if ``name`` is a view or a managed table. Dropping a managed table would delete its files."""
    table_type = get_table_details(spark, name).get("Type", "EXTERNAL")
    if table_type != "EXTERNAL":
        raise SettingError(
            f"{name} exists and is of type {table_type}; only external tables are replaced"
        )


def register_table(
    spark: SparkSession,
    name: TableName,
    path: SharedPath,
    schema: StructType,
    partition_by: Sequence[str],
) -> None:
    """Drop and recreate an external table at ``path``, then recover its partitions."""
    check_replaceable(spark, name)
    with _create_database_lock:
        if not spark.catalog.databaseExists(quote_name(name.database)):
            db_location = quote_literal(
                str(path.parent / f"{name.database.lower()}.db")
            )
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_name(name.database)} LOCATION {db_location}"
            )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING ORC {partition_clause} LOCATION {quote_literal(str(path))}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(str(name))


def refresh_table(spark: SparkSession, name: TableName, partitioned: bool) -> None:
    """Sync a table's metadata with its files, adding new partitions and dropping stale ones."""
    spark.sql(
        f"MSCK REPAIR TABLE {name} SYNC PARTITIONS"
        if partitioned
        else f"REFRESH TABLE {name}"
    )


def update_partitions(
    spark: SparkSession,
    name: TableName,
    partition_by: Sequence[str],
    added: Mapping[Partition, SharedPath],
    dropped: Iterable[Partition],
) -> None:
    """Add and drop only the given partitions, so that the cost scales with the change rather than the table size."""

    def to_spec(partition: Partition) -> str:
        values = (
            "NULL" if value is None else quote_literal(value) for value in partition
        )
        return f"PARTITION ({', '.join(f'{quote_name(col)} = {value}' for col, value in zip(partition_by, values))})"

    if drop_specs := ", ".join(map(to_spec, dropped)):
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {drop_specs}")
    if add_specs := " ".join(
        f"{to_spec(part)} LOCATION {quote_literal(str(path))}"
        for part, path in added.items()
    ):
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {add_specs}")
    spark.catalog.refreshTable(str(name))


def get_registered_partitions(
    spark: SparkSession, name: TableName, partition_column: str
) -> DataFrame:
    """Return the registered partition values, as strings, of a table with a single partition column."""
    value = regexp_extract("partition", r"(?s)=(.*)", 1)
    partitions_df = spark.sql(f"SHOW PARTITIONS {name}")
    return partitions_df.select(
        when(value != NULL_PARTITION, percent_decode(value)).alias(partition_column)
    )
