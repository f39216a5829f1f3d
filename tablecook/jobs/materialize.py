"""Materialize a view as an ORC table, refreshed in full or by reporting period."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField

from tablecook.errors import SchemaMismatchError
from tablecook.frames import collect_distinct_values
from tablecook.functions.names import column, partition_text, quote_name
from tablecook.sources.definition import TableDefinition
from tablecook.sources.metastore import TableName
from tablecook.sources.stored import StoredTable

# The table (in the view's database) and column that list the reporting periods still open to changes.
OPEN_PERIODS_TABLE = "current_reporting_period"
OPEN_PERIOD_COLUMN = "reportingperiod"


def get_open_periods(periods_df: DataFrame) -> list[str]:
    """Return the distinct open periods, excluding nulls and empty strings."""
    distinct_values = collect_distinct_values(periods_df, OPEN_PERIOD_COLUMN)
    return [period for period in map(partition_text, distinct_values) if period]


def materialize_view(
    spark: SparkSession,
    database: str,
    view: str,
    partition_column: str | None = None,
    destination: str | None = None,
    *,
    backfill: bool = False,
    root: str | None = None,
) -> StoredTable:
    """Create or refresh the table that materializes a view. On failure, its rows are left unchanged.

    Without a partition column, the whole table is overwritten. With one, only the periods listed in the
    database's ``current_reporting_period`` are overwritten. An open period with no rows in the view is
    cleared, and the files of closed periods are left untouched.

    :param destination: the target table name. Defaults to ``m_<view>``.
    :param backfill: also load closed periods that have no rows in the table.
    :param root: a new table is stored in ``root/database/table``. Defaults to the database's location.
    """
    view_df = spark.table(quote_name(database, view))
    expected = TableDefinition.of(
        view_df.schema, [partition_column] if partition_column else []
    )
    table = _resolve_destination(
        spark, TableName(database, destination or f"m_{view}"), expected, root
    )
    _check_columns(table, expected)
    if not partition_column:
        table.replace(view_df)
        return table

    partition_field = expected.schema[expected.partition_by[0]]
    open_periods = get_open_periods(
        spark.table(quote_name(database, OPEN_PERIODS_TABLE))
    )
    needs_refresh = _in_partitions(partition_field, open_periods)
    if backfill:
        populated_periods = [
            value
            for (value,), folder in table.partitions().items()
            if (table.path / folder).extent().size
        ]
        needs_refresh |= ~_in_partitions(partition_field, populated_periods)
    table.stage(view_df.where(needs_refresh)).replace_partitions(
        clear=[(value,) for value in open_periods]
    )
    return table


def _resolve_destination(
    spark: SparkSession, name: TableName, definition: TableDefinition, root: str | None
) -> StoredTable:
    if spark.catalog.tableExists(str(name)):
        return StoredTable.from_catalog(spark, name)
    database_path = (
        f"{root}/{name.database}"
        if root
        else spark.catalog.getDatabase(quote_name(name.database)).locationUri
    )
    return StoredTable(
        spark, f"{database_path}/{name.table.lower()}", definition.partition_by, name
    )


def _check_columns(table: StoredTable, expected: TableDefinition) -> None:
    def normalize_definition(definition: TableDefinition) -> tuple:
        types = {field.name.lower(): field.dataType for field in definition.schema}
        return types, [name.lower() for name in definition.partition_by]

    existing = table.definition()
    if existing and normalize_definition(existing) != normalize_definition(expected):
        raise SchemaMismatchError(
            f"{table} is {existing.schema.simpleString()} partitioned by {list(existing.partition_by)}, but "
            f"the view gives {expected.schema.simpleString()} partitioned by {list(expected.partition_by)}"
        )


def _in_partitions(
    partition_field: StructField, values: Iterable[str | None]
) -> Column:
    """Build a predicate matching these partitions. Literals allow predicate pushdown to the view's scans."""
    values, col = list(values), column(partition_field.name)
    is_null = (
        col.isNull() | (col == "")
        if isinstance(partition_field.dataType, StringType)
        else col.isNull()
    )
    in_values = col.isin(
        [
            lit(value).cast(partition_field.dataType)
            for value in values
            if value is not None
        ]
    )
    return (is_null | in_values) if None in values else (col.isNotNull() & in_values)
