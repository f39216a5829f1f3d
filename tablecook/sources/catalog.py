"""Column catalogs: the names, positions and source types of the columns in a table's raw files.

A catalog is stored as headerless delimited text with the seven fields of :data:`CATALOG_SCHEMA`.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, monotonically_increasing_id, struct
from pyspark.sql.types import DecimalType, StructType

from tablecook.frames import collect_control_rows
from tablecook.functions.text import RAW_SEPARATOR
from tablecook.sources.delimited import delimited_reader, delimited_writer
from tablecook.sources.paths import SharedPath
from tablecook.sources.publishing import TransactionalFolder

CATALOG_SCHEMA = {
    "table_name": "string",
    "column_name": "string",
    "ordinal_position": "int",
    "is_nullable": "string",
    "data_type": "string",
    "column_precision": "int",
    "column_scale": "int",
}

# Maps each Spark type to its catalog source type, precision and scale. Unlisted types default to text.
_SOURCE_TYPES = {
    "boolean": ("bit", None, None),
    "byte": ("smallint", 5, 0),
    "short": ("smallint", 5, 0),
    "integer": ("int", 10, 0),
    "long": ("bigint", 19, 0),
    "float": ("real", 24, None),
    "double": ("float", 53, None),
    "date": ("date", 0, None),
    "timestamp": ("datetime2", 6, None),
    "timestamp_ntz": ("datetime2", 6, None),
    "binary": ("varbinary", -1, None),
}
_TEXT_TYPE = ("nvarchar", -1, None)

DECIMAL_TYPES = ("decimal", "numeric")
# Default precision and scale for decimals whose catalog row declares none. Cook jobs can override it.
DEFAULT_PRECISION_SCALE = (38, 10)


class CatalogColumn(NamedTuple):
    """One row of a table's catalog. ``ordinal`` is the field's 1-based position in a headerless line."""

    name: str
    ordinal: int
    data_type: str
    precision: int | None = None
    scale: int | None = None
    is_nullable: str = "YES"

    def with_digits(
        self, fallback: tuple[int, int] = DEFAULT_PRECISION_SCALE
    ) -> CatalogColumn:
        """Return this column, with the fallback precision and scale if it is a decimal that lacks valid ones."""
        is_valid = (
            self.precision
            and self.scale is not None
            and 0 <= self.scale <= self.precision <= 38
        )
        if is_valid or self.data_type not in DECIMAL_TYPES:
            return self
        return self._replace(precision=fallback[0], scale=fallback[1])


def describe_schema(schema: StructType) -> tuple[CatalogColumn, ...]:
    """Derive catalog columns from a Spark schema, for sources that have no data dictionary."""
    columns = []
    for ordinal, field in enumerate(schema, start=1):
        spark_type = field.dataType
        if isinstance(spark_type, DecimalType):
            source_type = ("decimal", spark_type.precision, spark_type.scale)
        else:
            source_type = _SOURCE_TYPES.get(spark_type.typeName(), _TEXT_TYPE)
        columns.append(
            CatalogColumn(
                field.name, ordinal, *source_type, "YES" if field.nullable else "NO"
            )
        )
    return tuple(columns)


def renumber_ordinals(columns: Iterable[CatalogColumn]) -> tuple[CatalogColumn, ...]:
    """Return the columns in the given order, with their ordinals renumbered from 1."""
    return tuple(
        column._replace(ordinal=ordinal)
        for ordinal, column in enumerate(columns, start=1)
    )


def _filter_by_tables(catalog: DataFrame, table_names: Iterable[str]) -> DataFrame:
    return catalog.where(
        lower("table_name").isin([name.lower() for name in table_names])
    )


def prefetch_catalog(catalog: DataFrame, table_names: Iterable[str]) -> DataFrame:
    """Fetch the ``catalog`` rows for the given tables up front, so that per-table lookups trigger no Spark job."""
    return catalog.sparkSession.createDataFrame(
        _filter_by_tables(catalog, table_names).toArrow(), catalog.schema
    )


def get_catalog_columns(
    catalog: DataFrame, *table_names: str
) -> tuple[CatalogColumn, ...]:
    """Return the columns that ``catalog`` lists under any of a table's names, ignoring case.

    Columns are sorted by ``row_no`` if the catalog has that column, otherwise by ``ordinal_position``.
    """
    columns_df = _filter_by_tables(catalog, table_names).select(
        "row_no" if "row_no" in catalog.columns else "ordinal_position",
        struct(
            "column_name",
            "ordinal_position",
            "data_type",
            col("column_precision").try_cast("int"),
            col("column_scale").try_cast("int"),
            "is_nullable",
        ),
    )
    rows = sorted(
        collect_control_rows(columns_df, "columns of one table"),
        key=lambda row: (row[0], row[1][0]),
    )
    return tuple(dict.fromkeys(CatalogColumn(*fields) for _, fields in rows))


def write_catalog(catalog: DataFrame, folder: str) -> None:
    """Overwrite the catalog files in ``folder`` with ``catalog``, which may cover any number of tables."""
    target = TransactionalFolder(SharedPath.of(catalog.sparkSession, folder))
    with target.begin() as transaction:
        delimited_writer(catalog.select(*CATALOG_SCHEMA), RAW_SEPARATOR).csv(
            str(transaction.files)
        )
        transaction.publish()


def write_table_catalog(
    spark: SparkSession, table_name: str, columns: Iterable[CatalogColumn], folder: str
) -> None:
    """Overwrite the catalog files in ``folder`` with a single small file describing one table."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=RAW_SEPARATOR, lineterminator="\n").writerows(
        (table_name, name, ordinal, is_nullable, data_type, precision, scale)
        for name, ordinal, data_type, precision, scale, is_nullable in columns
    )
    with TransactionalFolder(SharedPath.of(spark, folder)).begin() as transaction:
        (transaction.files / "columns.txt").write_text(buffer.getvalue())
        transaction.publish()


def read_catalog(
    spark: SparkSession, folder: str, separator: str = RAW_SEPARATOR
) -> DataFrame:
    """Read the catalog files in ``folder``, adding a ``row_no`` column that sorts in file order.

    A missing folder yields no rows. A precision or scale that is empty or the string ``null`` is read as null.
    """
    source = TransactionalFolder(SharedPath.of(spark, folder))
    source.settle()
    string_schema = ", ".join(f"{name} STRING" for name in CATALOG_SCHEMA)
    reader = delimited_reader(spark, string_schema, separator, line_breaks=True)
    raw_df = reader.csv([str(source.path)] if source.path.exists() else [])
    return raw_df.select(
        struct("_metadata.file_name", monotonically_increasing_id()).alias("row_no"),
        *(
            col(name).try_cast(sql_type).alias(name)
            for name, sql_type in CATALOG_SCHEMA.items()
        ),
    )
