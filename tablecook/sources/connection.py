"""Direct JDBC connections for operations that Spark's JDBC source does not support: transactions, deletes and DDL."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tablecook.errors import DatabaseError

# java.sql.Types codes for numeric, date/time and character types.
_JDBC_TYPES = {
    -15: "NCHAR",
    -9: "NVARCHAR",
    -6: "TINYINT",
    -5: "BIGINT",
    1: "CHAR",
    2: "NUMERIC",
    3: "DECIMAL",
    4: "INTEGER",
    5: "SMALLINT",
    6: "FLOAT",
    7: "REAL",
    8: "DOUBLE",
    12: "VARCHAR",
    91: "DATE",
    93: "TIMESTAMP",
}
# Databases report at least this length for unbounded text columns.
_UNLIMITED = 2**30 - 1


class ColumnType(NamedTuple):
    """A column's type: its JDBC ``name``, such as VARCHAR, and its database-specific ``declared`` type."""

    name: str
    declared: str

    @property
    def is_text(self) -> bool:
        return self.name.endswith("CHAR")


class Connection:
    """An open JDBC transaction for statements and small queries. Bulk data is transferred by Spark tasks."""

    def __init__(self, jdbc: Any) -> None:
        self._jdbc = jdbc
        self._quote = jdbc.getMetaData().getIdentifierQuoteString().strip()

    def quote(self, name: str) -> str:
        """Quote a column name for this database, so that reserved words and spaces are safe."""
        return self._quote + name.replace(self._quote, self._quote * 2) + self._quote

    def execute(self, sql: str, params: Sequence[object] = ()) -> int:
        """Execute a statement, binding ``params`` to its ``?`` placeholders, and return the affected row count."""
        with closing(self._jdbc.prepareStatement(sql)) as statement:
            for index, value in enumerate(params, start=1):
                statement.setObject(index, value)
            return statement.executeUpdate()

    def rows(self, sql: str) -> list[list[str | None]]:
        """Fetch all rows of a query as strings. Intended for small results such as bounds and counts, not bulk data."""
        with closing(self._jdbc.createStatement()) as statement:
            result_set, rows = statement.executeQuery(sql), []
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append([result_set.getString(index) for index in column_indexes])
            return rows

    def first_row(self, sql: str) -> list[str | None] | None:
        """Fetch the result of a single-row query, or None if it is empty."""
        return next(iter(self.rows(sql)), None)

    def columns(self, table: str) -> dict[str, ColumnType]:
        """Return the column names and types of a table or view, in order."""
        with closing(self._jdbc.createStatement()) as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            column_indexes = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnLabel(index): self._column_type(metadata, index)
                for index in column_indexes
            }

    def _column_type(self, metadata: Any, index: int) -> ColumnType:
        declared = metadata.getColumnTypeName(index).upper().removesuffix(" IDENTITY")
        size = metadata.getPrecision(index)
        if declared.endswith(("CHAR", "CHAR2", "BINARY")) and 0 < size < _UNLIMITED:
            declared += f"({size})"
        elif declared in ("DECIMAL", "NUMERIC") and size:
            declared += f"({size}, {metadata.getScale(index)})"
        return ColumnType(
            _JDBC_TYPES.get(metadata.getColumnType(index), "OTHER"), declared
        )


@dataclass(frozen=True)
class Database:
    """Connection settings for a relational database. The URL and properties are never printed.

    :param properties: JDBC connection properties, such as ``user`` and ``password``.
    :param max_writers: maximum number of connections that insert concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_writers: int = 16
    batch_size: int = 10_000

    def redact(self, message: str) -> str:
        """Mask the URL and passwords in ``message``, since JDBC errors often include them."""
        passwords = [
            value
            for key, value in self.properties.items()
            if "password" in key.lower() and value
        ]
        for secret in (self.url, *passwords):
            message = message.replace(secret, "***")
        return message

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Connection]:
        """Yield a connection that commits when the block succeeds and rolls back on error."""
        properties = getattr(spark._jvm, "java.util.Properties")()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        driver_manager = getattr(spark._jvm, "java.sql.DriverManager")
        try:
            with closing(driver_manager.getConnection(self.url, properties)) as jdbc:
                jdbc.setAutoCommit(False)
                try:
                    yield Connection(jdbc)
                    jdbc.commit()
                except BaseException:
                    jdbc.rollback()
                    raise
        except Py4JJavaError as error:
            raise DatabaseError(self.redact(error.java_exception.toString())) from None
