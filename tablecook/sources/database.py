"""JDBC source and sink for relational database tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablecook.errors import SchemaMismatchError
from tablecook.functions.names import column, find_name, require_name
from tablecook.sources.connection import ColumnType, Connection, Database
from tablecook.sources.shares import find_partition_predicates, sql_literal
from tablecook.sources.staging import staged_keys, staged_rows


class DatabaseTable:
    """An existing database table or view. ``name`` must be valid in the database's SQL dialect."""

    def __init__(self, spark: SparkSession, database: Database, name: str) -> None:
        self.spark = spark
        self.database = database
        self.name = name

    def __str__(self) -> str:
        return self.name

    @property
    def schema(self) -> StructType:
        return self.read().schema

    def read(
        self,
        columns: Sequence[str] | None = None,
        condition: str | None = None,
        split_column: str | None = None,
        readers: int = 1,
    ) -> DataFrame:
        """Read the table into a DataFrame.

        :param columns: the columns to select, matched case-insensitively. Defaults to all columns.
        :param condition: a predicate in the database's SQL dialect, pushed down to the database.
        :param split_column: the column used to partition the read across ``readers`` connections.
        """
        with self.database.transaction(self.spark) as conn:
            types = conn.columns(self.name)
            names = [require_name(name, types, "column") for name in columns or types]
            subquery = (
                f"(SELECT * FROM {self.name} WHERE {condition or '1 = 1'}) source_rows"
            )
            predicates = None
            if split_column and readers > 1:
                split_col = require_name(split_column, types, "split column")
                predicates = find_partition_predicates(
                    conn, subquery, conn.quote(split_col), types[split_col], readers
                )
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": str(self.database.batch_size),
        }
        properties = {**options, **self.database.properties}
        df = self.spark.read.jdbc(
            self.database.url, subquery, predicates=predicates, properties=properties
        )
        return df.select(*map(column, names)).toDF(*(columns or names))

    def count(self) -> int:
        with self.database.transaction(self.spark) as conn:
            return int(conn.first_row(f"SELECT COUNT(*) FROM {self.name}")[0])

    def increment(
        self, check_column: str, watermark: str | None, condition: str | None
    ) -> tuple[str, str | None]:
        """Return a predicate for the rows above ``watermark``, and the new watermark that is its upper bound.

        Parallel readers start at different times. Without an upper bound, a row committed in between could
        advance the watermark past rows that an earlier reader did not see.
        """
        with self.database.transaction(self.spark) as conn:
            types = conn.columns(self.name)
            name = require_name(check_column, types, "check column")
            quoted_col = conn.quote(name)
            predicates = [f"({condition or '1 = 1'})"]
            if watermark is not None:
                predicates.append(
                    f"{quoted_col} > {sql_literal(watermark, types[name])}"
                )
            (max_value,) = conn.first_row(
                f"SELECT MAX({quoted_col}) FROM {self.name} WHERE {' AND '.join(predicates)}"
            )
        upper_bound = (
            f"{quoted_col} <= {sql_literal(max_value, types[name])} OR "
            if max_value is not None
            else ""
        )
        return (
            " AND ".join([*predicates, f"({upper_bound}{quoted_col} IS NULL)"]),
            max_value,
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` in one transaction, matching columns by name. The schema is preserved."""
        return self.replace_slice({}, rows)

    def replace_slice(self, key: Mapping[str, object], rows: DataFrame) -> int:
        """Delete the rows matching every value in ``key`` and insert ``rows``, in one transaction."""
        rows = self._conform(rows)
        with staged_rows(
            self.database, rows
        ) as staging_table, self.database.transaction(self.spark) as conn:
            self._delete(conn, key)
            return self._insert(conn, rows.columns, staging_table)

    def delete_slice(self, key: Mapping[str, object]) -> None:
        """Delete the rows matching every value in ``key``."""
        with self.database.transaction(self.spark) as conn:
            self._delete(conn, key)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        retained_keys_df: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` on ``keys``. The input must have one row per key.

        :param retained_keys_df: if given, the keys to retain besides those in ``rows``; all others are deleted.
        """
        spark = self.spark
        database = self.database
        types = self._column_types()
        rows = self._conform(rows)
        key_types = {
            name: types[name]
            for name in (require_name(key, rows.columns, "key column") for key in keys)
        }
        with ExitStack() as stack:
            staging_table = stack.enter_context(staged_rows(database, rows))
            if retained_keys_df is None:
                upsert_keys = stack.enter_context(
                    staged_keys(spark, database, key_types, staging_table)
                )
                delete_predicates = upsert_keys.tests(self.name)
            else:
                retained_table = stack.enter_context(
                    staged_rows(database, self._conform(retained_keys_df))
                )
                retained_keys = stack.enter_context(
                    staged_keys(spark, database, key_types, retained_table)
                )
                delete_predicates = [
                    f"NOT ({' OR '.join(retained_keys.tests(self.name)) or '1 = 0'})"
                ]
            with database.transaction(spark) as conn:
                for predicate in delete_predicates:
                    conn.execute(f"DELETE FROM {self.name} WHERE {predicate}")
                self._insert(conn, rows.columns, staging_table)

    def _column_types(self) -> dict[str, ColumnType]:
        with self.database.transaction(self.spark) as conn:
            return conn.columns(self.name)

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Rename the columns of ``rows`` to match the table's casing."""
        types = self._column_types()
        unknown_columns = [
            name for name in rows.columns if find_name(name, types) is None
        ]
        if unknown_columns:
            raise SchemaMismatchError(
                f"{self} has no column {', '.join(unknown_columns)}"
            )
        return rows.select(
            *(
                column(name).alias(find_name(name, types), metadata={})
                for name in rows.columns
            )
        )

    def _delete(self, conn: Connection, key: Mapping[str, object]) -> None:
        types, predicates = conn.columns(self.name), {}
        for name, value in key.items():
            quoted_col = conn.quote(require_name(name, types, "column"))
            predicates[f"{quoted_col} = ?"] = value
            if isinstance(value, str):
                # SQL equality ignores trailing spaces, but LIKE does not.
                predicates[f"{quoted_col} LIKE ?"] = re.sub(r"[%\[\\]", "_", value)
        conn.execute(
            f"DELETE FROM {self.name} WHERE {' AND '.join(predicates) or '1 = 1'}",
            list(predicates.values()),
        )

    def _insert(
        self, conn: Connection, columns: Sequence[str], staging_table: str
    ) -> int:
        column_list = ", ".join(map(conn.quote, columns))
        return conn.execute(
            f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM {staging_table}"
        )
