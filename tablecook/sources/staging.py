"""Staging tables in a relational database, and the SQL that matches their keys against a target table.

Spark's JDBC writer commits per task, so it is never used to write to a live table. Tasks write to a staging
table unique to the run, and a single database transaction then moves the rows into the target.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id, when

from tablecook.errors import DatabaseError
from tablecook.sources.connection import ColumnType, Database

log = logging.getLogger(__name__)

MAX_STAGING_ATTEMPTS = 3


@contextmanager
def _temp_table(spark: SparkSession, database: Database) -> Iterator[str]:
    """Yield a unique table name, and drop the table created under that name on exit."""
    name = f"staging_{uuid.uuid4().hex[:16]}"
    try:
        yield name
    finally:
        try:
            with database.transaction(spark) as conn:
                conn.execute(f"DROP TABLE {name}")
        except DatabaseError as error:
            log.warning("could not drop %s: %s", name, error)


@contextmanager
def staged_rows(database: Database, rows: DataFrame) -> Iterator[str]:
    """Write ``rows`` exactly once to a new staging table and yield its name.

    If an executor is lost after a task commits, the retried task inserts duplicates. Each task tags its first
    row with its partition ID so that this can be detected, in which case staging is retried in a new table.
    """
    spark = rows.sparkSession
    # The low 33 bits of this ID are the row index within the partition.
    is_first = monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    writer = rows.withColumn(
        "first_of_task", when(is_first, spark_partition_id())
    ).write
    writer.options(batchsize=database.batch_size, numPartitions=database.max_writers)
    for _ in range(MAX_STAGING_ATTEMPTS):
        with _temp_table(spark, database) as staging:
            writer.jdbc(database.url, staging, properties=dict(database.properties))
            with database.transaction(spark) as conn:
                marker = conn.quote("first_of_task")
                commits, tasks = conn.first_row(
                    f"SELECT COUNT({marker}), COUNT(DISTINCT {marker}) FROM {staging}"
                )
            if commits == tasks:
                yield staging
                return
        log.warning("a task has staged its rows twice; staging again")
    raise DatabaseError("could not stage the rows exactly once")


@dataclass(frozen=True)
class StagedKeys:
    """An indexed table of keys, using the target's column types, for exact and null-safe key matching.

    ``a = b OR (a IS NULL AND b IS NULL)`` would make the database compare every pair of rows. Instead, each
    null pattern that occurs among the keys gets its own predicate made of plain equalities.

    :param columns: the quoted key column names, mapped to their types.
    :param null_patterns: per-column null flags for each distinct pattern in the keys.
    """

    name: str
    columns: Mapping[str, ColumnType]
    null_patterns: list[list[bool]]

    def tests(self, target: str) -> list[str]:
        """Return one SQL predicate per null pattern. A ``target`` row matches one if its key is staged, else none."""
        return [self._test(target, pattern) for pattern in self.null_patterns]

    def _test(self, target: str, pattern: list[bool]) -> str:
        null_checks, join_conditions = [], []
        for (name, column_type), is_null in zip(self.columns.items(), pattern):
            target_col = f"{target}.{name}"
            staged_col = f"staged.{name}"
            null_checks.append(
                f"{target_col} IS NULL" if is_null else f"{target_col} IS NOT NULL"
            )
            join_conditions.append(
                f"{staged_col} IS NULL" if is_null else f"{staged_col} = {target_col}"
            )
            if column_type.is_text and not is_null:
                # SQL equality ignores trailing spaces, so append a character to make them significant.
                join_conditions.append(
                    f"{{fn CONCAT({staged_col}, '.')}} = {{fn CONCAT({target_col}, '.')}}"
                )
        exists = f"EXISTS (SELECT 1 FROM {self.name} staged WHERE {' AND '.join(join_conditions)})"
        return f"({' AND '.join(null_checks)} AND {exists})"


@contextmanager
def staged_keys(
    spark: SparkSession,
    database: Database,
    key_types: Mapping[str, ColumnType],
    staging: str,
) -> Iterator[StagedKeys]:
    """Copy a staging table's keys to an indexed temp table. Spark stages text as LOBs, which cannot be indexed."""
    with _temp_table(spark, database) as name:
        with database.transaction(spark) as conn:
            columns = {
                conn.quote(key): column_type for key, column_type in key_types.items()
            }
            column_list = ", ".join(columns)
            conn.execute(
                f"CREATE TABLE {name} ({', '.join(f'{key} {columns[key].declared}' for key in columns)})"
            )
            conn.execute(f"INSERT INTO {name} SELECT {column_list} FROM {staging}")
            conn.execute(f"CREATE INDEX {name}_key ON {name} ({column_list})")
            null_flags = ", ".join(
                f"CASE WHEN {key} IS NULL THEN 1 ELSE 0 END" for key in columns
            )
            patterns = conn.rows(f"SELECT DISTINCT {null_flags} FROM {name}")
        yield StagedKeys(
            name, columns, [[flag == "1" for flag in pattern] for pattern in patterns]
        )
