"""Shared CLI helpers for resolving tables, looking up database connections and printing results."""

from __future__ import annotations

import csv
import sys
import tomllib
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablecook.errors import SettingError
from tablecook.functions.names import column, find_name
from tablecook.jobs.runner import RunReport
from tablecook.operators.dictionary import build_data_dictionary
from tablecook.sources.connection import Database
from tablecook.sources.database import DatabaseTable
from tablecook.sources.metastore import TableName
from tablecook.sources.stored import StoredTable
from tablecook.sources.tables import Source, Target, read_source

TABLE_ARGUMENT_HELP = (
    "A table is SERVER:NAME for a database in the connections file, a path with a slash for a stored table "
    "(ORC, or Parquet if it ends in .parquet), or DATABASE.NAME for a table of Spark's catalog."
)

AddCommand = Callable[..., ArgumentParser]


@dataclass(frozen=True, repr=False)
class Context:
    """The Spark session and database connection settings for one CLI invocation.

    Passwords are read from a file to keep them out of process lists and scheduler logs.
    """

    spark: SparkSession
    servers: Mapping[str, Mapping[str, object]]

    @classmethod
    def of(cls, spark: SparkSession, connections_file: str | None) -> Context:
        return cls(
            spark,
            (
                tomllib.loads(Path(connections_file).read_text())
                if connections_file
                else {}
            ),
        )

    def database(self, server: str, db_name: str | None = None) -> Database:
        """Return the connection for ``server``, substituting ``db_name`` for ``{database}`` in its URL."""
        section = find_name(server, self.servers)
        if section is None:
            raise SettingError(f"the connections file has no section [{server}]")
        settings = dict(self.servers[section])
        db_name = db_name or settings.get("database", "")
        url = str(settings.pop("url")).replace("{database}", str(db_name))
        write_options = {
            key: settings.pop(key)
            for key in ("max_writers", "batch_size")
            if key in settings
        }
        properties = {
            key: str(value) for key, value in settings.items() if key != "database"
        }
        return Database(url, properties, **write_options)

    def target(self, table: str, partition_by: Sequence[str] = ()) -> Target:
        if "/" in table:
            return StoredTable(self.spark, table, partition_by)
        server, separator, table_name = table.partition(":")
        if separator:
            return DatabaseTable(self.spark, self.database(server), table_name)
        return StoredTable.from_catalog(self.spark, TableName.parse(table))

    def source(self, table: str) -> Source:
        if "/" in table:
            is_parquet = table.rstrip("/").endswith(".parquet")
            return (
                self.spark.read.parquet(table)
                if is_parquet
                else StoredTable(self.spark, table).read()
            )
        return (
            self.target(table)
            if ":" in table
            else self.spark.table(str(TableName.parse(table)))
        )

    def rows(self, table: str) -> DataFrame:
        return read_source(self.source(table))

    def dictionary(self, location: str, database: str | None = None) -> DataFrame:
        """Load a data dictionary from a server (given as ``SERVER:``) or from a table that stores one."""
        if not location.endswith(":"):
            return self.rows(location)
        db = self.database(location.removesuffix(":"), database)
        return build_data_dictionary(
            lambda view: DatabaseTable(
                self.spark, db, f"INFORMATION_SCHEMA.{view}"
            ).read()
        )


def add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="store the rows here as ORC instead of printing them",
    )


def write_or_print(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        StoredTable(df.sparkSession, output_path).rebuild(df)
    else:
        print_rows(df.orderBy(*map(column, df.columns)))


def print_rows(df: DataFrame) -> None:
    """Print all rows as untruncated TSV with a header, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def print_report(report: RunReport) -> int:
    """Print a run's outcomes and totals, and return the failure count."""
    report.outcomes.show(report.tried, truncate=False)
    print(report)
    return report.failed
