"""Helpers to build inputs and compare results."""

import math
import os
import re
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import assert_true, rand, spark_partition_id

from tablecook.plans.cooking import FeedLayout
from tablecook.sources.catalog import CatalogColumn

# Maps Spark type names to their DuckDB equivalents.
_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


class Stopped(Exception):
    """Raised to simulate a process crashing mid-operation."""


def get_data_dir(name="sf0.01"):
    return Path(os.environ["TEST_DATA_DIR"]) / name


def data_folders():
    """Return the sample data directory and, if present, its variant with added nulls and duplicates."""
    return [get_data_dir(), *filter(Path.is_dir, [get_data_dir("odd")])]


def run_sql(sql, data_dir):
    """Return a DuckDB relation for ``sql`` over the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        if re.search(rf"\b{table_path.stem}\b", sql):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
    return connection.sql(sql)


def _normalize_nan(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def to_multiset(rows):
    """Convert a DataFrame or a list of tuples to a multiset, treating NaN values as equal."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_normalize_nan, row)) for row in rows)


def assert_rows_equal(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert (
        actual == expected
    ), f"unexpected: {actual - expected}\nmissing: {expected - actual}"


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that the schema and rows match the DuckDB result of ``sql``, with a small tolerance for doubles."""
    relation = run_sql(sql, data_dir)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in result_df.dtypes
    ]
    assert actual_schema == [
        (name, str(dtype)) for name, dtype in zip(relation.columns, relation.types)
    ]

    actual = to_multiset(result_df)
    expected = to_multiset(relation.fetchall())

    def sort_rows(rows):
        return sorted(
            rows.elements(),
            key=lambda row: repr([v for v in row if not isinstance(v, float)]),
        )

    def to_approx_row(row):
        return tuple(
            pytest.approx(v, rel=1e-11) if isinstance(v, float) else v for v in row
        )

    assert sort_rows(actual - expected) == list(
        map(to_approx_row, sort_rows(expected - actual))
    )


def inject_task_failure(df):
    """Return ``df`` with a filter that fails any task that evaluates its rows."""
    return df.repartition(1).where(
        assert_true(rand() < spark_partition_id(), "made to fail").isNull()
    )


def expect_injected_failure():
    return pytest.raises(Exception, match="made to fail")


def parse_layout(columns, **options):
    """Build a ``FeedLayout`` from a schema string such as ``"id int, name varchar"``, preserving field order."""
    fields = (column.split() for column in columns.split(","))
    catalog = tuple(
        CatalogColumn(name, ordinal, dtype)
        for ordinal, (name, dtype) in enumerate(fields, start=1)
    )
    return FeedLayout(catalog, **options)


def write_lines(path, lines, modified=None):
    """Write a text file, replacing ``|`` with the raw field delimiter."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(line.replace("|", "☺") + "\n" for line in lines), encoding="utf-8"
    )
    if modified is not None:
        os.utime(path, (modified, modified))


def data_files(directory):
    """Map each file that Spark would read under ``directory`` to its modification time."""
    files = (
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def plan_of(frame):
    """Return the physical plan as a string. After an action on ``frame``, this is the final adaptive (AQE) plan."""
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
