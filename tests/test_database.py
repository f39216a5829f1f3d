from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import coalesce, count, expr, lit, spark_partition_id

from tablecook.errors import DatabaseError, SchemaMismatchError
from tablecook.sources.connection import Database
from tablecook.sources.database import DatabaseTable
from tablecook.sources.shares import build_partition_predicates
from tests.support import (
    assert_rows_equal,
    inject_task_failure,
    expect_injected_failure,
    plan_of,
)


def count_staging_tables(spark, table):
    system_catalog = DatabaseTable(spark, table.database, "sys.systables")
    return system_catalog.read(["tablename"], "tablename LIKE 'STAGING%'").count()


@pytest.mark.parametrize(
    ("spark_type", "sql_type", "value"),
    [
        (
            "STRING",
            "VARCHAR(20)",
            lambda n: ["", " ", "it's", "Ü"][n] if n < 4 else f"{n * 7919:x}",
        ),
        ("BIGINT", "BIGINT", lambda n: (n - 40) * 10**17),
        ("DECIMAL(9, 2)", "DECIMAL(9, 2)", lambda n: Decimal(n) / 100),
        ("DOUBLE", "DOUBLE", lambda n: n * 1e200),
        ("DATE", "DATE", lambda n: date(2024, 1, 1) + timedelta(days=n)),
        (
            "TIMESTAMP_NTZ",
            "TIMESTAMP",
            lambda n: datetime(2024, 3, 10) + timedelta(minutes=7 * n, microseconds=n),
        ),
        (
            "TIMESTAMP_NTZ",
            "TIMESTAMP",
            lambda n: datetime(2024 if n else 1900, 1, 1, microsecond=n),
        ),
        ("DOUBLE", "DOUBLE", lambda n: 10.0 ** (n - 40)),
    ],
)
def test_partitioned_read_is_balanced_and_reads_each_row_once(
    frame, database_table, spark_type, sql_type, value
):
    rows = [(value(n),) for n in range(80)] * 2 + [(None,)] * 3
    table = database_table(
        "t", f'"select" {sql_type}', frame(f"`select` {spark_type}", rows)
    )
    df = table.read(split_column="SELECT", readers=4)
    assert_rows_equal(df, rows)
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 50


def test_frequent_nulls_get_a_dedicated_partition(frame, database_table):
    table = database_table(
        "t", "n INT", frame("n INT", [(n,) for n in range(60)] + [(None,)] * 30)
    )
    counts_df = (
        table.read(split_column="n", readers=4)
        .groupBy(spark_partition_id())
        .agg(count("n"), count("*"))
    )
    assert sorted(row[1:] for row in counts_df.collect()) == [
        (0, 30),
        (19, 19),
        (20, 20),
        (21, 21),
    ]


@pytest.mark.parametrize("rows", [[], [(None, None)], [("same", 1)] * 5])
@pytest.mark.parametrize("split_column", ["name", "n"])
def test_read_handles_more_readers_than_distinct_values(
    frame, database_table, rows, split_column
):
    table = database_table(
        "t", "name VARCHAR(9), n INT", frame("name STRING, n INT", rows)
    )
    assert_rows_equal(table.read(split_column=split_column, readers=8), rows)


def test_partition_predicates_are_disjoint_with_unsorted_boundaries(frame):
    df = frame("n INT", [(None,), *((n,) for n in range(10))])
    match_count = sum(
        coalesce(expr(predicate).cast("int"), lit(0))
        for predicate in build_partition_predicates("n", ["6", "2", "8", "8"])
    )
    assert_rows_equal(df.select(match_count).distinct(), [(1,)])


def test_native_sql_predicate_is_pushed_down_to_database(frame, database_table):
    table = database_table(
        "t", "n INT, unread CLOB", frame("n INT, unread STRING", [(1, "a"), (2, "b")])
    )
    df = table.read(["n"], "{fn mod(n, 2)} = 0 OR n > 9")
    assert_rows_equal(df, [(2,)])
    assert "Filter " not in plan_of(df) and "UNREAD" not in plan_of(df)


def test_retried_insert_does_not_duplicate_rows(
    spark, frame, database_table, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table_name, **options):
        monkeypatch.setattr(DataFrameWriter, "jdbc", original_jdbc)
        original_jdbc(writer, url, table_name, **options)
        original_jdbc(writer, url, table_name, mode="append", **options)

    table = database_table("t", "n INT")
    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    assert table.replace(frame("n INT", [(1,), (1,), (2,)])) == 3
    assert count_staging_tables(spark, table) == 0


def test_failed_write_leaves_no_staging_table(spark, frame, database_table):
    table = database_table("t", "n INT")
    with expect_injected_failure():
        table.replace(inject_task_failure(frame("n INT", [(1,)])))
    with pytest.raises(SchemaMismatchError):
        table.replace(frame("other INT", [(1,)]))
    assert count_staging_tables(spark, table) == 0


def test_passwords_are_redacted_from_messages(spark):
    # The URL and both passwords are dummy test values.
    database = Database(
        "jdbc:unknown://host.invalid;password=in-url",
        {"user": "u", "password": "in-properties"},
    )
    with pytest.raises(DatabaseError) as exc_info:
        DatabaseTable(spark, database, "t").read()
    messages = f"{exc_info.value} {exc_info.value.__cause__} {database!r} {database.redact('in-properties')}"
    assert "in-url" not in messages and "in-properties" not in messages
