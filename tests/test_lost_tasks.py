"""Check that task retries keep results exact. Each task fails once after emitting its rows, simulating executor loss."""

from datetime import date

import pytest
from pyspark import TaskContext
from tablecook.operators.versions import get_latest_per_key
from tests.support import assert_rows_equal


@pytest.fixture
def rows(spark):
    return spark.range(3000, numPartitions=3).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS part"
    )


@pytest.fixture
def flaky_rows(rows):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def test_database_write_inserts_each_row_exactly_once(rows, flaky_rows, database_table):
    assert_rows_equal(
        database_table("t", "id BIGINT, part BIGINT", flaky_rows).read(), rows
    )


def test_salting_hot_key_does_not_drop_or_duplicate_rows(
    rows, flaky_rows, small_keys_are_heavy
):
    latest_df = get_latest_per_key(
        flaky_rows.selectExpr("*", "id % 2 AS version"), ["part"], "version"
    )
    assert_rows_equal(latest_df.drop("version"), rows.where("part >= 0 OR id % 2 = 1"))
