import random
from collections import Counter
from datetime import date
from functools import reduce

import pytest
from pyspark.sql.functions import expr
from tablecook.operators.compare import compute_merge_stats
from tablecook.queries.replication import replicate_missed_slices
from tablecook.queries.replication_sql import SLICES_AFTER_BACKFILL
from tablecook.sources.stored import StoredTable
from tablecook.sources.tables import read_table, table_path
from tests.support import assert_matches_sql, assert_rows_equal, get_data_dir

SCHEMA = "name STRING, `order` STRING, part INT"
COLUMNS = ("name", "order", "part")
KEYS = ("PART", "name")
DATABASE_COLUMNS = """name VARCHAR(10), "order" CLOB, part INT CHECK (part < 100)"""
DAYS = [date(2024, 1, day) for day in range(1, 5)]


def generate_random_snapshots():
    rng = random.Random(7)
    keys = [
        (name, part) for name in ("a", "A", "a ", "", None) for part in (1, 2, None)
    ]
    return {
        day: [
            (name, rng.choice(["x", "", None]), part)
            for name, part in rng.choices(keys, k=14)
        ]
        for day in DAYS
    }


def compute_expected_merge(target_rows, snapshot, delete_missing=False):
    key_counts = Counter((name, part) for name, _, part in snapshot)
    retained_rows = {
        key: row
        for key, row in target_rows.items()
        if key in key_counts or not delete_missing
    }
    return retained_rows | {
        (row[0], row[2]): row for row in snapshot if key_counts[row[0], row[2]] == 1
    }


@pytest.fixture(params=["stored", "partitioned", "database"])
def target(request, spark, tmp_path, database_table):
    if request.param == "database":
        return database_table("serving", DATABASE_COLUMNS)
    return StoredTable(
        spark,
        str(tmp_path / "serving"),
        ["part"] if request.param == "partitioned" else [],
    )


def test_backfill_handles_slices_with_multiple_or_no_snapshots(spark, tmp_path):
    date_exprs = {
        "securities": "array(DATE '2024-01-12', DATE '2024-03-13', DATE '2024-04-12')[month(copied_on) % 3]",
        "portfolio_performance": "if(month(copied_on) < 5, DATE '2023-01-01', DATE '2023-12-31')",
        "restrictions": "CAST(NULL AS DATE)",
    }
    for table, date_expr in date_exprs.items():
        snapshots_df = read_table(
            spark, str(get_data_dir("sf0.001")), table
        ).withColumn("copied_on", expr(date_expr))
        snapshots_df.dropna(subset="copied_on").write.parquet(
            table_path(tmp_path, table)
        )
    assert_matches_sql(
        replicate_missed_slices(spark, str(tmp_path)), SLICES_AFTER_BACKFILL, tmp_path
    )


def test_merge_stats_match_reference_implementation(frame):
    snapshots, target_rows, expected = generate_random_snapshots(), {}, []
    for day, snapshot in snapshots.items():
        valid_rows, source_keys = compute_expected_merge({}, snapshot), {
            row[::2] for row in snapshot
        }
        updated_count = sum(
            key in target_rows and target_rows[key] != row
            for key, row in valid_rows.items()
        )
        unchanged_count = len(valid_rows.keys() & target_rows.keys()) - updated_count
        counts = (
            len(valid_rows.keys() - target_rows),
            updated_count,
            unchanged_count,
            len(source_keys - valid_rows.keys()),
        )
        expected.append(
            (
                day,
                *counts,
                len(target_rows.keys() - source_keys),
                len(target_rows | valid_rows),
            )
        )
        target_rows |= valid_rows
    history_df = frame(
        f"{SCHEMA}, day DATE",
        [(*row, day) for day, snapshot in snapshots.items() for row in snapshot],
    )
    assert_rows_equal(
        compute_merge_stats(history_df, ["name", "part"], "day"), expected
    )
