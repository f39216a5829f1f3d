from datetime import date
from math import nan

from pyspark.sql.functions import col, lit

from tablecook.operators.compare import (
    diff_snapshots,
    find_missed_changes,
    reconcile_slices,
)
from tests.support import assert_rows_equal

JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
APR = date(2024, 4, 1)


def test_reconcile_slices_handles_duplicates_nulls_and_nan(frame):
    lake_df = frame(
        "period STRING, value DOUBLE",
        [("a", 1.0)] * 3 + [(None, nan), (None, None), ("b", 2.0)],
    )
    target_df = frame(
        "period STRING, value DOUBLE",
        [("a", 1.0), (None, nan), (None, None), ("b", 3.0), ("c", 4.0)],
    )
    assert_rows_equal(
        reconcile_slices(lake_df, target_df, ["period"]),
        [
            ("a", 1, 2, 0, False),
            (None, 2, 0, 0, True),
            ("b", 0, 1, 1, False),
            ("c", 0, 0, 1, False),
        ],
    )


def test_diff_snapshots_compares_distinct_rows_per_key(frame):
    snapshots = {
        JAN: [(1, nan), (2, 1.0), (3, 1.0), (None, None), (4, 1.0)],
        FEB: [(1, nan), (1, nan), (3, 1.0), (3, 2.0), (None, 5.0), (4, 1.0)],
        APR: [(1, nan), (2, 1.0), (3, 2.0), (3, 1.0), (None, 5.0)],
    }
    df = frame(
        "id INT, value DOUBLE, day DATE",
        [(*row, day) for day, rows in snapshots.items() for row in rows],
    )
    assert_rows_equal(
        diff_snapshots(df, ["id"], "day"),
        [
            (FEB, 2, JAN, "removed"),
            (FEB, 3, JAN, "changed"),
            (FEB, None, JAN, "changed"),
            (APR, 2, FEB, "added"),
            (APR, 4, FEB, "removed"),
        ],
    )
    assert_rows_equal(diff_snapshots(df.where("day = '2024-01-01'"), ["id"], "day"), [])
    assert_rows_equal(diff_snapshots(df.where("false"), ["id"], "day"), [])


def test_find_missed_changes_reports_reason_for_each_row(frame):
    rows = [
        (1, "a", 5, True),
        (2, "a", 5, True),
        (3, "a", None, True),
        (4, None, None, True),
        (5, "b", 0, True),
    ]
    source_df = frame(
        "id INT, key STRING, v INT, seen BOOLEAN", [*rows, (6, "b", 9, False)]
    )
    missed_df = find_missed_changes(
        source_df, source_df.where("id = 1"), "id", ["key"], "v", col("seen"), lit(0)
    )
    unversioned = [
        (3, "no_version", False),
        (4, "no_version", True),
        (5, "no_version", False),
    ]
    assert_rows_equal(
        missed_df.select("id", "reason", "is_latest"),
        [(2, "late", True), *unversioned, (6, "pending", True)],
    )
