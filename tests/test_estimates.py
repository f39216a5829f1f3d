"""Compare each estimate with the exact result, on the sample tables and on edge-case inputs."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tablecook.operators import sketches
from tablecook.queries import estimates
from tests.support import assert_rows_equal, data_folders, run_sql

on_sample_tables = pytest.mark.parametrize(
    "data_dir", data_folders(), ids=lambda folder: folder.name
)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_near_quantile(value, sorted_values, quantile, rank_error):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    tolerance = rank_error * len(sorted_values) + 1
    assert (
        lower_rank < upper_rank
        and lower_rank - tolerance
        <= quantile * len(sorted_values)
        <= upper_rank + tolerance
    )


@on_sample_tables
def test_split_points_produce_balanced_ranges(spark, data_dir):
    timestamps = run_sql(
        "SELECT updated_at FROM holding_changes WHERE updated_at IS NOT NULL ORDER BY 1",
        data_dir,
    )
    sorted_timestamps = [timestamp for (timestamp,) in timestamps.fetchall()]
    split_points = dict(estimates.approx_split_points(spark, str(data_dir)).collect())
    assert sorted(split_points) == list(range(1, 16))
    for split_no, value in split_points.items():
        assert_near_quantile(value, sorted_timestamps, split_no / 16, 0.002)


@on_sample_tables
def test_key_counts_are_within_tolerance(spark, data_dir):
    monthly_keys_sql = """
        SELECT CAST(date_trunc('month', committed_at) AS DATE), list([account_tkn_id, security_id])
        FROM holding_changes GROUP BY 1 ORDER BY 1
    """
    seen_keys, expected = set(), []
    for month, keys in run_sql(monthly_keys_sql, data_dir).fetchall():
        distinct_keys = set(map(tuple, keys))
        seen_keys |= distinct_keys
        expected.append(
            (
                month,
                len(keys),
                approx_count(len(distinct_keys)),
                approx_count(len(seen_keys)),
            )
        )
    assert (
        sorted(map(tuple, estimates.approx_key_counts(spark, str(data_dir)).collect()))
        == expected
    )


@on_sample_tables
def test_detects_hot_keys_and_excludes_infrequent_keys(spark, data_dir):
    counts_sql = """
        SELECT 'account', account_tkn_id, NULL, count(*) FROM holding_changes GROUP BY ALL
        UNION ALL SELECT 'holding', account_tkn_id, security_id, count(*) FROM holding_changes GROUP BY ALL
    """
    exact = {row[:3]: row[3] for row in run_sql(counts_sql, data_dir).fetchall()}
    total_rows = sum(exact.values()) / 2
    estimated = {
        row[:3]: row[3]
        for row in estimates.approx_hot_keys(spark, str(data_dir)).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.02 * total_rows
    } <= estimated.keys()
    assert all(
        exact[key] >= 0.01 * total_rows
        and abs(estimated[key] - exact[key]) <= 0.0025 * total_rows
        for key in estimated
    )


@on_sample_tables
def test_field_profiles_are_exact_except_for_distinct_counts(spark, data_dir):
    profile_sql = """
        SELECT feed, place, count(*), count(nullif(text, '')), max(length(text)), count(DISTINCT nullif(text, ''))
        FROM (
            SELECT feed, unnest(fields) AS text, generate_subscripts(fields, 1) AS place
            FROM (SELECT feed, string_split(line_text, '☺') AS fields FROM raw_lines)
        )
        WHERE feed NOT IN ('custody', 'categories') GROUP BY ALL ORDER BY ALL
    """
    expected = [
        (*row[:-1], approx_count(row[-1]))
        for row in run_sql(profile_sql, data_dir).fetchall()
    ]
    assert (
        sorted(
            map(tuple, estimates.approx_field_profile(spark, str(data_dir)).collect())
        )
        == expected
    )


@on_sample_tables
def test_duration_quantiles_are_within_tolerance(spark, data_dir):
    durations_sql = """
        SELECT job_name, activity, list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) // 1000000))
        FROM (SELECT DISTINCT * FROM activity_runs WHERE ended_at >= started_at) GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in run_sql(durations_sql, data_dir).fetchall()}
    estimated = estimates.approx_activity_durations(spark, str(data_dir)).collect()
    assert sorted(row[:2] for row in estimated) == sorted(exact)
    for row in estimated:
        sorted_durations = exact[row[:2]]
        assert (row.attempt_count, row.timeout_count) == (
            len(sorted_durations),
            sum(duration >= 54_000 for duration in sorted_durations),
        )
        assert_near_quantile(row.p50_seconds, sorted_durations, 0.5, 0.01)
        assert_near_quantile(row.p95_seconds, sorted_durations, 0.95, 0.01)


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 150 IN (1, 2, 4) THEN -1 WHEN id % 150 = 5 THEN -2 ELSE id END"
    hot_keys_df = sketches.find_hot_keys(
        spark.range(300_000, numPartitions=7).selectExpr(f"{key_expr} AS k"),
        {"kind": ["k"]},
    )
    assert {
        row.k: row.estimated_rows for row in hot_keys_df.collect()
    } == pytest.approx({None: 100_000, -1: 6_000}, abs=750)


def test_composite_keys_differing_only_in_null_position_are_distinct(frame):
    keys = [(None, 5), (5, None), (None, None), (None, 5)]
    df = frame(
        "a INT, b INT, day DATE",
        [(*key, date(2024, month, 9)) for key in keys for month in (1, 3)],
    )
    assert_rows_equal(
        sketches.estimate_key_growth(df, ["a", "b"], "day"),
        [(date(2024, month, 1), 4, 3, 3) for month in (1, 3)],
    )
