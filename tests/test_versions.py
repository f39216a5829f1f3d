import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tablecook.operators.keys import KEY_ROW_COUNT
from tablecook.operators.versions import (
    flag_latest,
    deduplicate_by_key,
    get_latest_per_key,
    get_max_versions,
    get_rows_as_of,
    count_version_ties,
)
from tests.support import assert_rows_equal

KEYS = ["a.key", "b"]
_generator = random.Random(3)
ROWS = [
    (
        *map(
            _generator.choice,
            (["x", "X", "", None], [0, 1, None], [None, -1, 9, 10], [1, 2, None]),
        ),
        row_id,
    )
    for row_id in range(60)
] + [
    ("unversioned", 0, None, value, row_id) for row_id, value in enumerate([1, 1, None])
]


def order_of(version):
    return (version is not None, version or 0)


def get_expected_latest_rows(rows):
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[row[:2]].append(row)
    max_versions = {
        key: max((row[2] for row in group), key=order_of)
        for key, group in rows_by_key.items()
    }
    return {
        key: [row for row in group if row[2] == max_versions[key]]
        for key, group in rows_by_key.items()
    }


@pytest.fixture(params=["all keys light", "some keys heavy"])
def rows(request, frame):
    if request.param == "some keys heavy":
        request.getfixturevalue("small_keys_are_heavy")
    return frame("`a.key` STRING, b INT, v INT, value INT, id INT", ROWS)


def test_latest_per_key_preserves_ties_and_duplicates_at_max_version(rows):
    latest_by_key = get_expected_latest_rows(ROWS * 2)
    assert_rows_equal(
        get_latest_per_key(rows.union(rows), KEYS, "v"), sum(latest_by_key.values(), [])
    )
    assert_rows_equal(
        get_max_versions(rows, KEYS, "v").drop(KEY_ROW_COUNT),
        [tied_rows[0][:3] for tied_rows in latest_by_key.values()],
    )


def test_flag_latest_marks_rows_at_max_version(rows):
    latest_by_key = get_expected_latest_rows(ROWS)
    assert_rows_equal(
        flag_latest(rows, rows, KEYS, "v", "flag"),
        [(*row, row in latest_by_key[row[:2]]) for row in ROWS],
    )


def test_rows_as_of_excludes_null_and_later_versions(rows):
    eligible_rows = [row for row in ROWS if row[2] is not None and row[2] <= 9]
    assert_rows_equal(
        get_rows_as_of(rows, KEYS, "v", lit(9)),
        sum(get_expected_latest_rows(eligible_rows).values(), []),
    )


def test_deduplicate_with_tiebreaker_keeps_one_complete_row_per_key(rows):
    expected = [
        max(tied_rows, key=lambda row: row[4])
        for tied_rows in get_expected_latest_rows(ROWS).values()
    ]
    deduplicated_df = deduplicate_by_key(rows, KEYS, ["v", "id"])
    assert_rows_equal(deduplicated_df, expected)
    assert_rows_equal(deduplicate_by_key(deduplicated_df, KEYS, ["v", "id"]), expected)


def test_count_version_ties_treats_null_as_distinct_value(rows):
    expected = [
        (
            *key,
            tied_rows[0][2],
            sum(row[:2] == key for row in ROWS),
            len(tied_rows),
            len({row[3] for row in tied_rows}),
        )
        for key, tied_rows in get_expected_latest_rows(ROWS).items()
    ]
    assert_rows_equal(count_version_ties(rows, KEYS, "v", "value"), expected)
