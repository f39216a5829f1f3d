"""All files in these tests, including malformed ones, are synthetic. ``|`` stands for the raw field separator."""

from datetime import UTC, datetime, timedelta

import pytest

from tablecook.errors import SettingError
from tablecook.jobs import deliveries
from tablecook.sources.archive import restore_files, restore_lines
from tablecook.sources.rejects import RejectsTable
from tests.support import assert_rows_equal, data_files, parse_layout, write_lines

ARCHIVE_SCHEMA = "feed STRING, folder STRING, file_name STRING, modified_at TIMESTAMP_NTZ, line_no BIGINT, line_text STRING"
CSV_LAYOUT = parse_layout(
    "code varchar, amount int", separator=",", quoted=True, has_header=True
)
NOON = datetime(2024, 5, 1, 12)


def test_restore_files_preserves_line_order_and_mtime(frame, tmp_path):
    lines = [
        ("f", "", "a b.csv", NOON, line_no, text)
        for line_no, text in [(10, " ☺"), (1, "z"), (2, "")]
    ]
    restore_files(frame(ARCHIVE_SCHEMA, lines), str(tmp_path))
    assert (tmp_path / "f/a b.csv").read_text() == "z\n\n ☺\n"
    assert data_files(tmp_path) == {
        "f/a b.csv": int(NOON.replace(tzinfo=UTC).timestamp()) * 10**9
    }
    with pytest.raises(FileExistsError):
        restore_files(frame(ARCHIVE_SCHEMA, lines), str(tmp_path))


def test_large_file_is_restored_in_chunks_and_read_as_one_file(spark, frame, tmp_path):
    texts = ["code,sum", *(f"c{number},{number}" for number in range(9))]
    lines = [
        ("f", "day=1 + 1", "é.csv", NOON, line_no, text)
        for line_no, text in enumerate(texts, start=1)
    ]
    feed_path = str(
        restore_files(
            frame(ARCHIVE_SCHEMA, lines), str(tmp_path / "a b"), lines_per_piece=4
        )
        / "f"
    )
    assert len(data_files(tmp_path)) == 3
    expected = [
        ("day=1 + 1", "é.csv", f"c{number}", str(number)) for number in range(9)
    ]
    assert_rows_equal(
        deliveries.read_latest_delivery(spark, feed_path, CSV_LAYOUT), expected
    )
    assert_rows_equal(
        deliveries.check_headers(spark, feed_path, CSV_LAYOUT),
        [("day=1 + 1", "é.csv", 2, "sum", "amount")],
    )
    assert_rows_equal(
        deliveries.check_widths(spark, feed_path, CSV_LAYOUT),
        [("day=1 + 1", "é.csv", 2, 9, 0, 0, "ok")],
    )


def test_special_names_round_trip_and_are_not_mistaken_for_chunks(
    spark, frame, tmp_path
):
    folders = ["", "_old", "day=b 10:00 50%", "day=", ".day=1"]
    locations = [
        *zip(folders, ["_late.txt", ".x", "10:00 %41+", "x.continued-2", "x._COPYING_"])
    ]
    lines = [
        ("f", *location, NOON, *line)
        for location in locations
        for line in enumerate(["code,sum", "a,1"], start=1)
    ]
    feed_path = str(restore_files(frame(ARCHIVE_SCHEMA, lines), str(tmp_path)) / "f")
    assert_rows_equal(
        deliveries.check_widths(spark, feed_path, CSV_LAYOUT),
        [(*location, 2, 1, 0, 0, "ok") for location in locations],
    )
    assert_rows_equal(
        deliveries.check_headers(spark, feed_path, CSV_LAYOUT),
        [(*location, 2, "sum", "amount") for location in locations],
    )


def test_deliveries_within_one_millisecond_keep_their_order(spark, frame, tmp_path):
    mtimes = {"day=z": NOON, "day=b 10:00": NOON + timedelta(microseconds=800)}
    lines = [
        ("f", folder, "a", mtime, line_no, "x,1")
        for folder, mtime in mtimes.items()
        for line_no in (1, 2)
    ]
    feed_path = str(restore_files(frame(ARCHIVE_SCHEMA, lines), str(tmp_path)) / "f")
    assert_rows_equal(
        deliveries.read_latest_delivery(spark, feed_path, CSV_LAYOUT),
        [("day=b 10:00", "a", "x", "1")],
    )


def test_restore_lines_appends_to_original_folders(spark, frame, tmp_path):
    archive_df = frame(
        ARCHIVE_SCHEMA,
        [("f", folder, "_a", NOON, 1, folder) for folder in ("", "day=1", "_old")],
    )
    for _ in range(2):
        restore_lines(archive_df, str(tmp_path))
    assert_rows_equal(
        spark.read.text(str(tmp_path / "f"), recursiveFileLookup=True),
        [("",), ("day=1",), ("_old",)] * 2,
    )
    assert_rows_equal(spark.read.text(str(tmp_path / "f/day=1")), [("day=1",)] * 2)


@pytest.mark.parametrize(
    "place", [("..", "", "a"), ("f", "../up", "a"), ("f", "", "../a")]
)
def test_restore_files_rejects_path_traversal(frame, tmp_path, place):
    with pytest.raises(SettingError):
        restore_files(
            frame(ARCHIVE_SCHEMA, [(*place, NOON, 1, "x")]), str(tmp_path / "landing")
        )
    assert not data_files(tmp_path)


def test_latest_delivery_is_selected_by_mtime_then_name(spark, tmp_path):
    assert_rows_equal(
        deliveries.read_latest_delivery(spark, str(tmp_path), CSV_LAYOUT), []
    )
    write_lines(tmp_path / "day=1/a", ["h", "tied,1"], modified=300)
    write_lines(tmp_path / "day=2/a", ["h", " 007 ,", "short"], modified=100)
    write_lines(tmp_path / "day=2/resent", ["h"], modified=300)
    write_lines(tmp_path / "day=3/a", ["h", "later name,3"], modified=200)
    write_lines(tmp_path / "loose", ["h", "loose,4"], modified=400)
    latest_df = deliveries.read_latest_delivery(spark, str(tmp_path), CSV_LAYOUT)
    assert_rows_equal(latest_df, [("day=2", "a", " 007 ", None)])
    assert all("day=2" in file for file in latest_df.inputFiles())


def test_check_widths_reports_status_per_file(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    write_lines(raw_dir / "ok", ["a|", "|"])
    write_lines(raw_dir / "d=1/wide", ["a|b", "a|b|"])
    write_lines(raw_dir / "d=1/damaged", ["a|b|c", ""])
    write_lines(raw_dir / "mismatch", ["a", "a"])
    assert_rows_equal(
        deliveries.check_widths(
            spark, str(raw_dir), parse_layout("x varchar, y varchar")
        ),
        [
            ("", "ok", 2, 2, 0, 0, "ok"),
            ("d=1", "wide", 2, 2, 0, 1, "wide"),
            ("d=1", "damaged", 2, 2, 1, 1, "damaged"),
            ("", "mismatch", 2, 2, 2, 0, "mismatch"),
        ],
    )
    assert_rows_equal(
        RejectsTable.beside(spark, str(raw_dir)).read().select("line_text"),
        [("",), ("a",), ("a",)],
    )


def test_headers_are_compared_by_position(spark, tmp_path):
    headers = {
        "same": ' CODE ,"Amount"',
        "swapped": "amount,code",
        "long": 'code,amount,"x, y",',
        "blank": "",
    }
    for name, header in headers.items():
        write_lines(tmp_path / name, [header, "data,1"])
    assert_rows_equal(
        deliveries.check_headers(spark, str(tmp_path), CSV_LAYOUT).drop("folder"),
        [
            ("swapped", 1, "amount", "code"),
            ("swapped", 2, "code", "amount"),
            ("long", 3, "x, y", None),
            ("long", 4, None, None),
            ("blank", 1, None, "code"),
            ("blank", 2, None, "amount"),
        ],
    )


def test_check_conversions_reports_most_frequent_unparseable_value(spark, tmp_path):
    layout = parse_layout("name varchar, n int, x float")
    assert_rows_equal(
        deliveries.check_conversions(spark, str(tmp_path), layout),
        [(name, 0, 0, 0, None) for name in "nx"],
    )
    write_lines(
        tmp_path / "file",
        [
            "a|#|1",
            "a|#|nan",
            "a|b|",
            "a|b|2",
            "a|2147483648|3",
            "a||4",
            "a| 5|5",
            "short",
        ],
    )
    assert_rows_equal(
        deliveries.check_conversions(spark, str(tmp_path), layout),
        [("n", 7, 1, 5, "#"), ("x", 7, 1, 0, None)],
    )


def test_check_legacy_rules_reports_lines_kept_by_only_one_dedup_rule(spark, tmp_path):
    write_lines(tmp_path / "d=1/file", ["k|9", "k|10", "k|10", "same|1"])
    write_lines(tmp_path / "d=2/file", ["k|11"])
    layout = parse_layout("id varchar, v int", keys=("id",), version="v")
    assert_rows_equal(
        deliveries.check_legacy_rules(spark, str(tmp_path), layout, by_folder=True),
        [
            ("1", "k", "9", "legacy"),
            ("1", "k", "10", "corrected"),
            ("1", "k", "10", "corrected"),
        ],
    )
