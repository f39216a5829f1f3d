"""The raw lines below, including malformed ones, are synthetic. ``|`` is a placeholder for the field delimiter."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tablecook.errors import (
    ConcurrentChangeError,
    NoDataError,
    SchemaMismatchError,
    SettingError,
)
from tablecook.jobs.compact import compact_log
from tablecook.jobs.cook import cook_table
from tablecook.plans.cooking import CookSpec, FeedLayout, CookRules
from tablecook.sources.catalog import CatalogColumn
from tablecook.sources.metastore import TableName
from tablecook.sources.rejects import RejectsTable
from tests.support import (
    Stopped,
    assert_rows_equal,
    data_files,
    parse_layout,
    write_lines,
)

VERSIONED_LAYOUT = parse_layout(
    "a varchar, b varchar, v int, note varchar", keys=("B", "a"), version="V"
)


@pytest.fixture
def raw(tmp_path):
    return tmp_path / "raw"


@pytest.fixture
def cook(spark, tmp_path, raw, database_name):
    """Provide a function that runs ``cook_table`` on the raw directory and returns the result and registered table."""

    def run_cook(layout, **options):
        spec = CookSpec(
            TableName(database_name, "t"),
            layout,
            str(raw),
            str(tmp_path / "cooked"),
            **options,
        )
        return cook_table(spark, spec), spark.table(str(spec.table))

    return run_cook


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        (
            CookRules.STANDARD,
            [
                "two",
                "tie",
                "tie",
                "ten",
                "five",
                "null",
                "bad",
                "keyless 2",
                "left",
                "right",
            ],
        ),
        (
            CookRules.LEGACY,
            ["two", "tie", "tie", "nine", "none", "bad", "keyless 2", "right"],
        ),
    ],
)
def test_deduplication_under_standard_and_legacy_rules(cook, raw, rules, kept):
    write_lines(
        raw / "one",
        [
            "k1||1|one",
            "k2||2|tie",
            "k3||9|nine",
            "k4|||none",
            "k5|||null",
            "||1|keyless 1",
        ],
    )
    write_lines(
        raw / "run=2/two",
        ["k1||2|two", "k2||2|tie", "k3||10|ten", "k4||5|five", "k5||x|bad"],
    )
    write_lines(raw / "three", ["||2|keyless 2", "a,b|c|1|left", "a|b,c|2|right"])
    _, df = cook(VERSIONED_LAYOUT, rules=rules)
    assert_rows_equal(df.select("note"), [(note,) for note in kept])


def test_version_timestamps_are_compared_before_truncation_to_dates(cook, raw):
    suffixes = ["09:00:00|early", "10:00:00.5|late", "10:00:00.500|late too"]
    write_lines(raw / "log", [f"1|2024-01-01 {suffix}" for suffix in suffixes])
    _, df = cook(
        parse_layout("id int, at datetime, note varchar", keys=("id",), version="at")
    )
    assert_rows_equal(
        df, [(1, date(2024, 1, 1), "late"), (1, date(2024, 1, 1), "late too")]
    )


def test_seventh_fractional_digit_breaks_ties_regardless_of_catalog_precision(
    cook, raw
):
    write_lines(
        raw / "log",
        ["1|2024-01-01 00:00:00.1234561|stale", "1|2024-01-01 00:00:00.1234562|latest"],
    )
    _, df = cook(
        parse_layout("id int, at datetime2, note varchar", keys=("id",), version="at")
    )
    assert_rows_equal(df.select("note"), [("latest",)])


@pytest.mark.usefixtures("small_keys_are_heavy")
@pytest.mark.parametrize(
    "settings", [{}, {"by_folder": True, "current_snapshot": "day=1"}]
)
def test_rerun_does_not_duplicate_rejected_lines(spark, cook, raw, tmp_path, settings):
    write_lines(
        raw / "day=1/file", ["k||1|old", "k||2|new", "k||2|new", "short", "short"]
    )
    write_lines(raw / "day=2/file", ["j||1|only", "other"])
    for _ in range(2):
        assert_rows_equal(
            cook(VERSIONED_LAYOUT, **settings)[1].select("note"),
            [("new",), ("new",), ("only",)],
        )
    rejected_df = RejectsTable.beside(spark, str(tmp_path / "cooked")).read()
    assert_rows_equal(
        rejected_df.select("line_text"), [("short",), ("short",), ("other",)]
    )


def test_fields_map_by_ordinal_and_short_lines_are_rejected(spark, cook, raw, tmp_path):
    write_lines(raw / "log", ['"a|unlisted|1', "b||2|extra", "||", "c|3", ""])
    result, df = cook(
        FeedLayout(
            (CatalogColumn("Order", 3, "int"), CatalogColumn("the name", 1, "varchar"))
        )
    )
    assert df.columns == ["Order", "the name"]
    assert_rows_equal(df, [(1, '"a'), (2, "b"), (0, None)])
    assert (result.rows_written, result.rows_rejected) == (3, 2)
    rejected_df = (
        RejectsTable.beside(spark, str(tmp_path / "cooked")).read().drop("rejected_in")
    )
    assert_rows_equal(
        rejected_df,
        [(f"file:{raw}/log", "c|3".replace("|", "☺")), (f"file:{raw}/log", "")],
    )


def test_skips_only_first_line_of_each_file_as_header(spark, cook, raw):
    write_lines(raw / "plain.continued-2", ["n,name", "1,x", "n,name"])
    write_lines(raw / "blank header", ["", '2,"y, z"'])
    write_lines(raw / "only a header", ["wrong"])
    write_lines(raw / "long", ["n,name", *["3,filler"] * 3000])
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    try:
        result, df = cook(
            parse_layout(
                "n int, name varchar", separator=",", quoted=True, has_header=True
            )
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows_equal(df, [(1, "x"), (0, "name"), (2, "y, z"), *[(3, "filler")] * 3000])
    assert result.rows_rejected == 0


def test_column_allowlist_applies_to_output_files_after_deduplication(
    spark, cook, raw, tmp_path
):
    write_lines(raw / "log", ["k|1|1|old", "k|1|2|new", "k|2|1|new"])
    _, df = cook(VERSIONED_LAYOUT, output_columns=("NOTE", "unknown", "a"))
    assert_rows_equal(df, [("k", "new"), ("k", "new")])
    assert spark.read.orc(str(tmp_path / "cooked")).columns == ["a", "note"]


def test_rerun_applies_catalog_schema_and_drops_stale_partitions(cook, raw):
    write_lines(raw / "log", ["1|2024-01-01 10:00:00", "2|bad"])
    _, df = cook(parse_layout("n int, day datetime"), partition_column="DAY")
    assert_rows_equal(df, [(1, date(2024, 1, 1)), (2, None)])
    write_lines(raw / "log", ["2|bad"])
    _, df = cook(parse_layout("n bigint, day datetime"), partition_column="day")
    assert_rows_equal(df, [("2", None)])


@pytest.mark.parametrize(
    ("lines", "error"), [([], NoDataError), (["only one field"], SchemaMismatchError)]
)
def test_feed_without_valid_lines_leaves_table_unchanged(cook, raw, lines, error):
    write_lines(raw / "log", ["1|x"])
    _, df = cook(parse_layout("n int, name varchar"))
    write_lines(raw / "log", lines)
    with pytest.raises(error):
        cook(parse_layout("n int, name varchar"))
    assert_rows_equal(df, [(1, "x")])
    assert_rows_equal(
        cook(parse_layout("n int, name varchar"), allow_empty=True)[1], []
    )


@pytest.mark.parametrize(
    "wrong", [{"keys": ("missing",)}, {"version": "missing"}, {"separator": ""}]
)
def test_layout_rejects_invalid_settings(wrong):
    with pytest.raises(SettingError):
        replace(VERSIONED_LAYOUT, **wrong)


@pytest.mark.parametrize("cooked", ["/lake", "/lake/raw/", "/lake/raw/cooked"])
def test_raw_and_cooked_paths_must_not_overlap(cooked):
    with pytest.raises(SettingError, match="apart"):
        CookSpec(TableName("d", "t"), VERSIONED_LAYOUT, "/lake/raw", cooked)


def test_processes_only_pending_and_current_snapshots(cook, raw, tmp_path):
    def process_snapshots(current_snapshot):
        result, df = cook(
            VERSIONED_LAYOUT, by_folder=True, current_snapshot=current_snapshot
        )
        return result.snapshots, df.select("day", "note")

    for day in ("01", "02", "03"):
        write_lines(raw / f"day={day}/first", [f"k||{day}|first"])
    write_lines(raw / "day=empty/none", [])
    write_lines(raw / "loose", ["k||9|loose"])
    assert process_snapshots("day=03")[0] == ("01", "02", "03", "empty")

    files_before = data_files(tmp_path / "cooked/day=01")
    for day in ("01", "02", "04"):
        write_lines(raw / f"day={day}/late", ["k||7|late"])
    write_lines(tmp_path / "cooked/day=04/half-written.orc", ["not ORC"])
    processed_snapshots, df = process_snapshots("day=02")
    assert processed_snapshots == ("02", "04")
    assert_rows_equal(
        df, [("01", "first"), ("02", "late"), ("03", "first"), ("04", "late")]
    )
    assert data_files(tmp_path / "cooked/day=01") == files_before
    assert process_snapshots("day=none")[0] == ()

    write_lines(raw / "day=03/first", [])
    assert_rows_equal(
        process_snapshots("day=03")[1],
        [("01", "first"), ("02", "late"), ("04", "late")],
    )


def test_partition_column_is_cast_to_catalog_type(cook, raw):
    write_lines(raw / "batch=007/file", ["x|1"])
    for expected in (("7",), ()):
        result, df = cook(
            parse_layout("name varchar, Batch int"),
            by_folder=True,
            partition_column="batch",
        )
        assert result.snapshots == expected
        assert_rows_equal(df, [("x", 7)])


def test_new_snapshot_directory_is_not_treated_as_already_processed(cook, raw):
    def ingest_snapshot(directory):
        write_lines(raw / directory / "file", [f"{directory}|1"])
        return cook(
            parse_layout("name varchar, batch int"),
            by_folder=True,
            partition_column="batch",
        )[1]

    ingest_snapshot("batch=7")
    assert_rows_equal(ingest_snapshot("batch=07"), [("batch=7", 7), ("batch=07", 7)])
    with pytest.raises(SchemaMismatchError, match="batch=monday"):
        ingest_snapshot("batch=monday")


def test_rerun_recovers_from_interrupted_publish(cook, raw, stop_before_move):
    write_lines(raw / "day=1/file", ["k||1|one"])
    cook(VERSIONED_LAYOUT, by_folder=True, current_snapshot="day=1")
    write_lines(raw / "day=2/file", ["k||1|two"])
    stop_before_move(lambda source, target: target.name == "day=2")
    with pytest.raises(Stopped):
        cook(VERSIONED_LAYOUT, by_folder=True, current_snapshot="day=1")
    _, df = cook(VERSIONED_LAYOUT, by_folder=True, current_snapshot="day=0")
    assert_rows_equal(df.select("day", "note"), [("1", "one"), ("2", "two")])


def test_compaction_preserves_raw_lines_and_stores_short_lines_as_rejects(spark, raw):
    write_lines(
        raw / "log",
        ["k||1|old", "k|| 2|new |unlisted", "k||2|tie", "k||2|tie", "short"],
    )
    for _ in range(2):
        compact_log(spark, str(raw), VERSIONED_LAYOUT)
        expected_lines = ["k|| 2|new |unlisted", "k||2|tie", "k||2|tie"]
        assert_rows_equal(
            spark.read.text(str(raw)),
            [(line.replace("|", "☺"),) for line in expected_lines],
        )
        assert_rows_equal(
            RejectsTable.beside(spark, str(raw)).read().select("line_text"),
            [("short",)],
        )


def test_compaction_rejects_snapshots(spark, raw):
    write_lines(raw / "day=1/file", ["k||1|x"])
    with pytest.raises(SettingError, match="snapshots"):
        compact_log(spark, str(raw), VERSIONED_LAYOUT)


def test_compaction_aborts_when_file_is_added_concurrently(spark, raw, monkeypatch):
    write_lines(raw / "log", ["k||1|old", "k||2|new"])
    monkeypatch.setattr(
        RejectsTable,
        "set_aside",
        lambda *args: write_lines(raw / "late", ["j||1|late"]),
    )
    with pytest.raises(ConcurrentChangeError):
        compact_log(spark, str(raw), VERSIONED_LAYOUT)
    assert sorted(data_files(raw)) == ["late", "log"]


def test_snapshot_schema_evolution_allows_new_columns_but_not_type_changes(cook, raw):
    write_lines(raw / "day=1/file", ["1"])
    cook(parse_layout("n int"), by_folder=True, partition_column="day")
    write_lines(raw / "day=2/file", ["2|new"])
    with pytest.raises(SchemaMismatchError, match="type of n"):
        cook(
            parse_layout("n bigint, note varchar"),
            by_folder=True,
            partition_column="day",
        )
    _, df = cook(
        parse_layout("n int, note varchar"), by_folder=True, partition_column="day"
    )
    assert_rows_equal(df, [(1, None, "1"), (2, "new", "2")])


def test_switching_to_snapshot_partitioning_rebuilds_table(cook, raw):
    write_lines(raw / "day=1/file", ["1"])
    cook(parse_layout("n int"))
    for partition_column in ("day", "renamed"):
        _, df = cook(
            parse_layout("n int"), by_folder=True, partition_column=partition_column
        )
        assert_rows_equal(df.select("n", partition_column), [(1, "1")])
