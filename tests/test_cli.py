"""The raw lines are synthetic test data, with ``|`` as a placeholder for the raw field delimiter."""

import shlex
from datetime import date, datetime

import pytest

from tablecook.cli import main
from tablecook.cli.reports import CHECKS, REPORTS
from tablecook.sources.catalog import read_catalog
from tablecook.sources.stored import StoredTable
from tests.support import assert_rows_equal, write_lines

DICTIONARY_SCHEMA = """
    database_name STRING, table_schema STRING, table_name STRING, table_type STRING, column_name STRING,
    ordinal_position INT, is_nullable STRING, data_type STRING, character_maximum_length INT,
    numeric_precision INT, numeric_scale INT, datetime_precision INT
"""


@pytest.fixture
def lots(frame, database_table):
    rows = [
        (1, "old", datetime(2024, 1, 1)),
        (1, "new", datetime(2024, 1, 2)),
        (2, "only", datetime(2024, 1, 3)),
    ]
    df = frame("id INT, note STRING, seen TIMESTAMP_NTZ", rows)
    return database_table("lots", "id INT, note VARCHAR(9), seen TIMESTAMP", df)


@pytest.fixture
def tablecook(lots, tmp_path):
    """Provide a CLI runner that expands ``~`` to the test's temporary directory and returns the exit code."""
    (tmp_path / "servers.toml").write_text(
        f'[books]\nurl = "{lots.database.url}"\nmax_writers = 2\n'
    )
    return lambda command: main(
        shlex.split(
            f"--connections ~/servers.toml {command}".replace("~", str(tmp_path))
        )
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *partition_by: StoredTable(
        spark, str(tmp_path / name), partition_by
    )


def test_extract_exit_code_reports_success_or_failure(spark, tablecook, tmp_path):
    assert tablecook("extract improt full books:lots ~/raw ~/schema") == 1
    assert not (tmp_path / "schema").exists()
    assert (
        tablecook(
            "extract import incremental books:lots ~/raw ~/schema --split-column seen --where 'id > 1'"
        )
        == 0
    )
    assert (
        tablecook("extract import full books:lots ~/raw ~/schema --where 'missing > 1'")
        == 1
    )
    assert tablecook("extract import full unknown:lots ~/raw ~/schema") == 1
    assert_rows_equal(
        spark.read.text(str(tmp_path / "raw")),
        [("2☺only☺2024-01-03 00:00:00.000000", 1)],
    )


def test_extract_check_compact_and_cook_run_from_manifest(
    spark, tablecook, database_name, tmp_path, capsys
):
    (tmp_path / "manifests").mkdir()
    (tmp_path / "manifests/tables.txt").write_text(
        "Operation|LoadType|Threads|Server|Database|Table|DeltaColumn|UniqueIdentifiers|HiveDatabase|HiveTable\n"
        f"import|incremental|2|Books|books|lots|seen|id|{database_name}|lots\n"
        f"import|incremental|2|Books|books|lots|seen|id|{database_name}|streamed\n"
        f"import|full|1|Books|books|missing|||{database_name}|missing\n"
    )
    manifest_args = "~/manifests --root ~/lake"
    assert tablecook(f"extract-manifest {manifest_args}") == 1
    assert "3 tried, 1 failed" in capsys.readouterr().out
    assert [
        tablecook(f"check {kind} {manifest_args} --filter HiveTable LOTS")
        for kind in CHECKS
    ] == [0] * len(CHECKS)
    assert tablecook(f"compact {manifest_args} --filter HiveTable LOTS") == 0
    assert tablecook(f"cook {manifest_args} --where \"hive_table <> 'streamed'\"") == 0
    assert tablecook(f"stream-cook {manifest_args} --filter hive_table streamed") == 0
    latest_rows = [(1, "new", date(2024, 1, 2)), (2, "only", date(2024, 1, 3))]
    for table in ("lots", "streamed"):
        assert_rows_equal(spark.table(f"{database_name}.{table}"), latest_rows)

    write_lines(
        tmp_path / f"lake/schema/{database_name}/missing/columns",
        ["missing|id|1|NO|int||"],
    )
    assert tablecook(f"cook {manifest_args} --filter Table missing") == 1


def test_materialize_view_then_export_and_delete_slice(
    spark, tablecook, database_name, database_table
):
    spark.sql(
        f"CREATE VIEW {database_name}.current_reporting_period AS SELECT 'Q1' AS reportingperiod"
    )
    spark.sql(
        f"CREATE VIEW {database_name}.totals AS SELECT 'Q1' AS reportingperiodname, 2 AS version, 7 AS total"
    )
    serving_table = database_table(
        "totals", "total INT, reportingperiodname VARCHAR(9), version INT"
    )
    assert (
        tablecook(f"materialize {database_name} totals ReportingPeriodName kept") == 0
    )
    assert tablecook("export books:totals Q1 2 ~/slices") == 1
    assert (
        tablecook(f"export books:totals Q1 2 ~/slices --from {database_name}.kept") == 0
    )
    assert tablecook("export books:totals Q1 2 ~/slices") == 0
    assert_rows_equal(serving_table.read(), [(7, "Q1", 2)])
    assert tablecook(f"delete-slice {database_name}.kept Q1 2") == 0
    assert_rows_equal(spark.table(f"{database_name}.kept"), [])


def test_copy_writes_run_log_readable_by_all_reports(tablecook, stored):
    assert (
        tablecook(
            "copy books:lots ~/serving ~/job --columns id,note --keys id --day 2024-01-05"
        )
        == 0
    )
    assert (
        tablecook("copy books:lots ~/serving ~/job --columns missing --day 2024-01-06")
        == 1
    )
    assert_rows_equal(stored("serving").read(), [(2, "only")])
    assert [
        tablecook(f"report {kind} ~/job/run_log --output ~/{kind}") for kind in REPORTS
    ] == [0] * len(REPORTS)
    assert_rows_equal(
        stored("gaps").read().select("gap_start"), [(datetime(2024, 1, 6),)]
    )


def test_harvest_and_replicate_run_from_data_dictionary(
    spark, frame, tablecook, stored, tmp_path
):
    columns = [
        ("books", "app", table, "VIEW", "id", 1, "NO", "int", None, 10, 0, None)
        for table in ("lots", "gone")
    ]
    stored("dictionary").rebuild(frame(DICTIONARY_SCHEMA, columns))
    assert tablecook("harvest ~/dictionary ~/schema") == 0
    assert_rows_equal(
        read_catalog(spark, str(tmp_path / "schema")).select("table_name"),
        [("books_lots",), ("books_gone",)],
    )
    replicate_command = (
        "replicate ~/dictionary books:{schema}.{table} ~/serving/{table} ~/job"
    )
    assert (
        tablecook(f"{replicate_command} --include LOTS"),
        tablecook(replicate_command),
    ) == (0, 1)
    assert_rows_equal(stored("serving/lots").read(), [(1,), (1,), (2,)])


def test_extract_manifest_uses_type_names_from_data_dictionary(
    spark, frame, tablecook, stored, tmp_path
):
    column = (
        "books",
        "app",
        "lots",
        "BASE TABLE",
        "seen",
        1,
        "NO",
        "smalldatetime",
        None,
        None,
        None,
        0,
    )
    stored("dictionary").rebuild(frame(DICTIONARY_SCHEMA, [column]))
    (tmp_path / "manifest").write_text(
        "Operation|Server|Database|Table\nimport|books|books|lots\n"
    )
    assert (
        tablecook("extract-manifest ~/manifest --root ~/lake --dictionary ~/dictionary")
        == 0
    )
    catalog_df = read_catalog(spark, str(tmp_path / "lake/schema/default/lots"))
    assert_rows_equal(catalog_df.select("data_type"), [("smalldatetime",)])


def test_load_extracts_and_cooks_imports_for_one_server(
    spark, frame, tablecook, stored, database_name, tmp_path
):
    column = (
        "books",
        "app",
        "lots",
        "BASE TABLE",
        "id",
        3,
        "NO",
        "int",
        None,
        10,
        0,
        None,
    )
    stored("dictionary").rebuild(frame(DICTIONARY_SCHEMA, [column]))
    lines = [
        "import|Books|books|lots",
        "export|books|books|gone",
        "import|other|books|gone",
    ]
    entries = "".join(f"{line}|{database_name}\n" for line in lines)
    (tmp_path / "manifest").write_text(
        f"Operation|Server|Database|Table|HiveDatabase\n{entries}"
    )
    load_command = "load --root ~/lake --dictionary ~/dictionary ~/manifest"
    assert (tablecook(f"{load_command} BOOKS"), tablecook(f"{load_command} other")) == (
        0,
        1,
    )
    assert_rows_equal(spark.table(f"{database_name}.lots"), [(1,), (1,), (2,)])


def test_export_all_exports_slices_and_reports_failures_in_exit_code(
    tablecook, database_table, tmp_path
):
    serving_table = database_table(
        "totals", "total INT, reportingperiodname VARCHAR(9), version INT"
    )
    assert tablecook("export-all books:totals ~/slices") == 1
    write_lines(tmp_path / "slices/reportingperiodname=Q1/version=2/part", ["7"])
    assert tablecook("export-all books:totals ~/slices") == 0
    write_lines(tmp_path / "slices/reportingperiodname=Q1/version=1/part", ["seven"])
    assert tablecook("export-all books:totals ~/slices") == 1
    assert_rows_equal(serving_table.read(), [(7, "Q1", 2)])


def test_replicate_backfills_each_table_at_its_own_frequency(frame, tablecook, stored):
    columns = [
        ("books", "app", table, "VIEW", "id", 1, "NO", "int", None, 10, 0, None)
        for table in "ab"
    ]
    stored("dictionary").rebuild(frame(DICTIONARY_SCHEMA, columns))
    for table in "ab":
        stored(table).rebuild(
            frame("id INT, day DATE", [(1, date(2024, 1, 20)), (2, date(2024, 2, 20))])
        )
    schedule_args = "--frequency monthly --frequency-of B=Quarterly --copies-by day"
    assert (
        tablecook(
            f"replicate ~/dictionary ~/{{table}} ~/serving/{{table}} ~/job {schedule_args}"
        )
        == 0
    )
    run_log_df = stored("job/run_log").read().selectExpr("dataset", "month(slice_end)")
    assert_rows_equal(run_log_df, [("a", 2), ("a", 3), ("b", 4), ("b", 4)])
    assert_rows_equal(stored("serving/b").read(), [(2,)])


def test_reprocess_overwrites_trailing_period(frame, tablecook, stored):
    days = [date(2024, 1, 1), date(2024, 1, 2)]
    stored("source").rebuild(frame("n INT, day DATE", [(2, day) for day in days]))
    stored("target", "day").rebuild(
        frame("n INT, day DATE", [(1, day) for day in days])
    )
    assert tablecook("reprocess ~/source ~/target day Daily --as-of 2024-01-03") == 0
    assert_rows_equal(stored("target").read(), zip([1, 2], days))
    with pytest.raises(SystemExit):
        tablecook("reprocess ~/source ~/target day weekly")
