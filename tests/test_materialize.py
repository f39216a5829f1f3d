import pytest

from tablecook.errors import SchemaMismatchError, SettingError
from tablecook.jobs.materialize import materialize_view
from tablecook.sources.metastore import get_registered_partitions
from tests.support import assert_rows_equal, data_files, expect_injected_failure


@pytest.fixture
def view(spark, database_name):
    def create_view(query, name="report"):
        spark.sql(f"CREATE OR REPLACE VIEW {database_name}.{name} AS {query}")

    create_view(
        "FROM VALUES ('Q2'), ('Q3'), ('Q3'), (''), (NULL) t(reportingperiod)",
        "current_reporting_period",
    )
    return create_view


def test_full_refresh_preserves_nested_types_and_replaces_all_rows(
    spark, view, database_name, tmp_path
):
    for number in (1, 2):
        view(
            f"SELECT array({number}) AS items, named_struct('a', map('k', 1.50)) AS detail"
        )
        materialize_view(
            spark, database_name, "report", root=str(tmp_path / "processed")
        )
    table_df = spark.table(f"{database_name}.m_report")
    view_df = spark.table(f"{database_name}.report")
    assert (table_df.dtypes, table_df.collect()) == (view_df.dtypes, view_df.collect())
    assert data_files(tmp_path / "processed" / database_name / "m_report")


def test_refresh_failure_or_schema_mismatch_preserves_existing_rows(
    spark, view, database_name
):
    view("SELECT 1 AS n")
    materialize_view(spark, database_name, "report", destination="Kept")
    view("SELECT CAST(raise_error('made to fail') AS INT) AS n FROM range(1)")
    with expect_injected_failure():
        materialize_view(spark, database_name, "report", destination="kept")
    view("SELECT 1L AS n")
    with pytest.raises(SchemaMismatchError):
        materialize_view(spark, database_name, "report", destination="kept")
    assert_rows_equal(spark.table(f"{database_name}.kept"), [(1,)])


def test_only_open_periods_are_refreshed(spark, view, database_name):
    view(
        "FROM VALUES ('Q1', 'old'), ('Q2', 'old'), ('Q3', 'old'), ('q2', 'old'), ('', 'old') t(Period, state)"
    )
    table = materialize_view(spark, database_name, "report", "PERIOD", backfill=True)
    closed_period_files = data_files(f"{table.path}/Period=Q1".removeprefix("file:"))

    view(
        "FROM VALUES ('Q0', 'new'), ('Q1', 'new'), ('Q2', 'new'), ('Q2', 'new'), (NULL, 'new') t(Period, state)"
    )
    for _ in range(2):
        materialize_view(spark, database_name, "report", "period")
    expected = [
        ("old", "Q1"),
        ("new", "Q2"),
        ("new", "Q2"),
        ("old", "q2"),
        ("old", None),
    ]
    assert_rows_equal(spark.table(str(table.name)), expected)
    assert_rows_equal(
        get_registered_partitions(spark, table.name, "period"),
        [("Q1",), ("Q2",), ("q2",), (None,)],
    )

    for _ in range(2):
        materialize_view(spark, database_name, "report", "period", backfill=True)
    assert_rows_equal(spark.table(str(table.name)), [*expected, ("new", "Q0")])
    assert (
        closed_period_files
        and data_files(f"{table.path}/Period=Q1".removeprefix("file:"))
        == closed_period_files
    )


def test_rejects_unknown_partition_column(spark, view, database_name):
    view("SELECT 1 AS n")
    with pytest.raises(SettingError, match="period"):
        materialize_view(spark, database_name, "report", "period")
