import pytest

from tablecook.cli.context import Context
from tablecook.operators import dictionary as about
from tablecook.operators.selection import (
    equals_ignore_case,
    isin_ignore_case,
    matches_any,
    picked_tables,
    matches_condition,
)
from tests.support import assert_rows_equal

TABLE_ID_COLUMNS = "TABLE_CATALOG STRING, TABLE_SCHEMA STRING, TABLE_NAME STRING"
CONSTRAINT_ID_COLUMNS = (
    "CONSTRAINT_CATALOG STRING, CONSTRAINT_SCHEMA STRING, CONSTRAINT_NAME STRING"
)
COLUMN_METADATA_SCHEMA = """
    COLUMN_NAME STRING, ORDINAL_POSITION INT, IS_NULLABLE STRING, DATA_TYPE STRING,
    CHARACTER_MAXIMUM_LENGTH INT, NUMERIC_PRECISION INT, NUMERIC_SCALE INT, DATETIME_PRECISION INT
"""
DBO = ("shop", "dbo")


@pytest.fixture(scope="module")
def standard_views(frame):
    tables = [
        ("orders", "BASE TABLE"),
        ("lines", "BASE TABLE"),
        ("VW_OLD_VW_vw_x", "VIEW"),
    ]
    columns = [
        ("orders", "id", 1, "NO", "int", None, 10, 0, None),
        ("lines", "order_id", 1, "NO", "int", None, 10, 0, None),
        ("lines", "at", 2, "NO", "datetime2", None, None, None, 0),
        ("lines", "note", 3, "YES", "nvarchar", -1, None, None, None),
        ("VW_OLD_VW_vw_x", "Order", 10, "YES", "decimal", None, 9, 2, None),
        ("VW_OLD_VW_vw_x", "a, b", 9, "YES", "varchar", -1, None, None, None),
    ]
    constraint_types = {
        "pk_orders": "PRIMARY KEY",
        "pk_lines": "PRIMARY KEY",
        "fk_lines": "FOREIGN KEY",
        "uq_lines": "UNIQUE",
    }
    key_columns = {
        "pk_orders": ["id"],
        "pk_lines": ["order_id", "at"],
        "fk_lines": ["order_id"],
        "uq_lines": ["note"],
    }
    return {
        "TABLES": frame(
            f"{TABLE_ID_COLUMNS}, TABLE_TYPE STRING",
            [(*DBO, *table) for table in tables],
        ),
        "COLUMNS": frame(
            f"{TABLE_ID_COLUMNS}, {COLUMN_METADATA_SCHEMA}",
            [(*DBO, *column) for column in columns],
        ),
        "TABLE_CONSTRAINTS": frame(
            f"{CONSTRAINT_ID_COLUMNS}, {TABLE_ID_COLUMNS}, CONSTRAINT_TYPE STRING",
            [
                (*DBO, name, *DBO, name[3:], constraint_type)
                for name, constraint_type in constraint_types.items()
            ],
        ),
        "KEY_COLUMN_USAGE": frame(
            f"{CONSTRAINT_ID_COLUMNS}, {TABLE_ID_COLUMNS}, COLUMN_NAME STRING",
            [
                (*DBO, name, *DBO, name[3:], column)
                for name in key_columns
                for column in key_columns[name]
            ],
        ),
        "REFERENTIAL_CONSTRAINTS": frame(
            f"{CONSTRAINT_ID_COLUMNS}, {CONSTRAINT_ID_COLUMNS.replace('CONSTRAINT_', 'UNIQUE_CONSTRAINT_')}",
            [(*DBO, "fk_lines", *DBO, "pk_orders")],
        ),
    }


@pytest.fixture(scope="module")
def dictionary(standard_views):
    return about.build_data_dictionary(standard_views.get)


def test_jdbc_source_produces_same_dictionary(
    spark, standard_views, dictionary, database_table
):
    for name, view_df in standard_views.items():
        columns_ddl = view_df.schema.toDDL().replace("STRING", "VARCHAR(30)")
        url = database_table(
            f"INFORMATION_SCHEMA.{name}", columns_ddl, view_df
        ).database.url
    jdbc_df = Context(spark, {"shop": {"url": url}}).dictionary("shop:")
    assert sorted(jdbc_df.collect()) == sorted(dictionary.collect())


def test_column_precision_coalesces_length_numeric_and_datetime_precision(dictionary):
    catalog_df = about.column_catalog(dictionary).where("table_name = 'shop_lines'")
    assert_rows_equal(
        catalog_df.select("column_name", "column_precision"),
        [("order_id", 10), ("at", 0), ("note", -1)],
    )


def test_columns_pair_with_primary_key_columns_only(dictionary):
    expected = [
        ("id", "id"),
        *(
            (name, key)
            for name in ("order_id", "at", "note")
            for key in ("order_id", "at")
        ),
    ]
    assert_rows_equal(
        about.columns_with_keys(dictionary).select("column_name", "key_column"),
        expected,
    )


def test_foreign_keys_resolve_referenced_table(dictionary):
    assert_rows_equal(about.foreign_keys(dictionary), [(*DBO, "lines", "orders")])


def test_each_selector_returns_distinct_tables(dictionary):
    selectors = {
        "condition": matches_condition(
            "numeric_precision > 9 OR datetime_precision = 0"
        ),
        "equals": equals_ignore_case("table_name", "ORDERS"),
        "listed": isin_ignore_case("table_name", ["Lines", " orders"]),
        "pattern": matches_any("table_name", ["^vw_", "old|new"]),
        "nothing": matches_any("table_name", []) | isin_ignore_case("table_name", []),
    }
    assert_rows_equal(
        picked_tables(dictionary, selectors).select("selector", "table_name"),
        [
            ("condition", "orders"),
            ("condition", "lines"),
            ("equals", "orders"),
            ("listed", "lines"),
            ("pattern", "VW_OLD_VW_vw_x"),
        ],
    )
