"""Metadata queries on the source server's data dictionary for the tables to load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from tablecook.operators.dictionary import (
    TABLE_KEY_COLUMNS,
    filter_base_tables,
    column_catalog,
    columns_with_keys,
    foreign_keys,
    select_lists,
    view_columns,
    filter_views,
)
from tablecook.operators.graphs import compute_load_levels
from tablecook.operators.selection import (
    equals_ignore_case,
    isin_ignore_case,
    matches_any,
    picked_tables,
    matches_condition,
)
from tablecook.sources.catalog import read_catalog, write_catalog
from tablecook.sources.tables import read_table
from tablecook.workspace import Workspace


def harvest_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog files for all source tables, overwrite them with a second write, and read them back."""
    folder = Workspace(spark).folder("schema")
    catalog_df = column_catalog(read_table(spark, data_dir, "source_columns"))
    for _ in range(2):
        write_catalog(catalog_df, folder)
    return read_catalog(spark, folder).drop("row_no")


def view_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's columns and declared types, which define the schema of its serving table."""
    return view_columns(read_table(spark, data_dir, "source_columns"))


def primary_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each column with its table's primary key columns, to identify merge and deduplication keys."""
    return columns_with_keys(read_table(spark, data_dir, "source_columns"))


def replication_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views to replicate, each with its serving table name and select list."""
    is_included = isin_ignore_case(
        "table_name", ["ACCOUNT_INFO", "PORTFOLIO_VALUE", "TOP_HOLDINGS"]
    )
    selected_views_df = filter_views(
        read_table(spark, data_dir, "source_columns")
    ).where(is_included | matches_any("table_name", ["^VW_"]))
    summary_columns = {
        "column_list": array_join("column_names", ","),
        "column_count": size("column_names"),
    }
    return (
        select_lists(selected_views_df)
        .withColumns(summary_columns)
        .drop("column_names")
    )


def select_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables matched by each of four selector types."""
    selectors = {
        "condition": matches_condition(
            "table_type = 'BASE TABLE' AND datetime_precision > 0"
        ),
        "equals": equals_ignore_case("table_schema", "DBO"),
        "include": isin_ignore_case(
            "table_name", ["ACCOUNT_INFO", "TOP_HOLDINGS", "SECURITIES"]
        ),
        "pattern": matches_any("table_name", ["^vw_", "index|indices"]),
    }
    return picked_tables(read_table(spark, data_dir, "source_columns"), selectors)


def reload_table_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's load level so that the tables its foreign keys reference are loaded first."""
    dictionary_df = read_table(spark, data_dir, "source_columns")
    *schema_cols, table_col = TABLE_KEY_COLUMNS
    return compute_load_levels(
        filter_base_tables(dictionary_df),
        foreign_keys(dictionary_df),
        schema_cols,
        table_col,
    )
