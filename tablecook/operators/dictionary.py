"""Extract table metadata from a source server's data dictionary.

A data dictionary has one row per column: ``database_name``, ``table_schema``, ``table_name``, ``table_type``,
the :data:`COLUMN_METADATA_FIELDS`, and ``key_constraints``, an array of structs with ``constraint_name``,
``constraint_type`` and ``referenced_table``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    lit,
    lower,
    replace,
    sort_array,
    struct,
    when,
)

TABLE_KEY_COLUMNS = ["database_name", "table_schema", "table_name"]
COLUMN_METADATA_FIELDS = [
    "column_name",
    "ordinal_position",
    "is_nullable",
    "data_type",
    "character_maximum_length",
    "numeric_precision",
    "numeric_scale",
    "datetime_precision",
]

# Removed from a source view's name to get the name of its serving table.
VIEW_MARKER = "VW_"


def build_data_dictionary(read_view: Callable[[str], DataFrame]) -> DataFrame:
    """Join the standard ``INFORMATION_SCHEMA`` views into a data dictionary. ``read_view`` reads a view by name."""

    def load_view(name: str) -> DataFrame:
        df = read_view(name)
        return df.toDF(*map(str.lower, df.columns)).withColumnRenamed(
            "table_catalog", "database_name"
        )

    constraint_keys = ["constraint_catalog", "constraint_schema", "constraint_name"]
    referenced_keys = [f"unique_{name}" for name in constraint_keys]
    constraints = load_view("TABLE_CONSTRAINTS").select(
        *constraint_keys, "table_name", "constraint_type"
    )
    referenced_df = constraints.drop("constraint_type").toDF(
        *referenced_keys, "referenced_table"
    )
    foreign_keys_df = (
        load_view("REFERENTIAL_CONSTRAINTS")
        .join(referenced_df, referenced_keys)
        .select(*constraint_keys, "referenced_table")
    )
    constraint_struct = struct("constraint_name", "constraint_type", "referenced_table")
    column_constraints = (
        load_view("KEY_COLUMN_USAGE")
        .join(constraints, [*constraint_keys, "table_name"])
        .join(foreign_keys_df, constraint_keys, "left")
        .groupBy(*TABLE_KEY_COLUMNS, "column_name")
        .agg(array_sort(collect_set(constraint_struct)).alias("key_constraints"))
    )
    columns_df = load_view("COLUMNS").join(
        load_view("TABLES").select(*TABLE_KEY_COLUMNS, "table_type"), TABLE_KEY_COLUMNS
    )
    dictionary = columns_df.join(
        column_constraints, [*TABLE_KEY_COLUMNS, "column_name"], "left"
    )
    return dictionary.select(
        *TABLE_KEY_COLUMNS, "table_type", *COLUMN_METADATA_FIELDS, "key_constraints"
    )


def column_catalog(dictionary: DataFrame) -> DataFrame:
    """Return the seven catalog fields for every column, with each table named ``<database>_<table>``."""
    return dictionary.select(
        concat("database_name", lit("_"), "table_name").alias("table_name"),
        "column_name",
        "ordinal_position",
        "is_nullable",
        "data_type",
        coalesce(
            "character_maximum_length", "numeric_precision", "datetime_precision"
        ).alias("column_precision"),
        col("numeric_scale").alias("column_scale"),
    )


def filter_views(dictionary: DataFrame) -> DataFrame:
    """Return the dictionary rows that describe views."""
    return dictionary.where(col("table_type") == "VIEW")


def filter_base_tables(dictionary: DataFrame) -> DataFrame:
    """Return the dictionary rows that describe base tables."""
    return dictionary.where(col("table_type") == "BASE TABLE")


def view_columns(dictionary: DataFrame) -> DataFrame:
    """Return the column metadata needed to create each view's serving table, including a ``declared_type``."""
    data_type = lower("data_type")
    length = col("character_maximum_length")
    type_params = (
        when(data_type.rlike("char$|binary$") & (length == -1), "max")
        .when(data_type.rlike("char$|binary$"), length.cast("string"))
        .when(
            data_type.isin("decimal", "numeric"),
            concat("numeric_precision", lit(","), "numeric_scale"),
        )
        .when(
            data_type.isin("datetime2", "datetimeoffset", "time"),
            col("datetime_precision").cast("string"),
        )
    )
    declared_type = coalesce(
        concat("data_type", lit("("), type_params, lit(")")), "data_type"
    )
    return filter_views(dictionary).select(
        *TABLE_KEY_COLUMNS,
        *COLUMN_METADATA_FIELDS,
        declared_type.alias("declared_type"),
    )


def primary_keys(dictionary: DataFrame) -> DataFrame:
    """Return one row per table and primary key column (``key_column``)."""
    is_primary_key = array_contains(
        col("key_constraints.constraint_type"), "PRIMARY KEY"
    )
    return dictionary.where(is_primary_key).select(
        *TABLE_KEY_COLUMNS, col("column_name").alias("key_column")
    )


def columns_with_keys(dictionary: DataFrame) -> DataFrame:
    """Pair each column with every ``key_column`` of its table.

    The join fan-out is bounded because databases limit a primary key to a few dozen columns.
    """
    metadata_fields = [
        "column_name",
        "data_type",
        "is_nullable",
        "character_maximum_length",
        "numeric_precision",
    ]
    return dictionary.select(*TABLE_KEY_COLUMNS, *metadata_fields).join(
        primary_keys(dictionary), TABLE_KEY_COLUMNS
    )


def select_lists(dictionary: DataFrame) -> DataFrame:
    """Return each table's ``target_table`` name and its ``column_names`` in ordinal order."""
    sorted_columns = sort_array(collect_set(struct("ordinal_position", "column_name")))
    return dictionary.groupBy(*TABLE_KEY_COLUMNS).agg(
        replace(col("table_name"), lit(VIEW_MARKER)).alias("target_table"),
        array_distinct(sorted_columns["column_name"]).alias("column_names"),
    )


def foreign_keys(dictionary: DataFrame) -> DataFrame:
    """Pair each table with every other base table that it references in the same schema, as ``needs``."""
    tables = filter_base_tables(dictionary)
    references = (
        tables.select(*TABLE_KEY_COLUMNS, inline("key_constraints"))
        .where(
            (col("constraint_type") == "FOREIGN KEY")
            & (col("referenced_table") != col("table_name"))
        )
        .select(*TABLE_KEY_COLUMNS, col("referenced_table").alias("needs"))
        .distinct()
    )
    existing_tables = tables.select(
        "database_name", "table_schema", col("table_name").alias("needs")
    )
    return references.join(
        existing_tables, existing_tables.columns, "left_semi"
    ).select(*TABLE_KEY_COLUMNS, "needs")
