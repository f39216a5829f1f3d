"""Preview a manifest's output schemas using only metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    row_number,
    split,
    struct,
    transform,
    trim,
    when,
)

from tablecook.operators.typed import get_cooked_type
from tablecook.plans.manifest import FOLDER_LOAD_TYPES


def get_latest_manifest(manifests_df: DataFrame) -> DataFrame:
    """Return the entries of the most recently modified manifest file, breaking ties by file name."""
    sort_key = struct("modified_at", "manifest_file")
    return manifests_df.where(sort_key == manifests_df.select(F.max(sort_key)).scalar())


def preview_cooked_schemas(
    manifest_df: DataFrame, catalog_df: DataFrame, snapshot_column: str
) -> DataFrame:
    """Resolve each entry's output schema under the standard rules, so that the manifest can be reviewed.

    Returns ``line_no``, ``hive_table``, ``column_no``, ``column_name``, ``cooked_type`` and ``is_partition``.
    Entries missing from the catalog produce no rows.

    :param snapshot_column: the default partition column for snapshot and flat-file loads.
    """
    table = coalesce("source_table", "hive_table")
    candidate_names = [
        table,
        concat("source_database", lit("_"), table),
        col("hive_table"),
    ]
    by_folder = lower("load_type").isin(*FOLDER_LOAD_TYPES)
    entries_df = manifest_df.select(
        "line_no",
        "hive_table",
        coalesce("partition_column", when(by_folder, snapshot_column)).alias(
            "partition"
        ),
        transform(split(lower("output_columns"), ","), lambda name: trim(name)).alias(
            "allowed"
        ),
        explode(array_distinct(array(*map(lower, candidate_names)))).alias(
            "catalog_name"
        ),
    )
    entry_columns_df = entries_df.join(
        catalog_df, col("catalog_name") == lower("table_name")
    )

    name = lower("column_name")
    is_selected = coalesce(array_contains("allowed", name), lit(True))
    is_partition = name.eqNullSafe(lower("partition"))
    selected_columns_df = entry_columns_df.where(is_selected).select(
        "line_no",
        "hive_table",
        "column_name",
        get_cooked_type(col("data_type")).alias("cooked_type"),
        is_partition.alias("is_partition"),
        "row_no",
    )
    extra_partition_columns_df = (
        entry_columns_df.where(col("partition").isNotNull())
        .groupBy("line_no", "hive_table", col("partition").alias("column_name"))
        .agg(bool_or(is_selected & is_partition).alias("is_among_kept"))
        .where(~col("is_among_kept"))
        .drop("is_among_kept")
        .withColumns({"cooked_type": lit("string"), "is_partition": lit(True)})
    )
    column_no = row_number().over(
        Window.partitionBy("line_no").orderBy("is_partition", "row_no")
    )
    return selected_columns_df.unionByName(
        extra_partition_columns_df, allowMissingColumns=True
    ).select(
        "line_no",
        "hive_table",
        column_no.alias("column_no"),
        "column_name",
        "cooked_type",
        "is_partition",
    )
