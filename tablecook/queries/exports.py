"""Queries that export reporting metrics to a serving table holding the last published state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tablecook.functions.text import empty_to_null, map_text_columns
from tablecook.jobs.export import export_rows, export_slice, newest_slices
from tablecook.jobs.materialize import OPEN_PERIODS_TABLE, get_open_periods
from tablecook.operators.compare import reconcile_slices
from tablecook.queries.inputs import split_published_and_current
from tablecook.sources.slices import PERIOD, VERSION, Slice, SliceFolders, is_in_slices
from tablecook.sources.stored import StoredTable
from tablecook.sources.tables import read_table
from tablecook.workspace import Workspace


def _create_serving_table(workspace: Workspace, df: DataFrame) -> StoredTable:
    table = StoredTable(
        workspace.spark, workspace.folder("serving/metrics"), [PERIOD, VERSION]
    )
    table.rebuild(df)
    return table


def export_period_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export version 2 of 2024Q3 twice and return the serving table.

    Empty strings in the published rows are converted to null, as for any row that passes through export files.
    A fully withdrawn slice is exported as empty.
    """
    workspace = Workspace(spark)
    published_df, current_df = split_published_and_current(
        read_table(spark, data_dir, "reporting_metrics")
    )
    target = _create_serving_table(
        workspace, map_text_columns(published_df, empty_to_null)
    )
    folders = SliceFolders(spark, workspace.folder("export/metrics"))
    target_slice = Slice("2024Q3", 2)
    folders.write(current_df)
    if target_slice not in folders:
        folders.write(current_df, [target_slice])
    for _ in range(2):
        export_slice(folders, target, target_slice)
    return target.read().select(current_df.columns)


def export_open_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return serving table row counts per slice, before and after exporting each open period's latest version."""
    workspace = Workspace(spark)
    metrics_df = read_table(spark, data_dir, "reporting_metrics")
    published_df, current_df = split_published_and_current(metrics_df)
    target = _create_serving_table(workspace, published_df)

    def count_rows_per_slice(count_col: str) -> DataFrame:
        return target.read().groupBy(PERIOD, VERSION).agg(count("*").alias(count_col))

    before_df = workspace.keep(count_rows_per_slice("rows_before")).rows
    slices = newest_slices(
        current_df, get_open_periods(read_table(spark, data_dir, OPEN_PERIODS_TABLE))
    )
    export_rows(
        current_df,
        SliceFolders(spark, workspace.folder("export/metrics")),
        target,
        slices,
    )
    combined_df = before_df.unionByName(
        count_rows_per_slice("rows_after"), allowMissingColumns=True
    )
    count_exprs = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("rows_before", "rows_after")
    )
    return combined_df.groupBy(PERIOD, VERSION).agg(
        is_in_slices(slices).alias("exported"), *count_exprs
    )


def delete_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete version 1 of 2023Q4 and return row and account counts for each remaining slice.

    Deleting an already deleted or nonexistent version is a no-op. An empty period is treated as null.
    """
    metrics_df = read_table(spark, data_dir, "reporting_metrics")
    target = _create_serving_table(
        Workspace(spark), metrics_df.withColumn(PERIOD, empty_to_null(col(PERIOD)))
    )
    for version in (1, 1, 7):
        target.delete_slice(Slice("2023Q4", version).key)
    by_slice = target.read().groupBy(PERIOD, VERSION)
    return by_slice.agg(
        count("*").alias("row_count"),
        count_distinct("account_tkn_id").alias("account_count"),
    )


def reconcile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published and current metrics per slice to find the slices that need re-exporting."""
    published_df, current_df = split_published_and_current(
        read_table(spark, data_dir, "reporting_metrics")
    )
    return reconcile_slices(current_df, published_df, [PERIOD, VERSION])
