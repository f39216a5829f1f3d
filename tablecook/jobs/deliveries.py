"""Inspect landed files without cooking them: validate them against the catalog or read them as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecook.jobs.cook import read_data_lines, resolve_layout
from tablecook.operators.binding import bind_fields, get_short_lines
from tablecook.operators.quality import (
    count_conversion_failures,
    check_field_counts,
    find_header_mismatches,
    compare_dedup_rules,
)
from tablecook.plans.cooking import FeedLayout
from tablecook.sources.lines import (
    parse_file_location,
    find_latest_delivery,
    read_headers,
    list_partition_folder_names,
)
from tablecook.sources.raw import RawFolder
from tablecook.sources.rejects import RejectsTable


def _open(
    spark: SparkSession, raw_folder: str, layout: FeedLayout
) -> tuple[RawFolder, FeedLayout]:
    raw = RawFolder(spark, raw_folder)
    return raw, resolve_layout(raw, layout)


def read_raw_table(
    spark: SparkSession, raw_folder: str, layout: FeedLayout
) -> DataFrame:
    """Read all complete lines in a raw folder into string columns named by the catalog."""
    raw, layout = _open(spark, raw_folder, layout)
    return bind_fields(read_data_lines(raw, layout), layout)


def read_latest_delivery(
    spark: SparkSession, raw_folder: str, layout: FeedLayout
) -> DataFrame:
    """Read the most recently modified delivery as ``folder``, ``file_name`` and string columns.

    Modification time is used instead of the folder name so that a resent older delivery is picked up.
    """
    raw, layout = _open(spark, raw_folder, layout)
    latest_delivery = find_latest_delivery(spark, raw.path)
    lines_df = read_data_lines(
        raw, layout, [latest_delivery] if latest_delivery else []
    )
    folder, file_name = parse_file_location(col("file_path"), raw.path)
    return bind_fields(lines_df, layout, folder=folder, file_name=file_name)


def check_widths(spark: SparkSession, raw_folder: str, layout: FeedLayout) -> DataFrame:
    """Report field count mismatches per file, and write lines with too few fields to ``<raw folder>.rejected``."""
    raw, layout = _open(spark, raw_folder, layout)
    lines_df = read_data_lines(raw, layout)
    RejectsTable.beside(spark, raw.path).set_aside(
        get_short_lines(lines_df, layout), "width-check"
    )
    return check_field_counts(
        lines_df, layout, parse_file_location(col("file_path"), raw.path)
    )


def check_headers(
    spark: SparkSession, raw_folder: str, layout: FeedLayout
) -> DataFrame:
    """Report mismatches between file headers and the catalog, since fields are mapped by position only."""
    raw, layout = _open(spark, raw_folder, layout)
    return find_header_mismatches(
        read_headers(spark, raw.path),
        layout,
        parse_file_location(col("file_path"), raw.path),
    )


def check_conversions(
    spark: SparkSession, raw_folder: str, layout: FeedLayout
) -> DataFrame:
    """Report, per typed column, the values that would fail conversion and become a default or null."""
    raw, layout = _open(spark, raw_folder, layout)
    return count_conversion_failures(read_data_lines(raw, layout), layout)


def check_legacy_rules(
    spark: SparkSession, raw_folder: str, layout: FeedLayout, by_folder: bool
) -> DataFrame:
    """Report lines retained by either the legacy or the standard deduplication rules, but not both."""
    raw, layout = _open(spark, raw_folder, layout)
    if not by_folder:
        return compare_dedup_rules(read_data_lines(raw, layout), layout)
    lines_df = read_data_lines(raw, layout, list_partition_folder_names(raw.path))
    return compare_dedup_rules(lines_df, layout, within=["folder_value"])
