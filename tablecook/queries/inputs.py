"""Keys, feed layouts and point-in-time views of the asset manager's input data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_csv

from tablecook.functions.calendar import timestamp_ntz_literal
from tablecook.plans.cooking import FeedLayout
from tablecook.plans.manifest import read_manifest
from tablecook.sources.archive import restore_files, restore_lines
from tablecook.sources.catalog import get_catalog_columns
from tablecook.sources.slices import PERIOD, VERSION
from tablecook.sources.tables import read_table
from tablecook.workspace import Workspace

HOLDING_KEY = ("account_tkn_id", "security_id")
# Serving tables are partitioned by these key columns, so a merge rewrites only the affected quarters.
QUARTER = ("reporting_year", "reporting_quarter")
ACCOUNT_KEY = (*QUARTER, "account_tkn_id")
PERFORMANCE_KEY = ("measure_type", "measure_name", *ACCOUNT_KEY)

# holding_changes was extracted at the start of each of these days.
EXTRACT_DAYS = (date(2024, 1, 1), date(2024, 7, 1), date(2024, 11, 1), date(2025, 1, 1))
YEAR_END_SNAPSHOT = "snapshot_date=2024-12-31"

# Predicates for the reporting_metrics rows that existed at the last publication, and for the current rows.
WAS_PUBLISHED = """
    computed_at < TIMESTAMP_NTZ '2024-11-01'
    AND (withdrawn_at IS NULL OR withdrawn_at >= TIMESTAMP_NTZ '2024-11-01')
"""
IS_CURRENT = "withdrawn_at IS NULL"
METRIC_COLUMNS = (
    "account_tkn_id",
    VERSION,
    "metric_name",
    "metric_value",
    "remark",
    PERIOD,
)

# Per-feed layout settings that the column catalog does not provide.
FEED_SETTINGS = {
    "prices": {"keys": ("security_id", "price_date"), "version": "last_updated"},
    "positions": {"keys": ("account_code", "symbol"), "version": "revision"},
    "custody": {
        "separator": ",",
        "quoted": True,
        "has_header": True,
        "date_format": "MM-dd-yyyy",
    },
}


def get_feed_layout(spark: SparkSession, data_dir: str, feed: str) -> FeedLayout:
    """Return a feed's layout. The catalog lists a feed under its own name or as a table in the books database."""
    columns = get_catalog_columns(
        read_table(spark, data_dir, "column_catalog"), feed, f"books_{feed}"
    )
    return FeedLayout(columns, **FEED_SETTINGS.get(feed, {}))


def read_archived_lines(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    """Read all archived raw lines for the given feeds."""
    return read_table(spark, data_dir, "raw_lines").where(col("feed").isin(*feeds))


def land_feed(
    workspace: Workspace, data_dir: str, feed: str, file_filter: Column | None = None
) -> str:
    """Restore a feed, optionally limited to files matching ``file_filter``, and return its raw directory.

    Only feeds with headers need their original file structure; for the others, restoring the lines is enough.
    """
    lines_df = read_archived_lines(workspace.spark, data_dir, feed)
    restore = (
        restore_files
        if FEED_SETTINGS.get(feed, {}).get("has_header")
        else restore_lines
    )
    return str(
        restore(
            lines_df if file_filter is None else lines_df.where(file_filter),
            workspace.folder("raw"),
        )
        / feed
    )


def land_manifest(workspace: Workspace, data_dir: str) -> DataFrame:
    """Restore the archived manifest files and read the latest one the same way a job would."""
    archive_df = read_table(workspace.spark, data_dir, "load_manifest")
    fields = archive_df.drop("manifest_file", "modified_at").columns
    csv_options = {
        "sep": "|",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    entries_df = archive_df.select(
        "manifest_file",
        "modified_at",
        "line_no",
        to_csv(struct(*fields), csv_options).alias("line_text"),
    )
    headers_df = archive_df.groupBy("manifest_file").agg(
        F.max("modified_at"), lit(1), lit("|".join(fields))
    )
    path_cols = {
        "feed": lit("manifests"),
        "folder": lit(""),
        "file_name": col("manifest_file"),
    }
    control_dir = restore_files(
        entries_df.union(headers_df).withColumns(path_cols), workspace.folder("control")
    )
    return read_manifest(workspace.spark, str(control_dir / "manifests"))


def move_keys_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move the key columns first so a serving table matches the column order of its source view."""
    return df.select(*keys, *df.drop(*keys).columns)


def filter_committed_before(changes_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the holding_changes rows committed before the start of ``cutoff_date``."""
    return changes_df.where(col("committed_at") < timestamp_ntz_literal(cutoff_date))


def split_published_and_current(metrics_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the last published state and the current state of reporting_metrics."""
    published_df = metrics_df.where(WAS_PUBLISHED)
    current_df = metrics_df.where(IS_CURRENT)
    return published_df.select(*METRIC_COLUMNS), current_df.select(*METRIC_COLUMNS)
