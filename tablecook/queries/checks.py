"""Data quality checks that validate landed feeds against their catalogs and the legacy loader's rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablecook.jobs.deliveries import check_headers, check_widths
from tablecook.jobs.runner import run_each
from tablecook.operators.quality import count_conversion_failures, compare_dedup_rules
from tablecook.queries.inputs import read_archived_lines, get_feed_layout, land_feed
from tablecook.sources.archive import restore_files
from tablecook.workspace import Workspace

TYPED_FEEDS = ("prices", "positions", "index_returns")
EXTRACTED_FEEDS = (*TYPED_FEEDS, "account_info", "sector_weights")


def _run_check_per_feed(
    spark: SparkSession, feeds: Sequence[str], check: Callable[[str], DataFrame]
) -> DataFrame:
    """Run ``check`` on each feed found in the catalog and union the results, adding a ``feed`` column."""
    result_dfs = []
    for outcome in run_each(spark, feeds, check, writes=lambda feed: [feed]):
        if outcome.error is None:
            result_dfs.append(
                outcome.result.select(lit(outcome.item).alias("feed"), "*")
            )
        elif outcome.has_failed:
            raise outcome.error
    return reduce(DataFrame.unionByName, result_dfs)


def check_file_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines with too few or too many fields per extracted file, and report whether it matches its catalog."""
    lines_df = read_archived_lines(spark, data_dir, *EXTRACTED_FEEDS)
    raw_root = restore_files(lines_df, Workspace(spark).folder("raw"))

    def check_feed(feed: str) -> DataFrame:
        return check_widths(
            spark, str(raw_root / feed), get_feed_layout(spark, data_dir, feed)
        )

    return _run_check_per_feed(spark, EXTRACTED_FEEDS, check_feed)


def check_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field positions where a custodian file's header differs from the catalog."""
    raw_folder = land_feed(Workspace(spark), data_dir, "custody")
    return check_headers(spark, raw_folder, get_feed_layout(spark, data_dir, "custody"))


def conversion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived values that cooking would convert to a default or null, per feed and typed column."""

    def check_feed(feed: str) -> DataFrame:
        return count_conversion_failures(
            read_archived_lines(spark, data_dir, feed),
            get_feed_layout(spark, data_dir, feed),
        )

    return _run_check_per_feed(spark, TYPED_FEEDS, check_feed)


def legacy_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived position lines kept by either the legacy or the corrected deduplication, but not both."""
    snapshots_df = read_archived_lines(spark, data_dir, "positions").where(
        col("folder") != ""
    )
    return compare_dedup_rules(
        snapshots_df, get_feed_layout(spark, data_dir, "positions"), within=["folder"]
    )
