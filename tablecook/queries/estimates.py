"""Approximate statistics for sizing loads. See the underlying operators for error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecook.operators import sketches
from tablecook.operators.splits import balanced_cuts
from tablecook.queries.inputs import HOLDING_KEY
from tablecook.sources.tables import read_table

# Feeds delivered by third parties in their own formats, rather than extracted as raw text.
DELIVERED_FEEDS = ("custody", "categories")


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the timestamp boundaries that split the changes evenly across 16 readers."""
    return balanced_cuts(
        read_table(spark, data_dir, "holding_changes"), "updated_at", readers=16
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct holdings changed each month and the cumulative count in the cooked table."""
    return sketches.estimate_key_growth(
        read_table(spark, data_dir, "holding_changes"), HOLDING_KEY, "committed_at"
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and holdings with at least 2% of all changes."""
    key_sets = {"account": ["account_tkn_id"], "holding": HOLDING_KEY}
    return sketches.find_hot_keys(
        read_table(spark, data_dir, "holding_changes"), key_sets, share=0.02
    )


def approx_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the extracted feeds, including fields missing from the catalog."""
    lines_df = read_table(spark, data_dir, "raw_lines").where(
        ~col("feed").isin(*DELIVERED_FEEDS)
    )
    return sketches.profile_fields(lines_df, by=["feed"])


def approx_activity_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each activity's duration percentiles and timeout frequency across installations."""
    return sketches.summarize_activity_durations(
        read_table(spark, data_dir, "activity_runs")
    )
