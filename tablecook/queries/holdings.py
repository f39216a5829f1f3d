"""Version and period queries on holding changes. A holding is an account's position in a security or in cash."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tablecook.functions.calendar import timestamp_ntz_literal
from tablecook.operators.periods import (
    explode_trailing_periods,
    aggregate_by_time_slice,
)
from tablecook.operators.versions import (
    deduplicate_by_key,
    get_rows_as_of,
    count_version_ties,
)
from tablecook.queries.inputs import HOLDING_KEY
from tablecook.sources.tables import read_table


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holding_changes")


def max_version_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding's max version, with the number of changes and distinct quantities at that version."""
    ties_df = count_version_ties(
        _read_changes(spark, data_dir), HOLDING_KEY, "updated_at", "quantity"
    )
    return ties_df.withColumnRenamed("values_at_max", "quantities_at_max")


def latest_row_tiebreak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest change per holding for merging, breaking version ties by latest commit."""
    return deduplicate_by_key(
        _read_changes(spark, data_dir),
        HOLDING_KEY,
        ["updated_at", "committed_at", "change_id"],
    )


def rows_at_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdings as of the start of July 2024, including late-arriving changes."""
    return get_rows_as_of(
        _read_changes(spark, data_dir),
        HOLDING_KEY,
        "updated_at",
        timestamp_ntz_literal(date(2024, 7, 1)),
    )


def assign_time_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes and sum their market value for each of the loader's daily, monthly and quarterly slices."""
    return aggregate_by_time_slice(
        _read_changes(spark, data_dir), "updated_at", ["market_value"]
    )


def trailing_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's changes over the previous day, month and three months, as of 15 November 2024."""
    recent_df = explode_trailing_periods(
        _read_changes(spark, data_dir), "updated_at", date(2024, 11, 15)
    )
    return recent_df.groupBy(
        "frequency", "account_tkn_id", "period_start", "period_end"
    ).agg(count("*").alias("row_count"), F.sum("market_value").alias("market_value"))
