"""Monitoring reports on the run log. Lookback windows are relative to 18:00 on 13 October 2024."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tablecook.operators import forecasts, runlog
from tablecook.operators.selection import matches_any
from tablecook.sources.tables import read_table

AS_OF = datetime(2024, 10, 13, 18)
# Models are trained on data before this date and applied to data from this date onward.
TRAINING_END_DATE = date(2024, 10, 1)


def _read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_runs")


def _read_serving_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_attempts(spark, data_dir).where(matches_any("dataset", ["web_"]))


def failed_runs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed attempts and their errors for the last day's slices that are still in a failed state."""
    return runlog.get_failed_attempts(_read_attempts(spark, data_dir), AS_OF)


def rerun_latest_failed_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each serving dataset's latest failed slice in the last month, for a rerun."""
    return runlog.get_latest_failed_slices(
        _read_serving_attempts(spark, data_dir), AS_OF
    )


def rerun_ended_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all serving dataset slices that ended in the last month, for a bulk rerun."""
    return runlog.get_recently_ended_slices(
        _read_serving_attempts(spark, data_dir), AS_OF
    )


def rerun_upstream_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slices a rerun must reset: failed slices and their upstream dependencies in the same job."""
    return runlog.get_slices_to_rerun(_read_attempts(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's attempted and failed table counts, start and end times, and duration."""
    return runlog.summarize_runs(_read_attempts(spark, data_dir))


def trailing_period_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each installation's slices for the previous day, month and three months are ready."""
    return runlog.compute_period_readiness(_read_attempts(spark, data_dir), AS_OF)


def slice_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges in which a dataset has no ready slice, to plan backfills."""
    return runlog.find_coverage_gaps(_read_attempts(spark, data_dir))


def learn_activity_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each recent copy and merge activity from its row count, to plan load windows."""
    return forecasts.predict_durations(
        _read_attempts(spark, data_dir), TRAINING_END_DATE
    )


def learn_expected_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each recent copy activity's row count with its dataset's growth trend and flag outliers."""
    return forecasts.check_row_counts(
        _read_attempts(spark, data_dir), TRAINING_END_DATE
    )
