"""Reports on a run log, which has one row per attempt to produce one time slice of a dataset.

The schema is :data:`tablecook.jobs.activity_log.RUN_LOG_SCHEMA`. The log may contain duplicate rows, and
states are case-insensitive. A slice's state is determined by its latest attempt.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from tablecook.functions.calendar import (
    Frequency,
    timestamp_ntz_literal,
    subtract_months,
    seconds_between,
    trailing_period,
)
from tablecook.operators.graphs import find_reachable_nodes
from tablecook.operators.intervals import find_interval_gaps
from tablecook.operators.keys import (
    KEY_ROW_COUNT,
    null_safe_join,
    count_rows_per_key,
    skew_aware_left_join,
)

DATASET_KEY = ["factory_id", "dataset"]
SLICE_KEY = [*DATASET_KEY, "slice_start", "slice_end"]


def _last_attempt_value(name: str) -> Column:
    """Return an aggregate for column ``name`` of the last attempt to start, breaking ties by highest ID."""
    return max_by(name, struct("started_at", "attempt_id")).alias(name)


def _has_state(state: str) -> Column:
    return lower("slice_state") == state


def get_attempts_as_of(attempts: DataFrame, as_of: datetime) -> DataFrame:
    """Return the attempts that started before ``as_of``."""
    return attempts.where(col("started_at") < timestamp_ntz_literal(as_of))


def get_slice_states(attempts: DataFrame) -> DataFrame:
    """Return each slice's ``attempt_count`` and the state, ID, job and error of its latest attempt."""
    latest_values = map(
        _last_attempt_value, ["slice_state", "attempt_id", "job_name", "error_message"]
    )
    return attempts.groupBy(*SLICE_KEY).agg(
        *latest_values, count_distinct("attempt_id").alias("attempt_count")
    )


def get_ready_slices(attempts: DataFrame) -> DataFrame:
    """Return the slices whose latest state is ready."""
    return (
        attempts.groupBy(*SLICE_KEY)
        .agg(_last_attempt_value("slice_state"))
        .where(_has_state("ready"))
        .select(*SLICE_KEY)
    )


def get_failed_attempts(
    attempts: DataFrame, as_of: datetime, days: int = 1
) -> DataFrame:
    """Return execution failures for slices that ended in the last ``days`` days and are still failed."""
    recent_attempts = get_attempts_as_of(attempts, as_of).where(
        col("slice_end") > timestamp_ntz_literal(as_of - timedelta(days=days))
    )
    states = count_rows_per_key(
        recent_attempts, SLICE_KEY, _last_attempt_value("slice_state")
    )
    output_columns = [
        "attempt_id",
        "factory_id",
        "job_name",
        "activity",
        "slice_start",
        "slice_end",
        "error_message",
    ]
    failures = (
        recent_attempts.where(lower("status").contains("failedexecution"))
        .select(*output_columns, "dataset")
        .distinct()
    )
    return skew_aware_left_join(
        failures, states, SLICE_KEY, where=lower("slice_state").contains("failed")
    ).select(*output_columns)


def _get_last_month_states(attempts: DataFrame, as_of: datetime) -> DataFrame:
    is_in_lookback = col("slice_end") > timestamp_ntz_literal(subtract_months(as_of, 1))
    return get_slice_states(get_attempts_as_of(attempts, as_of).where(is_in_lookback))


def get_latest_failed_slices(attempts: DataFrame, as_of: datetime) -> DataFrame:
    """Return each dataset's latest failed slice in the last month, by end time."""
    states = _get_last_month_states(attempts, as_of)
    failed_slices = states.where(
        (col("slice_start") < timestamp_ntz_literal(as_of)) & _has_state("failed")
    )
    latest = failed_slices.groupBy(*DATASET_KEY).agg(
        F.max(struct("slice_end", "slice_start", "attempt_id")).alias("last")
    )
    return latest.select(
        *DATASET_KEY, "last.slice_start", "last.slice_end", "last.attempt_id"
    )


def get_recently_ended_slices(attempts: DataFrame, as_of: datetime) -> DataFrame:
    """Return all slices that ended within the last month, regardless of state."""
    states = _get_last_month_states(attempts, as_of)
    return states.where(col("slice_end") < timestamp_ntz_literal(as_of)).select(
        *SLICE_KEY, "slice_state", "attempt_count"
    )


def get_slices_to_rerun(attempts: DataFrame) -> DataFrame:
    """Return failed slices and their upstream dependencies in the same job, with the ``new_state`` for a rerun.

    Datasets the job produces are reset to ``Waiting``. External inputs, which it only reads, are ``Ready``.
    """
    job_keys = ["factory_id", "job_name"]
    failed_slices = get_slice_states(attempts).where(_has_state("failed"))
    edges = attempts.select(
        *job_keys, "dataset", explode("input_datasets").alias("needs")
    ).dropna(subset="needs")
    rerun_slices = find_reachable_nodes(
        failed_slices.select(*job_keys, "dataset", "slice_start", "slice_end"),
        edges,
        job_keys,
        "dataset",
    )
    join_keys = [*job_keys, "dataset"]
    job_outputs = (
        attempts.select(join_keys).distinct().withColumn("new_state", lit("Waiting"))
    )
    states = null_safe_join(
        count_rows_per_key(rerun_slices, join_keys), job_outputs, join_keys, "left"
    ).fillna({"new_state": "Ready"})
    return skew_aware_left_join(rerun_slices, states, join_keys).drop(KEY_ROW_COUNT)


def summarize_runs(attempts: DataFrame) -> DataFrame:
    """Return each run's table counts and timing. End time and duration are null until all attempts have ended."""
    tables = attempts.groupBy("run_id", "job_name").agg(
        bool_or(_has_state("failed")).alias("has_failed"),
        bool_and(col("ended_at").isNotNull()).alias("has_ended"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    runs = tables.groupBy("run_id").agg(
        count("*").alias("tables_attempted"),
        count_if("has_failed").alias("tables_failed"),
        F.min("started_at").alias("started_at"),
        when(bool_and("has_ended"), F.max("ended_at")).alias("ended_at"),
    )
    elapsed = floor(seconds_between(col("started_at"), col("ended_at")))
    return runs.withColumn("elapsed_seconds", elapsed.cast("long"))


def compute_period_readiness(attempts: DataFrame, as_of: datetime) -> DataFrame:
    """Count slices by state per installation and trailing period, with a ``verdict``: failed, ready or waiting."""
    periods = {
        frequency.value: trailing_period(frequency, as_of) for frequency in Frequency
    }
    start = col("slice_start")
    end = col("slice_end")
    earliest_start = min(period.start for period in periods.values())
    states = get_slice_states(
        get_attempts_as_of(attempts, as_of).where(
            end > timestamp_ntz_literal(earliest_start)
        )
    )
    overlapping_periods = array(
        *(when(period.overlaps(start, end), name) for name, period in periods.items())
    )
    counts = (
        states.select(
            "factory_id", "slice_state", explode(overlapping_periods).alias("frequency")
        )
        .dropna(subset="frequency")
        .groupBy("factory_id", "frequency")
        .agg(
            count("*").alias("slice_count"),
            count_if(_has_state("ready")).alias("ready_count"),
            count_if(_has_state("failed")).alias("failed_count"),
        )
    )
    verdict = (
        when(col("failed_count") > 0, "failed")
        .when(col("ready_count") == col("slice_count"), "ready")
        .otherwise("waiting")
    )
    return counts.withColumn("verdict", verdict)


def find_coverage_gaps(attempts: DataFrame) -> DataFrame:
    """Return each dataset's time ranges not covered by a ready slice: failed, unfinished or never run."""
    return find_interval_gaps(
        get_slice_states(attempts),
        DATASET_KEY,
        "slice_start",
        "slice_end",
        _has_state("ready"),
    )
