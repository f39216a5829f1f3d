"""Forecast load durations and expected row counts from run log history.

Both models are fitted with aggregations, so training shuffles only a few values per group and task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    regr_slope,
    when,
)

from tablecook.functions.calendar import timestamp_ntz_literal, seconds_between
from tablecook.operators.keys import count_rows_per_key, skew_aware_left_join
from tablecook.operators.runlog import DATASET_KEY

TIMED_ACTIVITIES = ("copy", "merge")
# Prior weight: each installation's bias is smoothed as if it had this many extra attempts with zero residual.
PRIOR_ATTEMPTS = 10
# Clamping to this bound keeps exp() positive and finite.
_LOG_BOUND = 700.0


def _linear_fit_aggregates(x: str, y: str) -> list[Column]:
    """Return least-squares ``slope`` and ``intercept`` aggregates. The slope is zero if ``x`` is constant."""
    slope = coalesce(when(F.min(x) < F.max(x), regr_slope(y, x)), lit(0.0))
    return [slope.alias("slope"), (avg(y) - slope * avg(x)).alias("intercept")]


def predict_durations(attempts: DataFrame, cutoff: date) -> DataFrame:
    """Return ``predicted_seconds`` for successful copies and merges that started on or after ``cutoff``.

    Duration is modelled as a power law of the row count, fitted per activity on earlier attempts. Each
    installation also gets a bias term, which is shrunk towards zero when it has few attempts.
    """
    valid_attempts = attempts.where(
        (col("status") == "Succeeded")
        & col("activity").isin(*TIMED_ACTIVITIES)
        & (col("row_count") >= 0)
        & (col("ended_at") > col("started_at"))
    )
    is_before_cutoff = col("started_at") < timestamp_ntz_literal(cutoff)
    input_columns = ["attempt_id", "factory_id", "activity", "row_count"]
    log_seconds = log(seconds_between(col("started_at"), col("ended_at"))).alias(
        "log_seconds"
    )
    train_df = (
        valid_attempts.where(is_before_cutoff)
        .select(*input_columns, log1p("row_count").alias("log_rows"), log_seconds)
        .distinct()
    )

    # Safe to broadcast: at most one row per activity in TIMED_ACTIVITIES.
    coefficients = broadcast(
        train_df.groupBy("activity").agg(
            *_linear_fit_aggregates("log_rows", "log_seconds")
        )
    )
    log_baseline = col("intercept") + col("slope") * log1p("row_count")
    bias = F.sum(col("log_seconds") - log_baseline) / (count("*") + PRIOR_ATTEMPTS)
    factory_biases = count_rows_per_key(
        train_df.join(coefficients, "activity"), ["factory_id"], bias.alias("pace")
    )

    scoring_df = (
        valid_attempts.where(~is_before_cutoff)
        .select(*input_columns)
        .distinct()
        .join(coefficients, "activity")
    )
    log_prediction = log_baseline + coalesce("pace", lit(0.0))
    seconds = exp(greatest(least(log_prediction, lit(_LOG_BOUND)), lit(-_LOG_BOUND)))
    return skew_aware_left_join(scoring_df, factory_biases, ["factory_id"]).select(
        "attempt_id", "activity", "row_count", seconds.alias("predicted_seconds")
    )


def check_row_counts(
    attempts: DataFrame, cutoff: date, tolerance: float = 0.5, min_slices: int = 3
) -> DataFrame:
    """Return successful copies of slices from ``cutoff`` on, with ``expected_rows`` and a ``suspicious`` flag.

    Each dataset's trend is a least-squares fit over its earlier slices; at least ``min_slices`` are
    required. A copy is suspicious if its relative deviation from the trend exceeds ``tolerance``, as
    happens with empty or duplicated loads.
    """
    is_successful_copy = (col("activity") == "copy") & (col("status") == "Succeeded")
    days_since_cutoff = (
        seconds_between(timestamp_ntz_literal(cutoff), col("slice_start")).cast(
            "double"
        )
        / 86_400
    )
    copies = (
        attempts.where(is_successful_copy & col("row_count").isNotNull())
        .select("attempt_id", *DATASET_KEY, "slice_start", "row_count")
        .distinct()
        .withColumn("day", days_since_cutoff)
    )
    is_before_cutoff = col("slice_start") < timestamp_ntz_literal(cutoff)
    slice_count = count_distinct("slice_start").alias("slices")
    trends = count_rows_per_key(
        copies.where(is_before_cutoff),
        DATASET_KEY,
        *_linear_fit_aggregates("day", "row_count"),
        slice_count,
    )
    scoring_df = skew_aware_left_join(
        copies.where(~is_before_cutoff), trends, DATASET_KEY
    ).where(col("slices") >= min_slices)
    expected_rows = greatest(col("intercept") + col("slope") * col("day"), lit(1.0))
    is_within_tolerance = col("row_count").between(
        (1 - tolerance) * expected_rows, (1 + tolerance) * expected_rows
    )
    return scoring_df.select(
        "attempt_id",
        *DATASET_KEY,
        "row_count",
        expected_rows.alias("expected_rows"),
        (~is_within_tolerance).alias("suspicious"),
    )
