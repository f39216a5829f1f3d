"""Queries that replicate source views into serving tables by replaying snapshots, and audit those snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when
from pyspark.sql.types import StructType

from tablecook.errors import TablecookError
from tablecook.frames import create_report_df
from tablecook.functions.calendar import (
    Frequency,
    timestamp_ntz_literal,
    slices_spanning,
    time_slice,
)
from tablecook.functions.names import find_name
from tablecook.jobs.activity_log import RUN_LOG_SCHEMA
from tablecook.jobs.replicate import Replicator, copies_by_day, replicate_tables
from tablecook.jobs.runner import RunReport
from tablecook.operators.compare import diff_snapshots, compute_merge_stats
from tablecook.operators.dictionary import filter_views
from tablecook.operators.graphs import tree_depths
from tablecook.plans.replication import Replication, replications
from tablecook.queries.inputs import (
    ACCOUNT_KEY,
    PERFORMANCE_KEY,
    QUARTER,
    move_keys_first,
)
from tablecook.sources.stored import StoredTable
from tablecook.sources.tables import read_table
from tablecook.workspace import Workspace

# Merge keys for each replicated table. Tables without keys are fully reloaded.
REPLICATED_TABLES = {
    "account_summary": ACCOUNT_KEY,
    "portfolio_performance": PERFORMANCE_KEY,
    "securities": (),
    "restrictions": (),
}
# Replication frequency for tables that are copied less often than daily.
CALENDARS = {
    "portfolio_performance": Frequency.QUARTERLY,
    "securities": Frequency.MONTHLY,
    "restrictions": Frequency.MONTHLY,
}

Snapshots = Mapping[date, DataFrame]


def _get_serving_table(space: Workspace, plan: Replication) -> StoredTable:
    partition_by = QUARTER if set(QUARTER) <= set(plan.keys) else ()
    return StoredTable(
        space.spark, space.folder(f"serving/{plan.qualified_source}"), partition_by
    )


def _build_replicator(
    space: Workspace,
    table: str,
    columns: Sequence[str],
    job_name: str = "main",
    **settings: object,
) -> Replicator:
    plan = Replication(table, table, tuple(columns), **settings)
    return Replicator(
        space.spark,
        plan,
        _get_serving_table(space, plan),
        space.folder(f"jobs/{job_name}"),
    )


def reload_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully reload securities from each monthly snapshot, repeat the last load and return the serving table."""
    history_df = read_table(spark, data_dir, "securities")
    job = _build_replicator(
        Workspace(spark), "securities", history_df.drop("copied_on").columns
    )
    snapshots = copies_by_day(history_df, "copied_on")
    job.catch_up(snapshots)
    if snapshots:
        job.run(snapshots[max(snapshots)], max(snapshots))
    job.target.create(history_df.drop("copied_on").schema)
    return job.target.read()


def merge_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert performance figures into the serving table, retaining earlier quarters and updating restated ones."""
    history_df = read_table(spark, data_dir, "portfolio_performance")
    job = _build_replicator(
        Workspace(spark),
        "portfolio_performance",
        history_df.columns,
        keys=PERFORMANCE_KEY,
    )
    job.target.create(history_df.schema)
    job.catch_up(copies_by_day(history_df, "copied_on"))
    return move_keys_first(job.target.read(), PERFORMANCE_KEY)


def merge_daily_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily account summaries into the serving table, restarting a final run interrupted after staging."""
    history_df = read_table(spark, data_dir, "account_summary")
    job = _build_replicator(
        Workspace(spark), "account_summary", history_df.columns, keys=ACCOUNT_KEY
    )
    job.target.create(history_df.schema)
    snapshots = copies_by_day(history_df, "copied_on")
    if snapshots:
        *completed_days, last_day = snapshots
        job.catch_up({day: snapshots[day] for day in completed_days})
        job.stage(snapshots[last_day], last_day)
    job.catch_up(snapshots)
    return move_keys_first(job.target.read(), ACCOUNT_KEY)


def merge_delete_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge securities into the serving table, deleting rows that are no longer in the source."""
    history_df = read_table(spark, data_dir, "securities")
    job = _build_replicator(
        Workspace(spark),
        "securities",
        history_df.columns,
        keys=("security_id",),
        delete_missing=True,
    )
    job.target.create(history_df.schema)
    job.catch_up(copies_by_day(history_df, "copied_on"))
    return job.target.read()


def merge_overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge account summaries from overlapping quarterly and daily jobs that both stage before either merges."""
    space = Workspace(spark)
    history_df = read_table(spark, data_dir, "account_summary")
    run_dates = {"quarterly": date(2024, 10, 13), "daily": date(2024, 10, 14)}
    staged_runs = []
    for job_name, run_date in run_dates.items():
        job = _build_replicator(
            space, "account_summary", history_df.columns, job_name, keys=ACCOUNT_KEY
        )
        staged_runs.append(
            (job, job.stage(history_df.where(col("copied_on") == run_date), run_date))
        )
    for job, staged_snapshot in staged_runs:
        job.merge(staged_snapshot)
    output_cols = [
        "account_tkn_id",
        *QUARTER,
        "adviser_tkn_id",
        "market_value",
        "cost_basis",
        "copied_on",
    ]
    return job.target.read().select(*output_cols)


def replicate_table_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the reporting database's views in parallel and return read, rejected and served row counts."""
    space = Workspace(spark)
    columns_df = filter_views(read_table(spark, data_dir, "source_columns")).where(
        col("database_name") == "reporting"
    )
    plans = replications(columns_df, REPLICATED_TABLES)

    def read_snapshots(plan: Replication) -> dict[date, DataFrame]:
        return copies_by_day(
            read_table(spark, data_dir, plan.target.lower()), "copied_on"
        )

    report = replicate_tables(
        spark,
        [plan for plan in plans if find_name(plan.target, REPLICATED_TABLES)],
        read_snapshots,
        lambda plan: _get_serving_table(space, plan),
        space.folder("jobs"),
    )
    return report.outcomes.drop("error")


def replicate_missed_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip each table's second-latest snapshot, catch up in a second pass and report on monthly and quarterly slices.

    Readiness after each pass and copied row counts come from the run log; final served row counts come from
    the serving tables. A slice without a snapshot is never ready.
    """
    space = Workspace(spark)
    history_dfs = {table: read_table(spark, data_dir, table) for table in CALENDARS}
    snapshots = {
        table: copies_by_day(history_df, "copied_on")
        for table, history_df in history_dfs.items()
    }
    plans = [
        Replication(
            table,
            table,
            tuple(history_df.columns),
            REPLICATED_TABLES[table],
            frequency=CALENDARS[table],
        )
        for table, history_df in history_dfs.items()
    ]
    run_log = StoredTable(spark, space.folder("jobs/run_log"))
    run_log.create(StructType.fromDDL(RUN_LOG_SCHEMA))
    for plan in plans:
        _get_serving_table(space, plan).create(history_dfs[plan.source].schema)

    first_pass = _run_replication(
        space,
        plans,
        {table: _drop_second_latest(snapshots[table]) for table in snapshots},
    )
    _run_replication(space, plans, snapshots)

    is_ready = col("dataset") == col("job_name")
    succeeded_df = run_log.read().where(col("slice_state") == "Ready")
    log_metrics_df = succeeded_df.select(
        col("job_name").alias("source_table"),
        "slice_start",
        "slice_end",
        (
            is_ready & (col("ended_at") <= timestamp_ntz_literal(first_pass.ended_at))
        ).alias("ready_pass1"),
        is_ready.alias("ready_pass2"),
        when(col("activity") == "copy", col("row_count")).alias("rows_copied"),
    )
    dfs = [
        _build_slice_calendar(spark, snapshots),
        log_metrics_df,
        *(_get_served_slices(space, plan) for plan in plans),
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined_df.groupBy("source_table", "slice_start", "slice_end").agg(
        *(
            coalesce(bool_or(name), lit(False)).alias(name)
            for name in ("ready_pass1", "ready_pass2")
        ),
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("rows_copied", "rows_serving")
        ),
    )


def _drop_second_latest(snapshots: Snapshots) -> Snapshots:
    skipped_days = sorted(snapshots)[-2:-1]
    return {
        day: snapshot_df
        for day, snapshot_df in snapshots.items()
        if day not in skipped_days
    }


def _run_replication(
    space: Workspace, plans: Sequence[Replication], snapshots: Mapping[str, Snapshots]
) -> RunReport:
    get_target = partial(_get_serving_table, space)
    report = replicate_tables(
        space.spark,
        plans,
        lambda plan: snapshots[plan.source],
        get_target,
        space.folder("jobs"),
    )
    if report.failed:
        raise TablecookError(
            "; ".join(row.error for row in report.outcomes.collect() if row.error)
        )
    return report


def _build_slice_calendar(
    spark: SparkSession, snapshots: Mapping[str, Snapshots]
) -> DataFrame:
    """Return each table's slices from its first snapshot to its last."""
    slices = [
        (table, *(datetime.combine(day, time()) for day in (period.start, period.end)))
        for table, days in snapshots.items()
        for period in slices_spanning(days, CALENDARS[table])
    ]
    return create_report_df(
        spark,
        slices,
        "source_table STRING, slice_start TIMESTAMP_NTZ, slice_end TIMESTAMP_NTZ",
    )


def _get_served_slices(space: Workspace, plan: Replication) -> DataFrame:
    """Return the slice and served row count for each snapshot with rows in the serving table."""
    counts_df = (
        _get_serving_table(space, plan)
        .read()
        .groupBy("copied_on")
        .agg(count("*").alias("rows_serving"))
    )
    slices_df = counts_df.withColumn(
        "slice", time_slice(col("copied_on"), plan.frequency)
    )
    return slices_df.select(
        lit(plan.source).alias("source_table"), "slice.*", "rows_serving"
    )


def merge_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, updated, unchanged, rejected and missing account keys for each daily merge."""
    return compute_merge_stats(
        read_table(spark, data_dir, "account_summary"), ACCOUNT_KEY, "copied_on"
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the securities added, removed or changed in each monthly snapshot."""
    return diff_snapshots(
        read_table(spark, data_dir, "securities"), ["security_id"], "copied_on"
    )


def reload_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each restriction's hierarchy depth so parents can be loaded first, flagging orphans and cycles."""
    restrictions_df = read_table(spark, data_dir, "restrictions")
    return tree_depths(
        restrictions_df, ["copied_on"], "restriction_id", "parent_restriction_id"
    )
