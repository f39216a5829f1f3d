"""Streaming jobs over the asset manager's inputs. Each processes all available data and returns its output table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablecook.functions.calendar import timestamp_ntz_literal
from tablecook.queries.cooking import build_cook_spec
from tablecook.queries.inputs import ACCOUNT_KEY, QUARTER, move_keys_first, land_feed
from tablecook.sources.raw import RawFolder
from tablecook.sources.stored import StoredTable
from tablecook.sources.tables import stream_table
from tablecook.streaming.batches import SLICE_DAY, SLICE_MONTH, StreamRunConfig
from tablecook.streaming.cooking import cook_stream
from tablecook.streaming.landing import land_changes
from tablecook.streaming.merging import merge_snapshot_stream
from tablecook.streaming.monitoring import (
    ALERT_DAY,
    maintain_slice_states,
    raise_failure_alerts,
)
from tablecook.streaming.totals import maintain_slice_totals
from tablecook.workspace import Workspace


def _build_available_now_run(workspace: Workspace) -> StreamRunConfig:
    return StreamRunConfig(workspace.folder("checkpoint"))


def _cook_with_restart(
    spark: SparkSession, data_dir: str, feed: str, **settings: object
) -> DataFrame:
    """Cook the files that landed before December 2024, then restart from the checkpoint to cook the rest."""
    workspace = Workspace(spark)
    spec = build_cook_spec(workspace, data_dir, feed, **settings)
    before_cutoff = col("modified_at") < timestamp_ntz_literal(date(2024, 12, 1))
    for arrival_filter in (before_cutoff, ~before_cutoff):
        land_feed(workspace, data_dir, feed, arrival_filter)
        cook_stream(spark, spec, _build_available_now_run(workspace)).awaitTermination()
    return spark.table(str(spec.table))


def stream_cook_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the latest prices incrementally as weekly files land, without reprocessing the full change log."""
    return _cook_with_restart(spark, data_dir, "prices", partition_column="price_date")


def stream_cook_flat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each custodian file to its delivery date partition exactly once, as it arrives."""
    return _cook_with_restart(
        spark, data_dir, "custody", by_folder=True, partition_column="delivery_date"
    )


def stream_land_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write streamed changes with a nonzero quantity to the raw change log, including late and unversioned ones."""
    workspace = Workspace(spark)
    changes = stream_table(spark, data_dir, "holding_changes")
    raw_folder = workspace.folder("raw/holdings")
    land_changes(
        changes.where("quantity <> 0"), raw_folder, _build_available_now_run(workspace)
    ).awaitTermination()
    return RawFolder(spark, raw_folder).read(changes.schema)


def stream_merge_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed account summaries, taking each key from the latest snapshot in which it is unique."""
    workspace = Workspace(spark)
    snapshots = stream_table(spark, data_dir, "account_summary")
    serving = StoredTable(spark, workspace.folder("serving/account_summary"), QUARTER)
    merge_snapshot_stream(
        snapshots,
        serving,
        ACCOUNT_KEY,
        "copied_on",
        _build_available_now_run(workspace),
    ).awaitTermination()
    return move_keys_first(serving.read(), ACCOUNT_KEY)


def stream_slice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the running count and total market value of changes per account and monthly slice."""
    workspace = Workspace(spark)
    changes = stream_table(spark, data_dir, "holding_changes")
    folder = workspace.folder("totals")
    config = _build_available_now_run(workspace)
    maintain_slice_totals(
        changes, folder, ["account_tkn_id"], "updated_at", ["market_value"], config
    ).awaitTermination()
    return StoredTable(spark, folder).read().drop(SLICE_MONTH)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per attempt that ended in an execution failure, ignoring duplicate log records."""
    workspace = Workspace(spark)
    attempts = stream_table(spark, data_dir, "activity_runs")
    raise_failure_alerts(
        attempts, workspace.folder("alerts"), _build_available_now_run(workspace)
    ).awaitTermination()
    return StoredTable(spark, workspace.folder("alerts")).read().drop(ALERT_DAY)


def stream_slice_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current state of every slice from the stream of attempts."""
    workspace = Workspace(spark)
    attempts = stream_table(spark, data_dir, "activity_runs")
    maintain_slice_states(
        attempts, workspace.folder("states"), _build_available_now_run(workspace)
    ).awaitTermination()
    return StoredTable(spark, workspace.folder("states")).read().drop(SLICE_DAY)
