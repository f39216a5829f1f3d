"""Cook jobs for the landed feeds. Each returns its table as registered in the catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from tablecook.functions.calendar import timestamp_ntz_literal
from tablecook.functions.conversions import register_sql_functions
from tablecook.functions.names import split_list
from tablecook.jobs.compact import compact_log
from tablecook.jobs.cook import cook_entries, cook_table
from tablecook.jobs.deliveries import read_latest_delivery, read_raw_table
from tablecook.operators.selection import equals_ignore_case, isin_ignore_case
from tablecook.plans.cooking import CookSpec, CookRules
from tablecook.plans.manifest import manifest_entries
from tablecook.plans.preview import preview_cooked_schemas, get_latest_manifest
from tablecook.queries.inputs import (
    YEAR_END_SNAPSHOT,
    get_feed_layout,
    land_feed,
    land_manifest,
)
from tablecook.sources.archive import restore_files, restore_lines
from tablecook.sources.lines import read_lines
from tablecook.sources.metastore import TableName
from tablecook.sources.tables import read_table
from tablecook.workspace import Workspace


def build_cook_spec(
    workspace: Workspace, data_dir: str, feed: str, **settings: object
) -> CookSpec:
    """Build the spec to cook a feed into a table of the same name. A feed with no valid lines yields an empty table."""
    return CookSpec(
        TableName(workspace.database, feed),
        get_feed_layout(workspace.spark, data_dir, feed),
        workspace.folder(f"raw/{feed}"),
        workspace.folder(f"cooked/{feed}"),
        allow_empty=True,
        **settings,
    )


def _cook_feed(
    spark: SparkSession, data_dir: str, feed: str, **settings: object
) -> DataFrame:
    workspace = Workspace(spark)
    land_feed(workspace, data_dir, feed)
    spec = build_cook_spec(workspace, data_dir, feed, **settings)
    cook_table(spark, spec)
    return spark.table(str(spec.table))


def cook_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest price per security and day from the price change log, partitioned by day."""
    return _cook_feed(spark, data_dir, "prices", partition_column="price_date")


def cook_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the index returns into a typed table. There is no version column, so every complete line is kept."""
    return _cook_feed(spark, data_dir, "index_returns")


def cook_output_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a narrow table of closing prices. Deduplication still uses the timestamp omitted from the output."""
    output_columns = split_list("CLOSE_PRICE,Security_ID,price_date,bid_price")
    return _cook_feed(spark, data_dir, "prices", output_columns=output_columns)


def cook_rich_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account details with exact decimals, 64-bit IDs, booleans and timestamps instead of strings."""
    return _cook_feed(spark, data_dir, "account_info", rules=CookRules.RICH)


def cook_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each position snapshot into its own partition, keeping the latest revision of each position."""
    return _cook_feed(
        spark, data_dir, "positions", by_folder=True, current_snapshot=YEAR_END_SNAPSHOT
    )


def cook_legacy_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the position snapshots using the legacy loader's rules, for comparison with its tables."""
    return _cook_feed(
        spark,
        data_dir,
        "positions",
        by_folder=True,
        current_snapshot=YEAR_END_SNAPSHOT,
        rules=CookRules.LEGACY,
    )


def cook_flat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each of the custodian's CSV deliveries into its own partition."""
    return _cook_feed(
        spark, data_dir, "custody", by_folder=True, partition_column="delivery_date"
    )


def cook_pending_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the positions as of 15 October 2024, then backfill, tagging each row with its ``run_no``.

    The second run loads new snapshots and reprocesses September's. Late-arriving files for other months are ignored.
    """
    workspace = Workspace(spark)
    spec = build_cook_spec(
        workspace,
        data_dir,
        "positions",
        by_folder=True,
        current_snapshot="snapshot_date=2024-09-30",
    )
    is_before_cutoff = col("modified_at") < timestamp_ntz_literal(date(2024, 10, 15))
    land_feed(workspace, data_dir, "positions", is_before_cutoff)
    cook_table(spark, spec)
    land_feed(workspace, data_dir, "positions", ~is_before_cutoff)
    backfilled_snapshots = cook_table(spark, spec).snapshots

    run_no = (
        when(col("snapshot_date").isin(*backfilled_snapshots), 2)
        .otherwise(1)
        .alias("run_no")
    )
    output_columns = [
        "snapshot_date",
        "account_code",
        "symbol",
        "lot_count",
        "revision",
    ]
    return spark.table(str(spec.table)).select(*output_columns, run_no)


def cook_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every cook job for the ledger server in the latest manifest and return the outcomes.

    Tables are registered in workspace-scoped databases to avoid overwriting unrelated tables.
    """
    workspace = Workspace(spark)
    scoped_database = concat_ws("_", lit(workspace.name), "hive_database")
    manifest_df = land_manifest(workspace, data_dir).withColumn(
        "hive_database", scoped_database
    )
    entries = manifest_entries(
        manifest_df, equals_ignore_case("source_server", "ledger")
    )
    lines_df = read_table(spark, data_dir, "raw_lines")
    lake_root = workspace.folder("lake")
    has_headers = isin_ignore_case(
        "feed", [entry.raw_path for entry in entries if entry.starts_with_header]
    )
    restore_files(lines_df.where(has_headers), lake_root)
    restore_lines(
        lines_df.where(
            isin_ignore_case("feed", [entry.raw_path for entry in entries])
            & ~has_headers
        ),
        lake_root,
    )
    catalog_df = read_table(spark, data_dir, "column_catalog")
    return cook_entries(
        spark, entries, lake_root, YEAR_END_SNAPSHOT, catalog_df
    ).outcomes.drop("error")


def resolve_cooked_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns, types and partitioning that each entry in the latest manifest will produce."""
    manifest_df = get_latest_manifest(read_table(spark, data_dir, "load_manifest"))
    return preview_cooked_schemas(
        manifest_df, read_table(spark, data_dir, "column_catalog"), "snapshot_date"
    )


def read_newest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the custodian's most recently modified delivery as string columns."""
    raw_folder = land_feed(Workspace(spark), data_dir, "custody")
    return read_latest_delivery(
        spark, raw_folder, get_feed_layout(spark, data_dir, "custody")
    )


def sql_conversion_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw price fields alongside their converted values, using the SQL functions as an analyst would."""
    raw_folder = land_feed(Workspace(spark), data_dir, "prices")
    register_sql_functions(spark)
    return spark.sql(
        """
        SELECT volume AS volume_text, convert_int(volume) AS volume,
               close_price AS price_text, convert_double(close_price) AS close_price,
               last_updated AS updated_text, convert_day(last_updated) AS updated_day
        FROM {prices}
        """,
        prices=read_raw_table(
            spark, raw_folder, get_feed_layout(spark, data_dir, "prices")
        ),
    )


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the price change log by dropping lines that no cook job would keep, and return the rest."""
    raw_folder = land_feed(Workspace(spark), data_dir, "prices")
    compact_log(
        spark, raw_folder, get_feed_layout(spark, data_dir, "prices"), allow_empty=True
    )
    return read_lines(spark, raw_folder).select("line_text")
