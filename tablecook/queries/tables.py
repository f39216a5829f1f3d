"""Data lake table queries: materialized views, partition maintenance and partition reads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    desc,
    lit,
    row_number,
    trunc,
)

from tablecook.functions.calendar import quarter_start
from tablecook.functions.names import quote_name
from tablecook.jobs.materialize import (
    OPEN_PERIODS_TABLE,
    materialize_view,
    get_open_periods,
)
from tablecook.jobs.reprocess import reprocess_period
from tablecook.operators.keys import (
    KEY_ROW_COUNT,
    MAX_BROADCAST_KEYS,
    is_hot_key,
    null_safe_join,
    count_rows_per_key,
)
from tablecook.queries.inputs import (
    IS_CURRENT,
    METRIC_COLUMNS,
    WAS_PUBLISHED,
    filter_committed_before,
)
from tablecook.sources.metastore import TableName, get_registered_partitions
from tablecook.sources.stored import StoredTable
from tablecook.sources.tables import read_table, table_path
from tablecook.workspace import Workspace

# The reporting period of a change: the calendar quarter of its business date, such as 2024Q3.
PERIOD_OF_CHANGE = "concat(year(as_of_date), 'Q', quarter(as_of_date))"

OPEN_HOLDINGS_VIEW = """
    SELECT account_tkn_id, security_id, change_id, as_of_date, quantity, market_value, note, updated_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY account_tkn_id, security_id ORDER BY updated_at DESC, change_id DESC
        ) AS place
        FROM {database}.holding_changes
    )
    WHERE place = 1 AND quantity <> 0
"""

# Pre-aggregate changes per holding and period, so that holdings with many changes enter the join as one row.
# Widely held securities are salted (the "lane" column), and cash, which has no match, is spread over all tasks.
# The MERGE hint prevents broadcasting the securities: Spark sizes them by their compressed files and ignores salting.
_SALT_BUCKETS = 64
COUNTRY_ACTIVITY_VIEW = f"""
    WITH countries AS (
        SELECT security_id, min(country) AS country FROM {{database}}.securities
        WHERE copied_on = (SELECT max(copied_on) FROM {{database}}.securities)
        GROUP BY security_id
    ),
    countries_by_lane AS (SELECT *, explode(sequence(0, {{lanes}} - 1)) AS lane FROM countries),
    activity AS (
        SELECT account_tkn_id, security_id, {PERIOD_OF_CHANGE} AS reportingperiodname,
               nvl2(security_id, pmod(hash(account_tkn_id), {{lanes}}), hash(account_tkn_id)) AS lane,
               count(*) AS change_count, sum(market_value) AS market_value
        FROM {{database}}.holding_changes WHERE as_of_date IS NOT NULL
        GROUP BY ALL
    )
    SELECT /*+ MERGE(countries_by_lane) */
           account_tkn_id, country, reportingperiodname, sum(change_count) AS change_count,
           CAST(sum(market_value) AS DECIMAL(29, 4)) AS market_value
    FROM activity LEFT JOIN countries_by_lane USING (security_id, lane)
    GROUP BY ALL
"""


def define_view(workspace: Workspace, name: str, query: str) -> None:
    """Create or replace a view in the workspace's database."""
    workspace.spark.sql(
        f"CREATE OR REPLACE VIEW {quote_name(workspace.database, name)} AS {query}"
    )


def create_input_view(
    workspace: Workspace,
    data_dir: str,
    name: str,
    condition: str = "true",
    columns: str = "*",
) -> None:
    """Expose an input table as a read-only view in the workspace's database."""
    source = quote_name("parquet", table_path(data_dir, name))
    define_view(workspace, name, f"SELECT {columns} FROM {source} WHERE {condition}")


def materialize_view_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the open holdings as of mid-2024, then run a full refresh with all changes."""
    workspace = Workspace(spark)
    for commit_filter in ("committed_at < TIMESTAMP_NTZ '2024-07-01'", "true"):
        create_input_view(workspace, data_dir, "holding_changes", commit_filter)
        define_view(
            workspace,
            "open_holdings",
            OPEN_HOLDINGS_VIEW.format(database=workspace.database),
        )
        table = materialize_view(spark, workspace.database, "open_holdings")
    return spark.table(str(table.name))


def _create_stale_metrics_table(spark: SparkSession, data_dir: str) -> str:
    """Materialize the last published metrics, point their view at current data, and return the database name."""
    workspace = Workspace(spark)
    columns = ", ".join(METRIC_COLUMNS)
    create_input_view(workspace, data_dir, OPEN_PERIODS_TABLE)
    create_input_view(workspace, data_dir, "reporting_metrics", WAS_PUBLISHED, columns)
    materialize_view(
        spark,
        workspace.database,
        "reporting_metrics",
        "reportingperiodname",
        backfill=True,
    )
    create_input_view(workspace, data_dir, "reporting_metrics", IS_CURRENT, columns)
    return workspace.database


def materialize_open_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored metrics twice. Open periods are updated; all others keep their published values."""
    database = _create_stale_metrics_table(spark, data_dir)
    for _ in range(2):
        table = materialize_view(
            spark, database, "reporting_metrics", "ReportingPeriodName"
        )
    return spark.table(str(table.name))


def materialize_backfill_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored metrics and backfill the closed periods that were computed late."""
    database = _create_stale_metrics_table(spark, data_dir)
    table = materialize_view(
        spark, database, "reporting_metrics", "reportingperiodname", backfill=True
    )
    return spark.table(str(table.name))


def _salt_bucket_count_sql(changes: DataFrame) -> str:
    """Return SQL for a security's salt bucket count. Each bucket replicates its row, so only hot keys are salted.

    The count only reduces join skew; it does not affect the result.
    """
    key_counts = count_rows_per_key(
        changes.where(col("security_id").isNotNull()), ["security_id"]
    )
    hot_keys = (
        key_counts.where(is_hot_key(col(KEY_ROW_COUNT)))
        .orderBy(desc(KEY_ROW_COUNT))
        .take(MAX_BROADCAST_KEYS)
    )
    hot_keys_sql = ", ".join(str(row.security_id) for row in hot_keys)
    return (
        f"if(security_id IN ({hot_keys_sql}), {_SALT_BUCKETS}, 1)" if hot_keys else "1"
    )


def define_country_activity(workspace: Workspace, data_dir: str) -> None:
    """Define the ``country_activity`` view over the date ranges of the open periods.

    Date range predicates can be pushed down to the scan, unlike a filter on the derived period name.
    """
    period_starts = filter(
        None,
        map(
            quarter_start,
            get_open_periods(read_table(workspace.spark, data_dir, OPEN_PERIODS_TABLE)),
        ),
    )
    predicates = [
        f"as_of_date >= DATE '{day}' AND as_of_date < add_months(DATE '{day}', 3)"
        for day in period_starts
    ]
    create_input_view(
        workspace, data_dir, "holding_changes", " OR ".join(predicates) or "false"
    )
    for name in ("securities", OPEN_PERIODS_TABLE):
        create_input_view(workspace, data_dir, name)
    bucket_count_sql = _salt_bucket_count_sql(
        workspace.spark.table(quote_name(workspace.database, "holding_changes"))
    )
    define_view(
        workspace,
        "country_activity",
        COUNTRY_ACTIVITY_VIEW.format(
            database=workspace.database, lanes=bucket_count_sql
        ),
    )


def materialize_joined_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the count and market value of changes per account and security country for the open periods."""
    workspace = Workspace(spark)
    define_country_activity(workspace, data_dir)
    table = materialize_view(
        spark, workspace.database, "country_activity", "reportingperiodname"
    )
    return spark.table(str(table.name))


def reprocess_trailing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the changes by month as of 1 October 2024, then reprocess the trailing three months on 15 November."""
    changes = read_table(spark, data_dir, "holding_changes").where(
        col("as_of_date").isNotNull()
    )
    output_columns = [
        "change_id",
        "account_tkn_id",
        "security_id",
        "as_of_date",
        "market_value",
        "committed_at",
    ]
    monthly_df = changes.select(
        *output_columns, trunc("as_of_date", "month").alias("month_start")
    )
    target = StoredTable(
        spark, Workspace(spark).folder("changes_by_month"), ["month_start"]
    )
    target.rebuild(filter_committed_before(monthly_df, date(2024, 10, 1)))
    as_of = date(2024, 11, 15)
    reprocess_period(
        filter_committed_before(monthly_df, as_of),
        target,
        "as_of_date",
        "quarterly",
        as_of,
    )
    return target.read()


def register_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registered custodian partitions and their row counts after a rebuild that drops one custodian."""
    workspace = Workspace(spark)
    changes = read_table(spark, data_dir, "holding_changes")
    name = TableName(workspace.database, "changes_by_custodian")
    table = StoredTable(spark, workspace.folder(name.table), ["custodian"], name)
    table.rebuild(changes)
    table.rebuild(changes.where(~col("custodian").eqNullSafe("Olvpirquo Trust")))

    counts = spark.table(str(name)).groupBy("custodian").count()
    partitions = null_safe_join(
        get_registered_partitions(spark, name, "custodian"),
        counts,
        ["custodian"],
        "left",
    )
    # An unpartitioned window is safe here: there is only one row per registered partition.
    sort_no = row_number().over(Window.orderBy("custodian"))
    return partitions.select(
        "custodian",
        sort_no.alias("sort_no"),
        coalesce("count", lit(0)).alias("row_count"),
    )


def read_cooked_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes for Q3 2024 and those with a null date, reading only their partitions."""
    folder = Workspace(spark).folder("changes_by_month")
    changes = read_table(spark, data_dir, "holding_changes")
    month_code = date_format("as_of_date", "yyyyMM")
    StoredTable(spark, folder, ["month_code"]).rebuild(
        changes.withColumn("month_code", month_code)
    )
    return StoredTable(spark, folder).read(
        [("202407",), ("202408",), ("202409",), (None,)]
    )
