"""Check that each built-in query returns the same rows, columns and types as its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tablecook.queries import (
    checks,
    checks_sql,
    cooking,
    cooking_sql,
    dictionary,
    dictionary_sql,
    exports,
    exports_sql,
    extracts_sql,
    holdings,
    holdings_sql,
    monitoring,
    monitoring_sql,
    replication,
    replication_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
)
from tests.support import assert_matches_sql, get_data_dir

REFERENCE_SQL = {
    cooking.cook_change_log: cooking_sql.LATEST_PRICES,
    cooking.cook_full: cooking_sql.TYPED_INDEX_RETURNS,
    cooking.cook_snapshots: cooking_sql.LATEST_POSITIONS_PER_SNAPSHOT,
    cooking.cook_pending_snapshots: cooking_sql.POSITIONS_AFTER_BACKFILL,
    cooking.cook_flat_files: cooking_sql.TYPED_DELIVERIES,
    cooking.cook_manifest: cooking_sql.COOK_OUTCOMES,
    cooking.cook_output_columns: cooking_sql.LATEST_CLOSING_PRICES,
    cooking.cook_rich_types: cooking_sql.EXACTLY_TYPED_ACCOUNTS,
    cooking.cook_legacy_rules: cooking_sql.POSITIONS_BY_LEGACY_RULES,
    cooking.resolve_cooked_schemas: cooking_sql.PLANNED_COLUMNS,
    cooking.read_newest_delivery: cooking_sql.LATEST_DELIVERY,
    cooking.sql_conversion_functions: cooking_sql.PRICE_FIELDS_AND_CONVERSIONS,
    cooking.compact_change_log: cooking_sql.COMPACTED_PRICE_LOG,
    checks.check_file_widths: checks_sql.FILE_FIELD_COUNTS,
    checks.check_header_names: checks_sql.HEADER_MISMATCHES,
    checks.conversion_loss_report: checks_sql.CONVERSION_FAILURES,
    checks.legacy_rule_differences: checks_sql.DEDUP_RULE_DIFFERENCES,
    tables.materialize_view_full: tables_sql.OPEN_HOLDINGS,
    tables.materialize_open_periods: tables_sql.METRICS_WITH_OPEN_PERIODS_REFRESHED,
    tables.materialize_backfill_periods: tables_sql.METRICS_WITH_MISSING_PERIODS_ADDED,
    tables.materialize_joined_view: tables_sql.ACTIVITY_BY_COUNTRY,
    tables.reprocess_trailing_period: tables_sql.CHANGES_AFTER_REPROCESSING,
    tables.register_partitions: tables_sql.CUSTODIAN_PARTITIONS,
    tables.read_cooked_partitions: tables_sql.CHANGES_IN_SELECTED_MONTHS,
    exports.export_period_version: exports_sql.METRICS_WITH_ONE_SLICE_EXPORTED,
    exports.export_open_periods: exports_sql.SLICE_SIZES_AROUND_EXPORT,
    exports.delete_slice: exports_sql.SLICES_LEFT_AFTER_DELETE,
    exports.reconcile_export: exports_sql.SLICE_DIFFERENCES,
    replication.reload_monthly: replication_sql.LATEST_SECURITIES_SNAPSHOT,
    replication.merge_quarterly: replication_sql.MERGED_PERFORMANCE,
    replication.merge_daily_restart: replication_sql.MERGED_ACCOUNTS,
    replication.merge_delete_missing: replication_sql.MIRRORED_SECURITIES,
    replication.merge_overlapping_runs: replication_sql.ACCOUNTS_FROM_TWO_SNAPSHOTS,
    replication.replicate_table_set: replication_sql.REPLICATION_TOTALS,
    replication.replicate_missed_slices: replication_sql.SLICES_AFTER_BACKFILL,
    replication.merge_change_report: replication_sql.MERGE_EFFECTS,
    replication.snapshot_changes: replication_sql.CHANGES_BETWEEN_SNAPSHOTS,
    replication.reload_row_order: replication_sql.RESTRICTION_DEPTHS,
    dictionary.harvest_column_catalog: dictionary_sql.HARVESTED_CATALOG,
    dictionary.view_column_catalog: dictionary_sql.VIEW_COLUMNS,
    dictionary.primary_key_catalog: dictionary_sql.COLUMNS_WITH_KEYS,
    dictionary.replication_plan: dictionary_sql.VIEWS_TO_REPLICATE,
    dictionary.select_tables: dictionary_sql.SELECTED_TABLES,
    dictionary.reload_table_order: dictionary_sql.TABLE_LOAD_LEVELS,
    monitoring.failed_runs_report: monitoring_sql.STILL_FAILED_ATTEMPTS,
    monitoring.rerun_latest_failed_slice: monitoring_sql.LATEST_FAILED_SLICES,
    monitoring.rerun_ended_slices: monitoring_sql.SLICES_ENDED_LAST_MONTH,
    monitoring.rerun_upstream_slices: monitoring_sql.SLICES_TO_RESET,
    monitoring.run_summary: monitoring_sql.RUN_TOTALS,
    monitoring.trailing_period_readiness: monitoring_sql.PERIOD_READINESS,
    monitoring.slice_coverage_gaps: monitoring_sql.COVERAGE_GAPS,
    monitoring.learn_expected_row_counts: monitoring_sql.ROW_COUNTS_AGAINST_TREND,
    holdings.max_version_per_key: holdings_sql.VERSION_TIES,
    holdings.latest_row_tiebreak: holdings_sql.LAST_CHANGE_PER_HOLDING,
    holdings.rows_at_version: holdings_sql.HOLDINGS_AT_MID_YEAR,
    holdings.assign_time_slices: holdings_sql.TOTALS_PER_SLICE,
    holdings.trailing_period_totals: holdings_sql.TOTALS_PER_TRAILING_PERIOD,
    streams.stream_cook_change_log: cooking_sql.LATEST_PRICES,
    streams.stream_cook_flat_files: cooking_sql.TYPED_DELIVERIES,
    streams.stream_land_changes: extracts_sql.LANDED_CHANGES_WITH_QUANTITY,
    streams.stream_merge_copies: replication_sql.MERGED_ACCOUNTS,
    streams.stream_slice_totals: streams_sql.TOTALS_PER_ACCOUNT_AND_SLICE,
    streams.stream_failure_alerts: streams_sql.FAILURE_ALERTS,
    streams.stream_slice_states: streams_sql.SLICE_STATES,
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, since a single query on small tables leaves most cores idle."""

    def compare(query):
        assert_matches_sql(
            query(spark, str(get_data_dir())), REFERENCE_SQL[query], get_data_dir()
        )

    selected_queries = [
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(compare, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
