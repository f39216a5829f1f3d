"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from tablecook.operators.binding import cook_lines, split_valid_and_rejected
from tablecook.operators.keys import HEAVY_KEY_ROWS, salted_inner_join
from tablecook.operators.versions import get_latest_per_key
from tablecook.plans.cooking import CookSpec
from tablecook.queries import (
    checks,
    dictionary,
    estimates,
    exports,
    holdings,
    monitoring,
    replication,
    tables,
)
from tablecook.session import defaults
from tablecook.sources.lines import read_lines
from tablecook.sources.metastore import TableName
from tablecook.sources.paths import SharedPath
from tablecook.sources.tables import table_path
from tablecook.workspace import Workspace
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    parse_layout,
    plan_of,
    write_lines,
)

# Disable optimizations that would mask a skewed plan on data this small.
NO_JOIN_OPTIMIZATIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def measure_partition_skew(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes), sum(partition_sizes)


def count_exploded_rows(df):
    def count_subtree_rows(node):
        generated_rows = (
            node.metrics().apply("numOutputRows").value()
            if node.nodeName() == "Generate"
            else 0
        )
        return generated_rows + sum(
            count_subtree_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    with defaults(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return count_subtree_rows(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def country_activity(spark, tmp_path):
    """Return a factory for the joined view: 100 securities and one change per account, keyed by ``security_id_expr``."""

    def build_view(num_accounts, security_id_expr):
        input_queries = {
            "current_reporting_period": "SELECT '2024Q3' AS reportingperiod",
            "securities": """
                SELECT id AS security_id, if(id = 7, 'CH', 'US') AS country, DATE '2024-10-01' AS copied_on
                FROM range(100)
            """,
            "holding_changes": f"""
                SELECT id AS account_tkn_id, {security_id_expr} AS security_id, DATE '2024-08-01' AS as_of_date, 2.0 AS market_value
                FROM range({num_accounts})
            """,
        }
        for name, query in input_queries.items():
            spark.sql(query).write.parquet(table_path(tmp_path, name))
        workspace = Workspace(spark)
        tables.define_country_activity(workspace, str(tmp_path))
        return spark.table(f"{workspace.database}.country_activity")

    return build_view


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows are duplicates of one row and the rest have unique keys."""
    df = spark.range(6 * HEAVY_KEY_ROWS, numPartitions=40)
    with defaults(spark, NO_JOIN_OPTIMIZATIONS_CONF):
        yield df.selectExpr("if(id % 3 = 0, NULL, id) AS key", "1 AS version")


def test_tied_rows_of_hot_key_stay_distributed_across_partitions(skewed):
    max_share, total_rows = measure_partition_skew(
        get_latest_per_key(skewed, ["key"], "version")
    )
    assert max_share < 0.2 and total_rows == 6 * HEAVY_KEY_ROWS


def test_salted_join_splits_hot_key_across_partitions(spark, skewed):
    right_df = (
        spark.range(30)
        .selectExpr("bigint(NULL) AS key")
        .union(spark.range(6 * HEAVY_KEY_ROWS))
    )
    max_share, total_rows = measure_partition_skew(
        salted_inner_join(
            skewed.withColumn("row", monotonically_increasing_id()), right_df, ["key"]
        )
    )
    assert max_share < 0.3 and total_rows == (60 + 4) * HEAVY_KEY_ROWS


def test_cook_scans_once_after_first_pass_and_drops_stale_lines_before_shuffle(
    spark, tmp_path
):
    write_lines(tmp_path / "raw/log", ["1|1", "1|2", "short"])
    spec = CookSpec(
        TableName("d", "t"),
        parse_layout("id int, v int", keys=("id",), version="v"),
        "raw",
        "cooked",
    )
    scratch = SharedPath.of(spark, str(tmp_path / "scratch"))
    valid_plan, rejected_plan = map(
        plan_of,
        split_valid_and_rejected(
            read_lines(spark, str(tmp_path / "raw")), spec, scratch
        ),
    )
    assert (valid_plan + rejected_plan).count("FileScan text") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", valid_plan)


def test_joined_view_scans_once_with_open_period_filters_pushed_down(spark):
    workspace = Workspace(spark)
    tables.define_country_activity(workspace, str(get_data_dir()))
    with defaults(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        (scan,) = re.findall(
            r"FileScan.*holding_changes.*",
            plan_of(spark.table(f"{workspace.database}.country_activity")),
        )
    assert "GreaterThanOrEqual(as_of_date" in scan and "LessThan(as_of_date" in scan


def test_joined_view_does_not_broadcast_or_replicate_unskewed_securities(
    country_activity,
):
    view_df = country_activity(300, "id % 100")
    assert "Broadcast" not in plan_of(view_df)
    assert count_exploded_rows(view_df.select("*")) == 100


def test_joined_view_salts_only_hot_keys_and_counts_each_change_once(country_activity):
    rows_per_group = HEAVY_KEY_ROWS + 1
    view_df = country_activity(
        3 * rows_per_group, "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN 10 + id % 90 END"
    )
    totals_df = view_df.groupBy("country").sum("change_count", "market_value")
    assert count_exploded_rows(totals_df) == 99 + 64
    assert_rows_equal(
        totals_df,
        [
            (country, rows_per_group, 2 * rows_per_group)
            for country in ("CH", "US", None)
        ],
    )


@pytest.mark.parametrize(
    ("versioned", "scans"), [({}, 1), ({"keys": ("id",), "version": "at"}, 2)]
)
def test_cook_stays_in_jvm_and_splits_each_line_once_per_scan(
    spark, tmp_path, versioned, scans
):
    write_lines(tmp_path / "log", ["1|2024-01-01 00:00:00|1.5"] * (HEAVY_KEY_ROWS + 1))
    spec = CookSpec(
        TableName("d", "t"),
        parse_layout("id int, at datetime, x float", **versioned),
        "raw",
        "cooked",
    )
    cooked_df = cook_lines(read_lines(spark, str(tmp_path)), spec)
    cooked_df.collect()
    plan = plan_of(cooked_df)
    assert "Python" not in plan and ("Exchange" in plan) == bool(versioned)
    assert plan.count("FileScan") == plan.count("split(") == scans


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (holdings.rows_at_version, "LessThanOrEqual(updated_at", None),
        (holdings.trailing_period_totals, "GreaterThanOrEqual(updated_at", "note"),
        (holdings.assign_time_slices, "IsNotNull(updated_at", "account_tkn_id"),
        (monitoring.rerun_ended_slices, "GreaterThan(slice_end", "error_message"),
        (monitoring.trailing_period_readiness, "LessThan(started_at", "error_message"),
        (monitoring.slice_coverage_gaps, "", "error_message"),
        (dictionary.replication_plan, "EqualTo(table_type,VIEW)", "key_constraints"),
        (checks.conversion_loss_report, "EqualTo(feed,", "file_name"),
        (estimates.approx_hot_keys, "", "updated_at"),
    ],
)
def test_predicate_pushdown_and_column_pruning_apply_to_every_scan(
    spark, query, pushed, unread
):
    with defaults(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        scans = re.findall(
            r"PushedFilters: (.*) ReadSchema: (.*)",
            plan_of(query(spark, str(get_data_dir()))),
        )
    assert scans and all(
        pushed in filters and f"{unread}:" not in read_schema
        for filters, read_schema in scans
    )


@pytest.mark.parametrize(
    "query",
    [
        holdings.max_version_per_key,
        monitoring.failed_runs_report,
        monitoring.learn_activity_duration,
        monitoring.slice_coverage_gaps,
        exports.reconcile_export,
        replication.merge_change_report,
        replication.snapshot_changes,
        dictionary.primary_key_catalog,
        checks.legacy_rule_differences,
    ],
)
def test_reports_avoid_nested_loop_joins_and_python_udfs(spark, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(query(spark, str(get_data_dir())))
    )


def test_tiebreak_applies_partial_group_limit_before_single_shuffle(spark):
    plan = plan_of(holdings.latest_row_tiebreak(spark, str(get_data_dir())))
    assert plan.count("Exchange") == 1 and re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_config_defaults_respect_user_settings_and_are_unset_on_exit(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.codegen.hugeMethodLimit"
    with defaults(spark, {user_set_key: "1", unset_key: "1"}):
        with defaults(spark, {unset_key: "1"}):
            pass
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == ("8", "1")
    assert spark.conf.get(unset_key, None) is None
