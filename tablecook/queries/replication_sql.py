"""DuckDB SQL for the expected results of the replication jobs and their audits."""

from tablecook.queries.inputs_sql import (
    ACCOUNT_KEY,
    PERFORMANCE_KEY,
    last_accepted_rows_sql,
)

LATEST_SECURITIES_SNAPSHOT = """
    SELECT * EXCLUDE (copied_on) FROM securities WHERE copied_on = (SELECT max(copied_on) FROM securities)
"""

MERGED_PERFORMANCE = f"""
    SELECT {PERFORMANCE_KEY}, * EXCLUDE ({PERFORMANCE_KEY}) FROM {last_accepted_rows_sql("portfolio_performance", PERFORMANCE_KEY)}
"""

MERGED_ACCOUNTS = f"SELECT {ACCOUNT_KEY}, * EXCLUDE ({ACCOUNT_KEY}) FROM {last_accepted_rows_sql('account_summary', ACCOUNT_KEY)}"

ACCOUNTS_FROM_TWO_SNAPSHOTS = f"""
    WITH two_copies AS (SELECT * FROM account_summary WHERE copied_on IN ('2024-10-13', '2024-10-14'))
    SELECT account_tkn_id, reporting_year, reporting_quarter, adviser_tkn_id, market_value, cost_basis, copied_on
    FROM {last_accepted_rows_sql("two_copies", ACCOUNT_KEY)}
"""

MIRRORED_SECURITIES = f"""
    SELECT * FROM {last_accepted_rows_sql("securities", "security_id")} served
    WHERE (SELECT count(DISTINCT copied_on) FROM securities later WHERE later.copied_on > served.copied_on) = (
        SELECT count(DISTINCT copied_on) FROM securities later
        WHERE later.copied_on > served.copied_on AND later.security_id IS NOT DISTINCT FROM served.security_id
    )
"""


def _merge_totals_sql(table: str, key: str) -> str:
    duplicates_sql = f"(SELECT 1 FROM {table} QUALIFY count(*) OVER (PARTITION BY copied_on, {key}) > 1)"
    return f"""
        SELECT '{table}' AS input, 'merge' AS load_mode, count(*) AS rows_read,
               (SELECT count(*) FROM {duplicates_sql}) AS rows_rejected,
               (SELECT count(*) FROM {last_accepted_rows_sql(table, key)}) AS rows_serving
        FROM {table}
    """


def _reload_totals_sql(table: str) -> str:
    is_latest_snapshot = f"copied_on = (SELECT max(copied_on) FROM {table})"
    return f"SELECT '{table}', 'reload', count(*), 0, count(*) FILTER ({is_latest_snapshot}) FROM {table}"


REPLICATION_TOTALS = f"""
    SELECT source_view, target_table, load_mode, column_count, rows_read, rows_rejected, rows_serving
    FROM (
        SELECT table_name AS source_view, replace(table_name, 'VW_', '') AS target_table,
               CAST(count(*) AS INTEGER) AS column_count
        FROM source_columns WHERE database_name = 'reporting' AND table_type = 'VIEW'
        GROUP BY table_schema, table_name
    ) JOIN (
        {_merge_totals_sql("account_summary", ACCOUNT_KEY)}
        UNION ALL {_merge_totals_sql("portfolio_performance", PERFORMANCE_KEY)}
        UNION ALL {_reload_totals_sql("securities")}
        UNION ALL {_reload_totals_sql("restrictions")}
    ) ON lower(target_table) = input
"""


def _slices_after_backfill_sql(
    table: str, months: int, serving_sql: str | None = None
) -> str:
    serving_sql = (
        serving_sql
        or f"(FROM {table} WHERE copied_on = (SELECT max(copied_on) FROM {table}))"
    )
    unit = "quarter" if months == 3 else "month"
    start_expr = (
        f"CAST(date_trunc('{unit}', copied_on - 12) + INTERVAL 12 DAY AS TIMESTAMP)"
    )
    missed_snapshot = f"(SELECT DISTINCT copied_on FROM {table} ORDER BY copied_on DESC LIMIT 1 OFFSET 1)"
    in_slice = f"{start_expr} = slice_start"
    return f"""
        SELECT '{table}' AS source_table, slice_start, slice_start + INTERVAL {months} MONTH AS slice_end,
               EXISTS (FROM {table} WHERE {in_slice} AND copied_on IS DISTINCT FROM {missed_snapshot}) AS ready_pass1,
               EXISTS (FROM {table} WHERE {in_slice}) AS ready_pass2,
               (SELECT count(*) FROM {table} WHERE {in_slice}) AS rows_copied,
               (SELECT count(*) FROM {serving_sql} WHERE {in_slice}) AS rows_serving
        FROM (
            SELECT unnest(generate_series(min({start_expr}), max({start_expr}), INTERVAL {months} MONTH)) AS slice_start
            FROM {table}
        )
    """


SLICES_AFTER_BACKFILL = f"""
    {_slices_after_backfill_sql("securities", 1)}
    UNION ALL {_slices_after_backfill_sql("restrictions", 1)}
    UNION ALL {_slices_after_backfill_sql("portfolio_performance", 3, f"({MERGED_PERFORMANCE})")}
"""

MERGE_EFFECTS = f"""
    WITH delivered AS (
        SELECT copied_on, row({ACCOUNT_KEY}) AS account, count(*) AS copies,
               any_value(row(*COLUMNS(* EXCLUDE (copied_on)))) AS content
        FROM account_summary GROUP BY copied_on, account
    ),
    served_before AS (
        SELECT day AS copied_on, account, arg_max(content, delivered.copied_on) AS content, true AS is_served
        FROM (SELECT DISTINCT copied_on AS day FROM delivered) JOIN delivered ON delivered.copied_on < day
        WHERE copies = 1 GROUP BY day, account
    ),
    effects AS (
        SELECT copied_on, count(*) FILTER (copies = 1 AND is_served IS NULL) AS inserted,
               count(*) FILTER (copies = 1 AND is_served AND d.content IS DISTINCT FROM s.content) AS updated,
               count(*) FILTER (copies = 1 AND d.content IS NOT DISTINCT FROM s.content) AS unchanged,
               count(*) FILTER (copies > 1) AS rejected, count(*) FILTER (copies IS NULL) AS absent
        FROM delivered d FULL JOIN served_before s USING (copied_on, account) GROUP BY copied_on
    )
    SELECT *, CAST(sum(inserted) OVER (ORDER BY copied_on) AS BIGINT) AS serving_rows FROM effects
"""

CHANGES_BETWEEN_SNAPSHOTS = """
    WITH days AS (
        SELECT copied_on AS newer, lag(copied_on) OVER (ORDER BY copied_on) AS older
        FROM (SELECT DISTINCT copied_on FROM securities) QUALIFY older IS NOT NULL
    ),
    new_rows AS (SELECT * EXCLUDE (copied_on) FROM days JOIN securities ON copied_on = newer),
    old_rows AS (SELECT * EXCLUDE (copied_on) FROM days JOIN securities ON copied_on = older),
    differing AS (
        SELECT DISTINCT newer, older, security_id
        FROM ((FROM new_rows EXCEPT FROM old_rows) UNION ALL (FROM old_rows EXCEPT FROM new_rows))
    )
    SELECT newer AS copied_on, security_id, older AS previous_copied_on, CASE
        WHEN NOT EXISTS (FROM old_rows r WHERE r.newer = d.newer AND r.security_id IS NOT DISTINCT FROM d.security_id)
            THEN 'added'
        WHEN NOT EXISTS (FROM new_rows r WHERE r.newer = d.newer AND r.security_id IS NOT DISTINCT FROM d.security_id)
            THEN 'removed'
        ELSE 'changed' END AS change_kind
    FROM differing d
"""

RESTRICTION_DEPTHS = """
    WITH RECURSIVE nodes AS (
        SELECT copied_on, restriction_id, min(parent_restriction_id) AS parent
        FROM restrictions WHERE restriction_id IS NOT NULL GROUP BY ALL
    ),
    descended AS (
        SELECT copied_on, restriction_id, if(parent IS NULL, 'rooted', 'orphaned') AS status,
               if(parent IS NULL, restriction_id, NULL) AS root_id, if(parent IS NULL, 0, NULL) AS depth
        FROM nodes n WHERE NOT EXISTS (FROM nodes p WHERE p.copied_on = n.copied_on AND p.restriction_id = n.parent)
        UNION ALL
        SELECT n.copied_on, n.restriction_id, status, root_id, depth + 1
        FROM nodes n JOIN descended p ON p.copied_on = n.copied_on AND p.restriction_id = n.parent
    )
    SELECT copied_on, restriction_id, coalesce(status, 'cyclic') AS status, root_id, depth
    FROM nodes LEFT JOIN descended USING (copied_on, restriction_id)
"""
