"""DuckDB reference SQL for the final output of each flow."""

from tablecook.queries.inputs_sql import (
    HOLDING_KEY,
    LANDED_CHANGE,
    OPEN_PERIODS,
    QUARTER_OF_CHANGE,
    landed_replace_clause,
    incremental_run_ctes,
)

_IS_LATEST = (
    f"rank() OVER (PARTITION BY {HOLDING_KEY} ORDER BY updated_at DESC NULLS LAST) = 1"
)

LATEST_LANDED_HOLDINGS = f"""
    WITH {incremental_run_ctes()}
    SELECT CAST(COLUMNS(['change_id', 'account_tkn_id', 'security_id', 'as_of_date', 'quantity']) AS VARCHAR),
           coalesce(price, 0) AS price, note, CAST(updated_at AS DATE) AS updated_at
    FROM (SELECT * {LANDED_CHANGE} FROM landed QUALIFY {_IS_LATEST})
"""

SERVED_ACCOUNT_TOTALS = f"""
    SELECT account_tkn_id, count(*) AS row_count, CAST(sum(market_value) AS DECIMAL(29, 4)) AS market_value,
           {QUARTER_OF_CHANGE} AS reportingperiodname, 1 AS version
    FROM (SELECT * FROM holding_changes QUALIFY {_IS_LATEST})
    WHERE {QUARTER_OF_CHANGE} IN {OPEN_PERIODS}
    GROUP BY ALL
"""

LATEST_ORDERS = f"""
    SELECT o_orderkey, o_custkey, if(isfinite(o_totalprice), o_totalprice, NULL) AS o_totalprice,
           o_orderdate, o_orderpriority, o_orderstatus
    FROM (SELECT * {landed_replace_clause("o_orderstatus", "o_orderpriority")} FROM orders)
    QUALIFY rank() OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC NULLS LAST) = 1
"""
