"""DuckDB SQL for the expected contents of the stored tables."""

from tablecook.queries.inputs_sql import (
    HOLDING_KEY,
    IS_CURRENT,
    OPEN_PERIODS,
    QUARTER_OF_CHANGE,
    WAS_PUBLISHED,
)

OPEN_HOLDINGS = f"""
    SELECT {HOLDING_KEY}, change_id, as_of_date, quantity, market_value, note, updated_at
    FROM holding_changes
    QUALIFY quantity <> 0
        AND row_number() OVER (PARTITION BY {HOLDING_KEY} ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
"""

_STORED_METRICS = """
    SELECT account_tkn_id, version, metric_name, metric_value, remark,
           nullif(m.reportingperiodname, '') AS reportingperiodname
    FROM reporting_metrics m
"""

METRICS_WITH_OPEN_PERIODS_REFRESHED = f"""
    {_STORED_METRICS} WHERE if(m.reportingperiodname IN {OPEN_PERIODS}, {IS_CURRENT}, {WAS_PUBLISHED})
"""

METRICS_WITH_MISSING_PERIODS_ADDED = f"""
    {_STORED_METRICS}
    QUALIFY if(
        m.reportingperiodname IN {OPEN_PERIODS}
            OR NOT bool_or({WAS_PUBLISHED}) OVER (PARTITION BY nullif(m.reportingperiodname, '')),
        {IS_CURRENT}, {WAS_PUBLISHED}
    )
"""

ACTIVITY_BY_COUNTRY = f"""
    SELECT account_tkn_id, country, count(*) AS change_count,
           CAST(sum(market_value) AS DECIMAL(29, 4)) AS market_value, {QUARTER_OF_CHANGE} AS reportingperiodname
    FROM holding_changes LEFT JOIN (
        SELECT security_id, min(country) AS country FROM securities
        WHERE copied_on = (SELECT max(copied_on) FROM securities) GROUP BY security_id
    ) USING (security_id)
    WHERE {QUARTER_OF_CHANGE} IN {OPEN_PERIODS}
    GROUP BY ALL
"""

CHANGES_AFTER_REPROCESSING = f"""
    SELECT change_id, {HOLDING_KEY}, as_of_date, market_value, committed_at,
           CAST(date_trunc('month', as_of_date) AS DATE) AS month_start
    FROM holding_changes
    WHERE as_of_date IS NOT NULL AND committed_at <
        if(as_of_date BETWEEN '2024-08-01' AND '2024-10-31', TIMESTAMP '2024-11-15', TIMESTAMP '2024-10-01')
"""

CUSTODIAN_PARTITIONS = """
    SELECT custodian, CAST(row_number() OVER (ORDER BY custodian NULLS FIRST) AS INTEGER) AS sort_no,
           count(*) AS row_count
    FROM (SELECT nullif(custodian, '') AS custodian FROM holding_changes)
    WHERE custodian IS DISTINCT FROM 'Olvpirquo Trust'
    GROUP BY custodian
"""

CHANGES_IN_SELECTED_MONTHS = """
    SELECT *, strftime(as_of_date, '%Y%m') AS month_code FROM holding_changes
    WHERE as_of_date IS NULL OR as_of_date BETWEEN '2024-07-01' AND '2024-09-30'
"""
