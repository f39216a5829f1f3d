"""DuckDB reference SQL for the version and period queries on holding changes."""

from tablecook.queries.inputs_sql import HOLDING_KEY

VERSION_TIES = f"""
    SELECT {HOLDING_KEY}, max(updated_at) AS max_version, count(*) AS row_count,
           count(*) FILTER (place = 1) AS rows_at_max,
           count(DISTINCT [quantity]) FILTER (place = 1) AS quantities_at_max
    FROM (
        SELECT *, rank() OVER (PARTITION BY {HOLDING_KEY} ORDER BY updated_at DESC NULLS LAST) AS place
        FROM holding_changes
    )
    GROUP BY {HOLDING_KEY}
"""

LAST_CHANGE_PER_HOLDING = f"""
    SELECT * FROM holding_changes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {HOLDING_KEY} ORDER BY updated_at DESC NULLS LAST, committed_at DESC, change_id DESC
    )
"""

HOLDINGS_AT_MID_YEAR = f"""
    SELECT * FROM holding_changes WHERE updated_at <= '2024-07-01'
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY {HOLDING_KEY})
"""

TOTALS_PER_SLICE = " UNION ALL ".join(
    f"""
    SELECT '{frequency}' AS frequency,
           CAST(date_trunc('{unit}', updated_at - INTERVAL 12 DAY) AS TIMESTAMP) + INTERVAL 12 DAY AS slice_start,
           slice_start + INTERVAL 1 {unit} AS slice_end,
           count(*) AS row_count, CAST(sum(market_value) AS DECIMAL(29, 4)) AS market_value
    FROM holding_changes WHERE updated_at IS NOT NULL GROUP BY slice_start
    """
    for frequency, unit in (
        ("daily", "day"),
        ("monthly", "month"),
        ("quarterly", "quarter"),
    )
)

TOTALS_PER_TRAILING_PERIOD = """
    SELECT frequency, account_tkn_id, period_start, period_end,
           count(*) AS row_count, CAST(sum(market_value) AS DECIMAL(29, 4)) AS market_value
    FROM holding_changes JOIN (VALUES
        ('daily', DATE '2024-11-14', DATE '2024-11-15'),
        ('monthly', DATE '2024-10-01', DATE '2024-11-01'),
        ('quarterly', DATE '2024-08-01', DATE '2024-11-01')
    ) periods (frequency, period_start, period_end) ON updated_at >= period_start AND updated_at < period_end
    GROUP BY ALL
"""
