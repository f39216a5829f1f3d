"""DuckDB SQL for the expected results of the streaming aggregations. The other streams match their batch jobs."""

from tablecook.queries.inputs_sql import SLICE_KEY, slice_states_sql

TOTALS_PER_ACCOUNT_AND_SLICE = """
    SELECT account_tkn_id,
           CAST(date_trunc('month', updated_at - INTERVAL 12 DAY) AS TIMESTAMP) + INTERVAL 12 DAY AS slice_start,
           slice_start + INTERVAL 1 MONTH AS slice_end, count(*) AS row_count,
           CAST(sum(market_value) AS DECIMAL(29, 4)) AS market_value, max(updated_at) AS last_updated_at
    FROM holding_changes WHERE updated_at IS NOT NULL GROUP BY account_tkn_id, slice_start
"""

FAILURE_ALERTS = """
    SELECT DISTINCT attempt_id, factory_id, job_name, activity, dataset, slice_start, slice_end,
           error_message, ended_at AS alerted_for
    FROM activity_runs WHERE ended_at IS NOT NULL AND lower(status) = 'failedexecution'
"""

SLICE_STATES = f"SELECT {SLICE_KEY}, slice_state, attempt_id, error_message, attempt_count FROM {slice_states_sql()}"
