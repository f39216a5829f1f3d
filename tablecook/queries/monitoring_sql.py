"""DuckDB reference SQL for the run log monitoring reports."""

from tablecook.queries.inputs_sql import SLICE_KEY, slice_states_sql

_AS_OF = "TIMESTAMP '2024-10-13 18:00:00'"
_MONTH_AGO = "TIMESTAMP '2024-09-13 18:00:00'"
_SLICE_STATES_AS_OF = slice_states_sql(f"started_at < {_AS_OF}")

STILL_FAILED_ATTEMPTS = f"""
    SELECT DISTINCT attempt_id, factory_id, job_name, activity, slice_start, slice_end, error_message
    FROM activity_runs SEMI JOIN (FROM {_SLICE_STATES_AS_OF} WHERE slice_state ILIKE '%failed%') USING ({SLICE_KEY})
    WHERE started_at < {_AS_OF} AND status ILIKE '%failedexecution%' AND slice_end > {_AS_OF} - INTERVAL 1 DAY
"""

LATEST_FAILED_SLICES = f"""
    SELECT {SLICE_KEY}, attempt_id FROM {_SLICE_STATES_AS_OF}
    WHERE contains(lower(dataset), 'web_') AND lower(slice_state) = 'failed'
      AND slice_end > {_MONTH_AGO} AND slice_start < {_AS_OF}
    QUALIFY row_number() OVER (PARTITION BY factory_id, dataset ORDER BY slice_end DESC, slice_start DESC) = 1
"""

SLICES_ENDED_LAST_MONTH = f"""
    SELECT {SLICE_KEY}, slice_state, attempt_count FROM {_SLICE_STATES_AS_OF}
    WHERE contains(lower(dataset), 'web_') AND slice_end > {_MONTH_AGO} AND slice_end < {_AS_OF}
"""

SLICES_TO_RESET = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT factory_id, job_name, dataset, unnest(input_datasets) AS needs FROM activity_runs
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY factory_id, job_name) AS longest FROM links),
    walks AS (
        SELECT factory_id, job_name, dataset, slice_start, slice_end, 0 AS steps
        FROM {slice_states_sql()} WHERE lower(slice_state) = 'failed'
        UNION
        SELECT factory_id, job_name, needs, slice_start, slice_end, steps + 1
        FROM walks JOIN sized USING (factory_id, job_name, dataset) WHERE needs IS NOT NULL AND steps < longest
    )
    SELECT factory_id, job_name, dataset, slice_start, slice_end, min(steps) AS distance,
           coalesce(any_value(state), 'Ready') AS new_state
    FROM walks LEFT JOIN (SELECT DISTINCT factory_id, job_name, dataset, 'Waiting' AS state FROM activity_runs)
        USING (factory_id, job_name, dataset)
    GROUP BY ALL
"""

RUN_TOTALS = """
    SELECT *, CAST(floor((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS BIGINT) AS elapsed_seconds
    FROM (
        SELECT run_id, count(DISTINCT job_name) AS tables_attempted,
               count(DISTINCT job_name) FILTER (lower(slice_state) = 'failed') AS tables_failed,
               min(started_at) AS started_at, if(count(ended_at) = count(*), max(ended_at), NULL) AS ended_at
        FROM activity_runs GROUP BY run_id
    )
"""

PERIOD_READINESS = f"""
    SELECT factory_id, frequency, count(*) AS slice_count,
           count(*) FILTER (lower(slice_state) = 'ready') AS ready_count,
           count(*) FILTER (lower(slice_state) = 'failed') AS failed_count,
           CASE WHEN failed_count > 0 THEN 'failed' WHEN ready_count = slice_count THEN 'ready'
                ELSE 'waiting' END AS verdict
    FROM {_SLICE_STATES_AS_OF} JOIN (VALUES
        ('daily', DATE '2024-10-12', DATE '2024-10-13'),
        ('monthly', DATE '2024-09-01', DATE '2024-10-01'),
        ('quarterly', DATE '2024-07-01', DATE '2024-10-01')
    ) periods (frequency, period_start, period_end) ON slice_start < period_end AND slice_end > period_start
    GROUP BY factory_id, frequency
"""

COVERAGE_GAPS = f"""
    WITH slices AS (FROM {slice_states_sql()} WHERE slice_end > slice_start),
    covered AS (
        SELECT {SLICE_KEY} FROM slices WHERE lower(slice_state) = 'ready'
        UNION ALL SELECT factory_id, dataset, min(slice_start), min(slice_start) FROM slices GROUP BY ALL
        UNION ALL SELECT factory_id, dataset, max(slice_end), max(slice_end) FROM slices GROUP BY ALL
    )
    SELECT factory_id, dataset, max(slice_end) OVER (
        PARTITION BY factory_id, dataset ORDER BY slice_start, slice_end
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS gap_start, slice_start AS gap_end
    FROM covered QUALIFY gap_start < gap_end
"""

ROW_COUNTS_AGAINST_TREND = """
    WITH copies AS (
        SELECT DISTINCT attempt_id, factory_id, dataset, row_count,
               (epoch_us(slice_start) - epoch_us(TIMESTAMP '2024-10-01')) / 86400e6 AS day
        FROM activity_runs WHERE activity = 'copy' AND status = 'Succeeded' AND row_count IS NOT NULL
    ),
    trends AS (
        SELECT factory_id, dataset, regr_slope(row_count, day) AS slope, regr_intercept(row_count, day) AS base
        FROM copies WHERE day < 0 GROUP BY ALL HAVING count(DISTINCT day) >= 3
    )
    SELECT attempt_id, factory_id, dataset, row_count, greatest(base + slope * day, 1) AS expected_rows,
           row_count < 0.5 * expected_rows OR row_count > 1.5 * expected_rows AS suspicious
    FROM copies JOIN trends USING (factory_id, dataset) WHERE day >= 0
"""
