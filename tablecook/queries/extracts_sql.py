"""DuckDB reference SQL for the extract queries."""

from tablecook.queries.inputs_sql import (
    EXTRACT_DAYS,
    HOLDING_KEY,
    LANDED_CHANGE,
    LANDED_SECURITY,
    incremental_run_ctes,
)

LANDED_CHANGES_WITH_QUANTITY = (
    f"SELECT * {LANDED_CHANGE} FROM holding_changes WHERE quantity <> 0"
)

LANDED_SECURITY_SNAPSHOTS = f"""
    SELECT * EXCLUDE (copied_on) {LANDED_SECURITY}, CAST(copied_on AS VARCHAR) AS snapshot_date
    FROM securities
    WHERE copied_on < (SELECT max(copied_on) FROM securities) OR securities.country IS NOT NULL
"""

LANDED_INCREMENTS = (
    f"WITH {incremental_run_ctes()} SELECT * {LANDED_CHANGE} FROM landed"
)

_EACH_RUN = " UNION ALL ".join(
    f"""SELECT {run} AS run_no, (FROM mark{run - 1}) AS mark_before, (FROM mark{run}) AS mark_after,
               (SELECT count(*) FROM run{run}) AS rows_added"""
    for run in range(1, 5)
)
WATERMARKS_PER_RUN = f"""
    WITH {incremental_run_ctes(conditions={1: "quantity <> 0", 2: "quantity <> 0"})}
    SELECT *, CAST(sum(rows_added) OVER (ORDER BY run_no) AS BIGINT) AS rows_in_folder FROM ({_EACH_RUN})
"""

REPAIRED_CHANGE_LOG = f"""
    SELECT change_id, {HOLDING_KEY}, quantity, updated_at, if(committed_at < '2024-11-01', 3, 4) AS run_no
    FROM holding_changes
    WHERE committed_at < '2024-11-01' OR (committed_at < '2025-01-01' AND updated_at > (
        SELECT greatest(max(updated_at), TIMESTAMP '1900-01-01')
        FROM holding_changes WHERE committed_at < '2024-11-01'
    ))
"""

READER_RANGES = """
    WITH taken AS (SELECT epoch_us(updated_at) AS micros FROM holding_changes WHERE updated_at > '1900-01-01'),
    span AS (SELECT min(micros) AS low, max(micros) AS high FROM taken HAVING count(*) > 0),
    ranges AS (
        SELECT step, low + step * (high - low) // 8 AS lower_micros,
               low + (step + 1) * (high - low) // 8 AS upper_micros
        FROM (SELECT *, unnest(range(8)) AS step FROM span)
    )
    SELECT CAST(step AS INTEGER) AS range_no,
           make_timestamp(lower_micros) AS lower_bound, make_timestamp(upper_micros) AS upper_bound,
           (SELECT count(*) FROM taken
            WHERE micros >= lower_micros AND (micros < upper_micros OR step = 7)) AS row_count
    FROM ranges
"""

MISSED_CHANGES = f"""
    WITH {incremental_run_ctes((*EXTRACT_DAYS[:3], "2024-12-01"))}
    SELECT change_id, {HOLDING_KEY}, updated_at,
           CASE WHEN committed_at >= '2024-12-01' THEN 'pending'
                WHEN updated_at > '1900-01-01' THEN 'late' ELSE 'no_version' END AS reason,
           rank() OVER (PARTITION BY {HOLDING_KEY} ORDER BY updated_at DESC NULLS LAST) = 1 AS is_latest
    FROM holding_changes
    QUALIFY change_id NOT IN (SELECT change_id FROM landed)
"""
