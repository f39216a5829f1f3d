"""DuckDB reference SQL for the export queries."""

from tablecook.queries.inputs_sql import IS_CURRENT, OPEN_PERIODS, WAS_PUBLISHED

METRICS_WITH_ONE_SLICE_EXPORTED = f"""
    SELECT account_tkn_id, version, nullif(metric_name, '') AS metric_name, metric_value,
           nullif(remark, '') AS remark, nullif(m.reportingperiodname, '') AS reportingperiodname
    FROM reporting_metrics m
    WHERE if(m.reportingperiodname = '2024Q3' AND version = 2, {IS_CURRENT}, {WAS_PUBLISHED})
"""

SLICE_SIZES_AROUND_EXPORT = f"""
    WITH slices AS (
        SELECT reportingperiodname, version,
               count(*) FILTER ({WAS_PUBLISHED}) AS rows_before, count(*) FILTER ({IS_CURRENT}) AS rows_current
        FROM reporting_metrics GROUP BY ALL
    ),
    chosen AS (
        SELECT *, coalesce(
            reportingperiodname IN {OPEN_PERIODS}
                AND version = max(if(rows_current > 0, version, NULL)) OVER (PARTITION BY reportingperiodname),
            false
        ) AS exported
        FROM slices
    )
    SELECT reportingperiodname, version, exported, rows_before, if(exported, rows_current, rows_before) AS rows_after
    FROM chosen WHERE exported OR rows_before > 0
"""

SLICES_LEFT_AFTER_DELETE = """
    SELECT nullif(m.reportingperiodname, '') AS reportingperiodname, version,
           count(*) AS row_count, count(DISTINCT account_tkn_id) AS account_count
    FROM reporting_metrics m
    WHERE (m.reportingperiodname = '2023Q4' AND version = 1) IS NOT TRUE
    GROUP BY ALL
"""

SLICE_DIFFERENCES = f"""
    WITH lake AS (SELECT * EXCLUDE (computed_at, withdrawn_at) FROM reporting_metrics WHERE {IS_CURRENT}),
    target AS (SELECT * EXCLUDE (computed_at, withdrawn_at) FROM reporting_metrics WHERE {WAS_PUBLISHED})
    SELECT reportingperiodname, version, count(*) FILTER (side = 'both') AS matched_rows,
           count(*) FILTER (side = 'lake') AS lake_only_rows, count(*) FILTER (side = 'target') AS target_only_rows,
           bool_and(side = 'both') AS in_sync
    FROM (
        SELECT *, 'both' AS side FROM (FROM lake INTERSECT ALL FROM target)
        UNION ALL SELECT *, 'lake' FROM (FROM lake EXCEPT ALL FROM target)
        UNION ALL SELECT *, 'target' FROM (FROM target EXCEPT ALL FROM lake)
    )
    GROUP BY ALL
"""
