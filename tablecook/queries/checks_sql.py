"""DuckDB reference SQL for the data quality checks on landed feeds."""

from tablecook.queries.inputs_sql import (
    COMMA_FIELDS,
    IS_LATEST_POSITION,
    IS_LEGACY_LATEST_POSITION,
    POSITION_LINES,
    parse_double,
    parse_timestamp,
    parse_integer,
)

_FEED_COLUMNS = """(
    SELECT *, max(ordinal_position) OVER (PARTITION BY feed) AS expected_fields
    FROM (SELECT *, regexp_replace(lower(table_name), '^books_', '') AS feed FROM column_catalog)
)"""

FILE_FIELD_COUNTS = f"""
    SELECT feed, folder, file_name, expected_fields, count(*) AS line_count,
           count(*) FILTER (width < expected_fields) AS short_lines,
           count(*) FILTER (width > expected_fields) AS wide_lines,
           CASE WHEN short_lines = line_count THEN 'mismatch' WHEN short_lines > 0 THEN 'damaged'
                WHEN wide_lines > 0 THEN 'wide' ELSE 'ok' END AS verdict
    FROM (SELECT *, len(string_split(line_text, '☺')) AS width FROM raw_lines)
    JOIN (SELECT DISTINCT feed, expected_fields FROM {_FEED_COLUMNS}) USING (feed)
    WHERE feed IN ('prices', 'positions', 'index_returns', 'account_info', 'sector_weights')
    GROUP BY feed, folder, file_name, expected_fields
"""

HEADER_MISMATCHES = f"""
    WITH headers AS (
        SELECT folder, file_name, {COMMA_FIELDS} AS given,
               (SELECT list(column_name ORDER BY row_no) FROM column_catalog
                WHERE upper(table_name) = 'CUSTODY') AS listed
        FROM raw_lines WHERE feed = 'custody' AND line_no = 1
    )
    SELECT folder, file_name, CAST(place AS INTEGER) AS field_no,
           nullif(trim(given[place]), '') AS header_name, listed[place] AS catalog_name
    FROM (SELECT *, unnest(generate_series(1, greatest(len(given), len(listed)))) AS place FROM headers)
    WHERE coalesce(lower(header_name) <> lower(catalog_name), true)
"""

CONVERSION_FAILURES = f"""
    WITH typed AS (
        SELECT * FROM {_FEED_COLUMNS}
        WHERE feed IN ('prices', 'positions', 'index_returns')
          AND data_type IN ('int', 'float', 'double', 'datetime', 'datetime2')
    ),
    cells AS (
        SELECT feed, column_name, nullif(fields[ordinal_position], '') AS cell,
               cell IS NOT NULL AND CASE WHEN data_type = 'int' THEN {parse_integer("cell")} IS NULL
                                         WHEN data_type LIKE 'datetime%' THEN {parse_timestamp("cell")} IS NULL
                                         ELSE {parse_double("cell")} IS NULL END AS is_unreadable
        FROM (SELECT feed, string_split(line_text, '☺') AS fields FROM raw_lines) JOIN typed USING (feed)
        WHERE len(fields) >= expected_fields
    ),
    commonest AS (
        SELECT feed, column_name, cell AS commonest_unreadable FROM cells WHERE is_unreadable
        GROUP BY feed, column_name, cell
        QUALIFY row_number() OVER (PARTITION BY feed, column_name ORDER BY count(*) DESC, cell) = 1
    )
    SELECT feed, column_name, count(is_unreadable) AS value_count,
           count(is_unreadable) - count(cell) AS empty_count,
           count(*) FILTER (is_unreadable) AS unreadable_count, commonest_unreadable
    FROM typed LEFT JOIN cells USING (feed, column_name) LEFT JOIN commonest USING (feed, column_name)
    GROUP BY feed, column_name, commonest_unreadable
"""

DEDUP_RULE_DIFFERENCES = f"""
    SELECT folder, account_code, symbol, revision,
           if({IS_LEGACY_LATEST_POSITION}, 'legacy', 'corrected') AS kept_by
    FROM {POSITION_LINES} WHERE folder <> ''
    QUALIFY {IS_LEGACY_LATEST_POSITION} <> {IS_LATEST_POSITION}
"""
