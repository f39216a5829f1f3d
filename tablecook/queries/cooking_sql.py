"""DuckDB reference SQL for the cook jobs."""

from tablecook.queries.inputs_sql import (
    COMMA_FIELDS,
    CUSTODY_LINES,
    IS_LATEST_POSITION,
    IS_LEGACY_LATEST_POSITION,
    LATEST_PRICE_LINES,
    LATEST_MANIFEST,
    POSITION_LINES,
    PRICE_LINES,
    parsed_lines_sql,
    cooked_date,
    cooked_double,
    cooked_int,
    parse_double,
    number,
    parse_timestamp,
    parse_integer,
)

LATEST_PRICES = f"""
    SELECT security_id, {cooked_double("p.close_price")} AS close_price, {cooked_int("p.volume")} AS volume,
           accrued_income, price_source, {cooked_date("p.last_updated")} AS last_updated,
           {cooked_date("p.price_date")} AS price_date
    FROM {LATEST_PRICE_LINES} p
"""

LATEST_CLOSING_PRICES = (
    f"SELECT security_id, price_date, close_price FROM ({LATEST_PRICES})"
)

COMPACTED_PRICE_LOG = f"SELECT line_text FROM {LATEST_PRICE_LINES}"

PRICE_FIELDS_AND_CONVERSIONS = f"""
    SELECT p.volume AS volume_text, {cooked_int("p.volume")} AS volume,
           p.close_price AS price_text, {cooked_double("p.close_price")} AS close_price,
           last_updated AS updated_text,
           coalesce({cooked_date("last_updated")}, DATE '1900-01-01') AS updated_day
    FROM {PRICE_LINES} p
"""

TYPED_INDEX_RETURNS = f"""
    SELECT return_id, {cooked_date("r.period_end")} AS period_end, {cooked_int("r.index_id")} AS index_id,
           {cooked_double("r.performance")} AS performance
    FROM {parsed_lines_sql("index_returns", "INDEX_RETURNS", "return_id period_end index_id performance")} r
"""

_ACCOUNT_LINES = parsed_lines_sql(
    "account_info",
    "ACCOUNT_INFO",
    """reporting_year reporting_quarter account_tkn_id market_value cost_basis dividend_yield is_taxable
       inception_date valued_at""",
)
EXACTLY_TYPED_ACCOUNTS = f"""
    SELECT {parse_integer("a.reporting_year", "SMALLINT")} AS reporting_year,
           {parse_integer("a.reporting_quarter", "SMALLINT")} AS reporting_quarter,
           {parse_integer("a.account_tkn_id", "BIGINT")} AS account_tkn_id,
           {number("a.market_value", "DECIMAL(19, 4)")} AS market_value,
           {number("a.cost_basis", "DECIMAL(18, 2)")} AS cost_basis,
           CASE WHEN isfinite({number("a.dividend_yield", "FLOAT")})
                THEN {number("a.dividend_yield", "FLOAT")} END AS dividend_yield,
           CASE WHEN lower(trim(a.is_taxable)) IN ('true', '1') THEN true
                WHEN lower(trim(a.is_taxable)) IN ('false', '0') THEN false END AS is_taxable,
           {cooked_date("(trim(a.inception_date) || ' 00:00:00')")} AS inception_date,
           {parse_timestamp("trim(a.valued_at)")} AS valued_at
    FROM {_ACCOUNT_LINES} a
"""

LATEST_POSITIONS_PER_SNAPSHOT = f"""
    SELECT account_code, symbol, {cooked_double("p.quantity")} AS quantity,
           {cooked_int("p.lot_count")} AS lot_count, cost_basis, {cooked_date("p.opened_at")} AS opened_at,
           {cooked_int("p.revision")} AS revision, folder_value AS snapshot_date
    FROM (SELECT * FROM {POSITION_LINES} WHERE folder <> '' QUALIFY {IS_LATEST_POSITION}) p
"""

POSITIONS_BY_LEGACY_RULES = f"""
    SELECT account_code, symbol, {cooked_double("p.quantity")} AS quantity,
           if(regexp_full_match(p.lot_count, '[0-9]+'), try_cast(p.lot_count AS INTEGER), 0) AS lot_count,
           cost_basis,
           if(hour({parse_timestamp("p.opened_at")}) BETWEEN 1 AND 12, {cooked_date("p.opened_at")}, NULL) AS opened_at,
           if(regexp_full_match(p.revision, '[0-9]+'), try_cast(p.revision AS INTEGER), 0) AS revision,
           folder_value AS snapshot_date
    FROM (SELECT * FROM {POSITION_LINES} WHERE folder <> '' QUALIFY {IS_LEGACY_LATEST_POSITION}) p
"""

POSITIONS_AFTER_BACKFILL = f"""
    WITH left_alone AS (
        SELECT folder FROM raw_lines
        WHERE feed = 'positions' AND modified_at < '2024-10-15' AND folder <> 'snapshot_date=2024-09-30'
    ),
    seen AS (
        SELECT *, if(folder IN (FROM left_alone), 1, 2) AS run_no FROM {POSITION_LINES} WHERE folder <> ''
    )
    SELECT folder_value AS snapshot_date, account_code, symbol, {cooked_int("p.lot_count")} AS lot_count,
           {cooked_int("p.revision")} AS revision, run_no
    FROM (SELECT * FROM seen WHERE run_no = 2 OR modified_at < '2024-10-15' QUALIFY {IS_LATEST_POSITION}) p
"""

TYPED_DELIVERIES = f"""
    SELECT portfolio_code, security_name,
           CASE WHEN regexp_full_match(c.holding_date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                THEN CAST(try_strptime(c.holding_date, '%m-%d-%Y') AS DATE) END AS holding_date,
           {cooked_int("c.shares")} AS shares, {cooked_double("c.market_value")} AS market_value,
           folder_value AS delivery_date
    FROM {CUSTODY_LINES} c
"""

LATEST_DELIVERY = f"""
    SELECT * EXCLUDE (folder_value) FROM {CUSTODY_LINES}
    WHERE folder = (
        SELECT folder FROM raw_lines WHERE feed = 'custody' AND folder <> ''
        ORDER BY modified_at DESC, folder DESC LIMIT 1
    )
"""

_ENTRY_COLUMNS = f"""(
    SELECT * FROM {LATEST_MANIFEST} JOIN column_catalog ON lower(table_name) IN (
        lower(source_table), lower(hive_table), lower(source_database || '_' || coalesce(source_table, hive_table))
    )
)"""


def _split_setting_sql(setting: str) -> str:
    return (
        f"list_transform(string_split(lower({setting}), ','), lambda item: trim(item))"
    )


COOK_OUTCOMES = f"""
    WITH placed AS (
        SELECT *, if(lower(has_header) = 'true', row_number() OVER (PARTITION BY line_no ORDER BY row_no),
                     ordinal_position) AS place
        FROM {_ENTRY_COLUMNS}
    ),
    layouts AS (
        SELECT line_no, max(place) AS width,
               list(place) FILTER (list_contains({_split_setting_sql("unique_identifiers")}, lower(column_name))) AS key_places,
               max(place) FILTER (lower(column_name) = lower(trim(delta_column))) AS version_place,
               max(data_type) FILTER (lower(column_name) = lower(trim(delta_column))) AS version_type
        FROM placed GROUP BY line_no
    ),
    entries AS (
        SELECT *, coalesce(lower(load_type) IN ('snapshot', 'flatfile'), false) AS by_folder
        FROM {LATEST_MANIFEST} LEFT JOIN layouts USING (line_no) WHERE lower(source_server) = 'ledger'
    ),
    lines AS (
        SELECT e.line_no, key_places, version_place, version_type, if(by_folder, folder, '') AS folder,
               if(field_separator = ',', {COMMA_FIELDS},
                  string_split(line_text, coalesce(field_separator, '☺'))) AS fields,
               len(fields) < width AS is_short, nullif(fields[version_place], '') AS version_text
        FROM entries e JOIN raw_lines r ON lower(feed) = lower(raw_location)
        WHERE (r.folder <> '' OR NOT by_folder) AND (r.line_no > 1 OR lower(has_header) IS DISTINCT FROM 'true')
    ),
    ranked AS (
        SELECT line_no, is_short, key_places IS NULL OR version_place IS NULL OR 1 = rank() OVER (
            PARTITION BY line_no, is_short, folder, list_select(fields, key_places)
            ORDER BY CASE WHEN version_type LIKE 'datetime%' THEN epoch_us({parse_timestamp("version_text")})
                          WHEN version_type = 'int' THEN {parse_integer("version_text")}
                          ELSE {parse_double("version_text")} END DESC NULLS LAST
        ) AS is_kept
        FROM lines
    ),
    counts AS (
        SELECT line_no, count(*) FILTER (is_kept AND NOT is_short) AS rows_cooked,
               count(*) FILTER (is_short) AS rows_rejected
        FROM ranked GROUP BY line_no HAVING rows_cooked > 0
    )
    SELECT line_no, hive_table,
           CASE WHEN width IS NULL THEN 'skipped' WHEN rows_cooked IS NULL THEN 'failed' ELSE 'cooked' END AS status,
           rows_cooked, rows_rejected
    FROM entries LEFT JOIN counts USING (line_no)
"""

PLANNED_COLUMNS = f"""
    WITH listed AS (
        SELECT *, coalesce(partition_column,
                           if(lower(load_type) IN ('snapshot', 'flatfile'), 'snapshot_date', NULL)) AS part
        FROM {_ENTRY_COLUMNS}
    ),
    kept AS (
        SELECT line_no, hive_table, row_no, column_name,
               CASE WHEN data_type = 'int' THEN 'int' WHEN data_type IN ('float', 'double') THEN 'double'
                    WHEN data_type IN ('datetime', 'datetime2') THEN 'date' ELSE 'string' END AS cooked_type,
               coalesce(lower(column_name) = lower(part), false) AS is_partition
        FROM listed WHERE output_columns IS NULL OR list_contains({_split_setting_sql("output_columns")}, lower(column_name))
    ),
    added AS (
        SELECT DISTINCT line_no, hive_table, 0, part, 'string', true FROM listed
        WHERE part IS NOT NULL AND line_no NOT IN (SELECT line_no FROM kept WHERE is_partition)
    )
    SELECT line_no, hive_table,
           CAST(row_number() OVER (PARTITION BY line_no ORDER BY is_partition, row_no) AS INTEGER) AS column_no,
           column_name, cooked_type, is_partition
    FROM (FROM kept UNION ALL FROM added)
"""
