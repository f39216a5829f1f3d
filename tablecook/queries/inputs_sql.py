"""DuckDB SQL fragments for the reference queries in the ``*_sql`` modules. They share no code with the jobs."""

from __future__ import annotations

HOLDING_KEY = "account_tkn_id, security_id"
ACCOUNT_KEY = "reporting_year, reporting_quarter, account_tkn_id"
PERFORMANCE_KEY = f"measure_type, measure_name, {ACCOUNT_KEY}"
SLICE_KEY = "factory_id, dataset, slice_start, slice_end"

EXTRACT_DAYS = ("2024-01-01", "2024-07-01", "2024-11-01", "2025-01-01")
QUARTER_OF_CHANGE = "year(as_of_date) || 'Q' || quarter(as_of_date)"
OPEN_PERIODS = (
    "(SELECT reportingperiod FROM current_reporting_period WHERE reportingperiod <> '')"
)
WAS_PUBLISHED = "(computed_at < '2024-11-01' AND (withdrawn_at IS NULL OR withdrawn_at >= '2024-11-01'))"
IS_CURRENT = "(withdrawn_at IS NULL)"

LATEST_MANIFEST = """(
    SELECT * FROM load_manifest QUALIFY rank() OVER (ORDER BY modified_at DESC, manifest_file DESC) = 1
)"""


def landed_replace_clause(*columns: str) -> str:
    """Build a ``REPLACE`` clause that normalizes text columns as a round trip through a raw file would."""
    replacements = (
        f"nullif(regexp_replace({name}, '[\\n\\r\\x01]', '', 'g'), '') AS {name}"
        for name in columns
    )
    return f"REPLACE ({', '.join(replacements)})"


LANDED_CHANGE = landed_replace_clause("custodian", "note")
LANDED_SECURITY = landed_replace_clause(
    "company_name",
    "country",
    "sedol",
    "cusip",
    "ticker",
    "sedol_chk",
    "ticker_region",
    "isin",
    "cusip_chk",
)


def incremental_run_ctes(
    run_dates: tuple[str, ...] = EXTRACT_DAYS, conditions: dict[int, str] | None = None
) -> str:
    """Build CTEs for each incremental run's rows (``run<n>``) and watermark (``mark<n>``), and all rows (``landed``)."""
    ctes = ["mark0 AS (SELECT TIMESTAMP '1900-01-01' AS mark)"]
    for run, run_date in enumerate(run_dates, start=1):
        prev_watermark = f"(SELECT mark FROM mark{run - 1})"
        ctes += [
            f"""run{run} AS (
                SELECT *, {run} AS run_no FROM holding_changes
                WHERE committed_at < '{run_date}' AND updated_at > {prev_watermark} AND {(conditions or {}).get(run, "true")}
            )""",
            f"mark{run} AS (SELECT coalesce((SELECT max(updated_at) FROM run{run}), {prev_watermark}) AS mark)",
        ]
    union_sql = " UNION ALL ".join(
        f"FROM run{run}" for run in range(1, len(run_dates) + 1)
    )
    return ",\n".join([*ctes, f"landed AS ({union_sql})"])


# Raw text conversions: parsers that return null for invalid input, then the conversions the cook job applies.


def parse_integer(expr: str, sql_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') THEN try_cast(trim({expr}) AS {sql_type}) END"


def number(expr: str, sql_type: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match(trim({expr}), '{pattern}') THEN try_cast(trim({expr}) AS {sql_type}) END"


def parse_double(expr: str) -> str:
    is_non_finite = f"regexp_full_match(lower(trim({expr})), '[+-]?(nan|inf|infinity)')"
    return f"CASE WHEN {is_non_finite} THEN try_cast(trim({expr}) AS DOUBLE) ELSE {number(expr, 'DOUBLE')} END"


def parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(left({expr}, 26) AS TIMESTAMP) END"


def cooked_int(expr: str) -> str:
    return f"""CASE
        WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') THEN try_cast(trim({expr}) AS INTEGER)
        WHEN trim({expr}) = '#' THEN -1 ELSE 0 END"""


def cooked_double(expr: str) -> str:
    return f"coalesce({parse_double(expr)}, 0)"


def cooked_date(expr: str) -> str:
    return f"CAST({parse_timestamp(expr)} AS DATE)"


def parsed_lines_sql(feed: str, table_name: str, columns: str) -> str:
    """Build a subquery that parses a feed's complete lines into the space-separated ``columns``, as text."""
    catalog_clause = (
        f"FROM column_catalog WHERE lower(table_name) = lower('{table_name}')"
    )
    fields = ", ".join(
        f"nullif(fields[(SELECT min(ordinal_position) {catalog_clause} AND column_name = '{name}')], '') AS {name}"
        for name in columns.split()
    )
    return f"""(
        SELECT folder, substr(folder, instr(folder, '=') + 1) AS folder_value, modified_at, line_text, {fields}
        FROM (SELECT *, string_split(line_text, '☺') AS fields FROM raw_lines WHERE feed = '{feed}')
        WHERE len(fields) >= (SELECT max(ordinal_position) {catalog_clause})
    )"""


PRICE_LINES = parsed_lines_sql(
    "prices",
    "Prices",
    "security_id price_date close_price volume accrued_income price_source last_updated",
)
POSITION_LINES = parsed_lines_sql(
    "positions",
    "books_positions",
    "account_code symbol quantity lot_count cost_basis opened_at revision",
)
LATEST_PRICE_LINES = f"""(
    SELECT * FROM {PRICE_LINES}
    QUALIFY rank() OVER (PARTITION BY security_id, price_date ORDER BY {parse_timestamp("last_updated")} DESC NULLS LAST) = 1
)"""
IS_LATEST_POSITION = f"""(
    rank() OVER (PARTITION BY folder, account_code, symbol ORDER BY {parse_integer("revision")} DESC NULLS LAST) = 1
)"""
IS_LEGACY_LATEST_POSITION = """(
    rank() OVER (
        PARTITION BY folder, concat(account_code, ',', symbol) ORDER BY coalesce(revision, 'None') DESC
    ) = 1
)"""

# Split a comma-separated line into fields and strip their enclosing quotes.
COMMA_FIELDS = """list_transform(
    regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1), lambda field: trim(field, '"')
)"""
CUSTODY_LINES = f"""(
    SELECT folder, file_name, substr(folder, instr(folder, '=') + 1) AS folder_value,
           nullif(fields[1], '') AS portfolio_code, nullif(fields[2], '') AS security_name,
           nullif(fields[3], '') AS holding_date, nullif(fields[4], '') AS shares,
           nullif(fields[5], '') AS market_value
    FROM (SELECT *, {COMMA_FIELDS} AS fields FROM raw_lines WHERE feed = 'custody' AND line_no > 1)
    WHERE folder <> '' AND len(fields) >= 5
)"""


def slice_states_sql(condition: str = "true") -> str:
    """Build a subquery for each slice's latest attempt among those matching ``condition``, with ``attempt_count``."""
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY {SLICE_KEY}) AS attempt_count
        FROM (SELECT DISTINCT * FROM activity_runs WHERE {condition})
        QUALIFY row_number() OVER (PARTITION BY {SLICE_KEY} ORDER BY started_at DESC, attempt_id DESC) = 1
    )"""


def last_accepted_rows_sql(table: str, key: str) -> str:
    """Build a subquery for each key's row from the latest snapshot that contains the key exactly once."""
    return f"""(
        SELECT * FROM (SELECT * FROM {table} QUALIFY count(*) OVER (PARTITION BY copied_on, {key}) = 1)
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY copied_on DESC) = 1
    )"""
