"""DuckDB reference SQL for the data dictionary queries."""

_TABLE = "database_name, table_schema, table_name"

HARVESTED_CATALOG = """
    SELECT database_name || '_' || table_name AS table_name, nullif(column_name, '') AS column_name,
           ordinal_position, nullif(is_nullable, '') AS is_nullable, nullif(data_type, '') AS data_type,
           coalesce(character_maximum_length, numeric_precision, datetime_precision) AS column_precision,
           numeric_scale AS column_scale
    FROM source_columns
"""

VIEW_COLUMNS = f"""
    SELECT {_TABLE}, column_name, ordinal_position, is_nullable, data_type, character_maximum_length,
           numeric_precision, numeric_scale, datetime_precision,
           concat(data_type, '(' || CASE
               WHEN data_type ILIKE '%char' OR data_type ILIKE '%binary'
                   THEN if(character_maximum_length = -1, 'max', CAST(character_maximum_length AS VARCHAR))
               WHEN lower(data_type) IN ('decimal', 'numeric') THEN numeric_precision || ',' || numeric_scale
               WHEN lower(data_type) IN ('datetime2', 'datetimeoffset', 'time')
                   THEN CAST(datetime_precision AS VARCHAR)
           END || ')') AS declared_type
    FROM source_columns WHERE table_type = 'VIEW'
"""

_CONSTRAINTS = f"(SELECT {_TABLE}, table_type, column_name, unnest(key_constraints) AS rule FROM source_columns)"

COLUMNS_WITH_KEYS = f"""
    SELECT {_TABLE}, column_name, data_type, is_nullable, character_maximum_length, numeric_precision, key_column
    FROM source_columns JOIN (
        SELECT DISTINCT {_TABLE}, column_name AS key_column FROM {_CONSTRAINTS}
        WHERE rule.constraint_type = 'PRIMARY KEY'
    ) USING ({_TABLE})
"""

VIEWS_TO_REPLICATE = f"""
    SELECT {_TABLE}, replace(table_name, 'VW_', '') AS target_table,
           string_agg(column_name, ',' ORDER BY ordinal_position, column_name) AS column_list,
           CAST(count(*) AS INTEGER) AS column_count
    FROM source_columns
    WHERE table_type = 'VIEW' AND (
        upper(table_name) IN ('ACCOUNT_INFO', 'PORTFOLIO_VALUE', 'TOP_HOLDINGS')
        OR starts_with(upper(table_name), 'VW_')
    )
    GROUP BY {_TABLE}
"""

SELECTED_TABLES = f"""
    SELECT 'condition' AS selector, {_TABLE} FROM source_columns
    WHERE table_type = 'BASE TABLE' AND datetime_precision > 0
    UNION SELECT 'equals', {_TABLE} FROM source_columns WHERE upper(table_schema) = 'DBO'
    UNION SELECT 'include', {_TABLE} FROM source_columns
    WHERE upper(table_name) IN ('ACCOUNT_INFO', 'TOP_HOLDINGS', 'SECURITIES')
    UNION SELECT 'pattern', {_TABLE} FROM source_columns
    WHERE regexp_matches(table_name, '^vw_|index|indices', 'i')
"""

TABLE_LOAD_LEVELS = f"""
    WITH RECURSIVE stored AS (
        SELECT *, row_number() OVER (ORDER BY {_TABLE}) AS id
        FROM (SELECT DISTINCT {_TABLE} FROM source_columns WHERE table_type = 'BASE TABLE')
    ),
    links AS (
        SELECT DISTINCT own.id, other.id AS needs
        FROM {_CONSTRAINTS} JOIN stored own USING ({_TABLE})
        JOIN stored other ON other.database_name = own.database_name AND other.table_schema = own.table_schema
            AND other.table_name = rule.referenced_table
        WHERE table_type = 'BASE TABLE' AND rule.constraint_type = 'FOREIGN KEY' AND own.id <> other.id
    ),
    closure AS (
        FROM links UNION SELECT closure.id, links.needs FROM closure JOIN links ON closure.needs = links.id
    ),
    stuck AS (SELECT id FROM closure WHERE needs IN (SELECT id FROM closure WHERE id = needs)),
    chains AS (
        SELECT id, 0 AS length FROM stored WHERE id NOT IN (FROM stuck)
        UNION
        SELECT links.id, length + 1 FROM chains JOIN links ON links.needs = chains.id
        WHERE links.id NOT IN (FROM stuck)
    )
    SELECT {_TABLE}, max(length) AS load_level, max(length) IS NULL AS blocked
    FROM stored LEFT JOIN chains USING (id) GROUP BY {_TABLE}
"""
