"""Conversions from raw text to typed values.

Each conversion takes and returns a Spark SQL expression, so the cook job and the SQL functions used by analysts
share one definition. They use only built-in expressions and never raise on malformed text.

``parse_*`` returns null for unparseable text. ``*_or_*`` falls back to the loader's default.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tablecook.functions.names import quote_name, quote_literal

# Accepted input formats. Spark's casts alone would also accept 1d, 0x1p3, yes or 2024-1-5T09.
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_FLOAT_PATTERN = _DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"

# Sentinel value for missing or unparseable dates.
DEFAULT_DATE = "1900-01-01"


def _matches_pattern(text: str, pattern: str, padded: bool = True) -> str:
    padding = r"\s*+" if padded else ""
    return (
        f"({text} RLIKE " + quote_literal(rf"\A{padding}(?:{pattern}){padding}\z") + ")"
    )


def _cast_if_matches(
    text: str, pattern: str, sql_type: str, padded: bool = True
) -> str:
    return f"CASE WHEN {_matches_pattern(text, pattern, padded)} THEN try_cast({text} AS {sql_type}) END"


def parse_integer(text: str, sql_type: str = "INT") -> str:
    """Parse ASCII digits with an optional sign and surrounding whitespace. Overflowing ``sql_type`` returns null."""
    return _cast_if_matches(text, _INTEGER_PATTERN, sql_type)


def parse_double(text: str) -> str:
    """Parse decimal or scientific notation, or nan, inf or infinity (case-insensitive, optionally signed)."""
    return f"""CASE
        WHEN {_matches_pattern(text, _FLOAT_PATTERN + "|(?i)[+-]?inf(?:inity)?")} THEN try_cast({text} AS DOUBLE)
        WHEN {_matches_pattern(text, "(?i)[+-]?nan")} THEN double('NaN')
    END"""


def parse_finite_number(text: str, sql_type: str) -> str:
    """Parse decimal or scientific notation within the finite range of ``sql_type`` (FLOAT or DOUBLE)."""
    number = f"try_cast({text} AS {sql_type})"
    return f"CASE WHEN {_matches_pattern(text, _FLOAT_PATTERN)} AND abs({number}) < double('inf') THEN {number} END"


def parse_decimal(text: str, precision: int, scale: int) -> str:
    """Parse decimal or scientific notation, rounding half away from zero to ``scale`` decimal places."""
    sql_type = f"DECIMAL({precision}, {scale})"
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    # The cast would expand a huge exponent into digits, so first handle magnitudes that no DECIMAL can represent.
    return f"""CASE
        WHEN {_matches_pattern(text, _DECIMAL_PATTERN)} THEN try_cast({text} AS {sql_type})
        WHEN {_matches_pattern(text, _FLOAT_PATTERN)} THEN
            try_cast(CASE WHEN {magnitude} < 1e-40 THEN '0' WHEN {magnitude} < 1e40 THEN {text} END AS {sql_type})
    END"""


def parse_boolean(text: str) -> str:
    """Parse ``true`` or ``false`` (case-insensitive), ``1`` or ``0``."""
    return _cast_if_matches(text, "(?i)true|false|1|0", "BOOLEAN")


def parse_date(text: str) -> str:
    """Parse a valid, zero-padded ``yyyy-MM-dd`` date."""
    return _cast_if_matches(text, _DATE_PATTERN, "DATE")


def parse_timestamp(
    text: str, date_format: str | None = None, padded: bool = False
) -> str:
    """Parse a timestamp in ``date_format``, or by default ``yyyy-MM-dd HH:mm:ss[.fraction]`` truncated to microseconds."""
    if date_format is None:
        return _cast_if_matches(text, _TIMESTAMP_PATTERN, "TIMESTAMP_NTZ", padded)
    input_text = f"trim({text})" if padded else text
    # Only the timezone-aware parser returns null for invalid text. Parsing as UTC avoids DST gaps and shifts.
    instant = f"try_to_timestamp(concat({input_text}, ' Z'), {quote_literal(date_format + ' VV')})"
    timestamp_ntz = (
        f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ '1970-01-01')"
    )
    return (
        f"CASE WHEN year({timestamp_ntz}) BETWEEN 1 AND 9999 THEN {timestamp_ntz} END"
    )


def sortable_timestamp(text: str) -> str:
    """Return a valid timestamp as a chronologically sortable string, keeping precision beyond Spark's microseconds."""
    fraction = f"trim(TRAILING '0' FROM substring({text}, 21))"
    return f"CASE WHEN {parse_timestamp(text)} IS NOT NULL THEN concat(left({text}, 19), {fraction}) END"


def day_of_time(text: str, date_format: str | None = None) -> str:
    """Parse a timestamp and return its date."""
    return f"CAST({parse_timestamp(text, date_format)} AS DATE)"


def day_or_default(text: str) -> str:
    """Parse a timestamp and return its date, falling back to :data:`DEFAULT_DATE`."""
    return f"coalesce({day_of_time(text)}, DATE '{DEFAULT_DATE}')"


def int_or_zero(text: str) -> str:
    """Parse a 32-bit integer. Return null on overflow, -1 for the placeholder ``#`` and 0 for other invalid input."""
    return f"""CASE
        WHEN {_matches_pattern(text, _INTEGER_PATTERN)} THEN try_cast({text} AS INT)
        WHEN {_matches_pattern(text, "#")} THEN -1
        ELSE 0
    END"""


def double_or_zero(text: str) -> str:
    """Parse a double, falling back to 0."""
    return f"coalesce({parse_double(text)}, 0D)"


def legacy_int_or_zero(text: str) -> str:
    """Parse a digits-only integer. Under the legacy rules, input with a sign, whitespace or ``#`` returns 0."""
    return f"CASE WHEN {_matches_pattern(text, '[0-9]++', padded=False)} THEN try_cast({text} AS INT) ELSE 0 END"


def legacy_day_of_time(text: str, date_format: str | None = None) -> str:
    """Return a timestamp's date. The legacy default format uses a 12-hour clock, so hours outside 01-12 return null."""
    if date_format is not None:
        return day_of_time(text, date_format)
    return f"CASE WHEN substring({text}, 12, 2) BETWEEN '01' AND '12' THEN {day_of_time(text)} END"


# SQL functions to register: (name, alias used by legacy SQL), return type and expression builder.
_SQL_FUNCTIONS = (
    (("convert_int", "udfConvertInt"), "INT", int_or_zero),
    (("convert_double", "udfConvertDouble"), "DOUBLE", double_or_zero),
    (("convert_day", "udfConvertDatetime"), "DATE", day_or_default),
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``convert_int``, ``convert_double`` and ``convert_day`` as temporary SQL functions in this session.

    Spark inlines SQL functions into the calling query, so no rows are serialized to Python.
    """
    for names, sql_type, build_expr in _SQL_FUNCTIONS:
        for name in names:
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {quote_name(name)}(raw_text STRING) "
                f"RETURNS {sql_type} RETURN {build_expr('raw_text')}"
            )
