"""Conversions from source types to Spark types. Type names are case-sensitive, so ``INT`` stays a string."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, expr, lit, try_element_at

from tablecook.functions import conversions
from tablecook.functions.names import quote_name
from tablecook.plans.cooking import CookRules
from tablecook.sources.catalog import DECIMAL_TYPES, CatalogColumn

# Source-to-target type mapping for the standard and legacy rules.
COOKED_TYPES = {
    "int": "int",
    "float": "double",
    "double": "double",
    "datetime": "date",
    "datetime2": "date",
}

# Lossless Spark types for source numeric types. The source tinyint is unsigned, so it needs two bytes.
_INTEGER_TYPES = {
    "tinyint": "SMALLINT",
    "smallint": "SMALLINT",
    "int": "INT",
    "bigint": "BIGINT",
}
_FLOATING_TYPES = {"real": "FLOAT", "float": "DOUBLE", "double": "DOUBLE"}
_MONEY_PRECISION_SCALE = {"money": (19, 4), "smallmoney": (10, 4)}


def get_cooked_type(data_type: Column) -> Column:
    """Return the target type name for a source type under the standard rules."""
    type_map = create_map(*map(lit, chain.from_iterable(COOKED_TYPES.items())))
    return coalesce(try_element_at(type_map, data_type), lit("string"))


def cast_to_cooked_type(
    catalog_column: CatalogColumn, rules: CookRules, date_format: str | None = None
) -> Column:
    """Cast the string column described by ``catalog_column`` to its target type, keeping its name."""
    if rules == CookRules.LOSSLESS and catalog_column.data_type in _FLOATING_TYPES:
        number = expr(conversions.parse_double(quote_name(catalog_column.name)))
        return number.cast(_FLOATING_TYPES[catalog_column.data_type]).alias(
            catalog_column.name
        )
    if CookRules(rules).keeps_source_types:
        return expr(_exact_value_sql(catalog_column, date_format)).alias(
            catalog_column.name
        )
    quoted_name = quote_name(catalog_column.name)
    is_legacy = rules == CookRules.LEGACY
    match COOKED_TYPES.get(catalog_column.data_type):
        case "int":
            value_sql = (
                conversions.legacy_int_or_zero(quoted_name)
                if is_legacy
                else conversions.int_or_zero(quoted_name)
            )
        case "double":
            value_sql = conversions.double_or_zero(quoted_name)
        case "date":
            value_sql = (
                conversions.legacy_day_of_time if is_legacy else conversions.day_of_time
            )(quoted_name, date_format)
        case _:
            value_sql = quoted_name
    return expr(value_sql).alias(catalog_column.name)


def parse_source_value(
    catalog_column: CatalogColumn, date_format: str | None = None
) -> Column:
    """Parse a string column, preserving source precision and sort order. Unparseable values become null.

    Used to compare versions before cooking truncates timestamps to dates and replaces invalid text with defaults.
    """
    quoted_name = quote_name(catalog_column.name)
    match COOKED_TYPES.get(catalog_column.data_type):
        case "double":
            return expr(conversions.parse_double(quoted_name))
        case "date" if date_format is None:
            return expr(conversions.sortable_timestamp(quoted_name))
        case "date":
            return expr(conversions.parse_timestamp(quoted_name, date_format))
        case _:
            return expr(_exact_value_sql(catalog_column, date_format))


def _exact_value_sql(catalog_column: CatalogColumn, date_format: str | None) -> str:
    quoted_name = quote_name(catalog_column.name)
    data_type = catalog_column.data_type
    if data_type in _INTEGER_TYPES:
        return conversions.parse_integer(quoted_name, _INTEGER_TYPES[data_type])
    if data_type in _FLOATING_TYPES:
        return conversions.parse_finite_number(quoted_name, _FLOATING_TYPES[data_type])
    if data_type in _MONEY_PRECISION_SCALE:
        return conversions.parse_decimal(
            quoted_name, *_MONEY_PRECISION_SCALE[data_type]
        )
    if data_type in DECIMAL_TYPES:
        catalog_column = catalog_column.with_digits()
        return conversions.parse_decimal(
            quoted_name, catalog_column.precision, catalog_column.scale
        )
    if data_type in ("datetime", "datetime2", "smalldatetime"):
        return conversions.parse_timestamp(quoted_name, date_format, padded=True)
    if data_type == "date":
        return conversions.parse_date(quoted_name)
    if data_type == "bit":
        return conversions.parse_boolean(quoted_name)
    return quoted_name
