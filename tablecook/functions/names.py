"""Quoting and matching of table, column and folder names."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, replace, try_url_decode

from tablecook.errors import SettingError

# The folder value Spark and Hive use for a null partition, and the characters they escape in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def quote_name(*parts: str) -> str:
    """Quote a Spark SQL identifier so that keywords, spaces, dots and backticks are safe to use."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    """Return ``text`` as an escaped Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return expr(quote_name(name))


def find_name(target_name: str, names: Iterable[str]) -> str | None:
    """Return the first case-insensitive match for ``target_name`` in ``names``, or None."""
    return next((name for name in names if name.lower() == target_name.lower()), None)


def require_name(target_name: str, names: Iterable[str], role: str) -> str:
    """Like :func:`find_name`, but raise ``SettingError`` if there is no match."""
    names = list(names)
    matched_name = find_name(target_name, names)
    if matched_name is None:
        raise SettingError(
            f"unknown {role} {target_name!r}; expected one of: {', '.join(names)}"
        )
    return matched_name


def split_list(text: str | None) -> tuple[str, ...]:
    """Split a comma-separated setting into trimmed, non-empty items."""
    return tuple(item.strip() for item in (text or "").split(",") if item.strip())


def require_disjoint_paths(first_path: str, second_path: str) -> None:
    """Raise if the paths are equal or nested, since overwriting one would destroy data in the other."""
    first = PurePosixPath(first_path)
    second = PurePosixPath(second_path)
    if first.is_relative_to(second) or second.is_relative_to(first):
        raise SettingError(f"the folders {first_path} and {second_path} must lie apart")


def partition_text(value: object) -> str | None:
    """Format a partition value as a string. Empty strings become None, as folder names treat them as null."""
    if value is None or value == "":
        return None
    return str(value).lower() if isinstance(value, bool) else str(value)


def partition_folder(name: str, value: object) -> str:
    """Return the escaped ``name=value`` folder name that Spark uses for a partition."""
    parts = (name, partition_text(value) or NULL_PARTITION)
    return "=".join(
        _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", part)
        for part in parts
    )


def parse_partition_folder(folder: str) -> tuple[str, str | None]:
    """Parse a ``name=value`` folder name into its column and value, splitting on the first ``=``."""
    name, separator, value = folder.partition("=")
    if not name or not separator:
        raise SettingError(f"expected column=value, got {folder!r}")
    return unquote(name), None if value in ("", NULL_PARTITION) else unquote(value)


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes in a file URI or partition name, without converting ``+`` to a space."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
