"""Configuration for a cook job: the raw feed layout and the target table."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from enum import StrEnum

from tablecook.errors import NoCatalogError, SettingError
from tablecook.functions.names import (
    find_name,
    parse_partition_folder,
    require_disjoint_paths,
    require_name,
)
from tablecook.functions.text import RAW_SEPARATOR
from tablecook.sources.catalog import CatalogColumn
from tablecook.sources.metastore import TableName


class CookRules(StrEnum):
    """Comparison and type conversion rules for raw text.

    ``standard`` casts int, double and date columns, defaults invalid numbers to 0 and leaves the rest as strings.
    ``rich`` also casts exact decimals, 64-bit integers, booleans and timestamps; invalid values become null.
    ``lossless`` extends ``rich`` to accept NaN and infinities, so extracted values round-trip.
    ``legacy`` reproduces the legacy loader, bugs included, so that a migration can match its tables: keys are
    concatenated with commas, versions compare as strings, signed integers become 0 and afternoon times become null.
    """

    STANDARD = "standard"
    RICH = "rich"
    LOSSLESS = "lossless"
    LEGACY = "legacy"

    @property
    def keeps_source_types(self) -> bool:
        return self in (CookRules.RICH, CookRules.LOSSLESS)


@dataclass(frozen=True)
class FeedLayout:
    """The schema and file format of a feed.

    :param columns: the feed's column definitions, in catalog order.
    :param quoted: whether a field may be wrapped in double quotes.
    :param has_header: whether line 1 of each file is a header. If so, fields are read in catalog
        order regardless of the header names; otherwise they are read by ordinal position.
    :param date_format: a Spark datetime pattern, if timestamps are not ``yyyy-MM-dd HH:mm:ss[.fraction]``.
    :param keys: deduplication keys. If ``version`` is also set, only lines at each key's max version are kept.
    """

    columns: tuple[CatalogColumn, ...]
    separator: str = RAW_SEPARATOR
    quoted: bool = False
    has_header: bool = False
    date_format: str | None = None
    keys: tuple[str, ...] = ()
    version: str | None = None

    def __post_init__(self) -> None:
        if not self.columns:
            raise NoCatalogError("the catalog lists no columns for this table")
        if not self.separator:
            raise SettingError("the field separator is empty")
        duplicates = [
            name
            for name, count in Counter(map(str.lower, self.names)).items()
            if count > 1
        ]
        if duplicates:
            raise SettingError(
                f"the catalog lists {', '.join(duplicates)} more than once"
            )
        if min(self.places.values()) < 0:
            raise SettingError("the catalog's ordinals must start at 1")
        if self.deduplicates:
            for name in (*self.keys, self.version):
                require_name(name, self.names, "key or version column")

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def places(self) -> dict[str, int]:
        """The zero-based field index of each column."""
        return {
            column.name: index if self.has_header else column.ordinal - 1
            for index, column in enumerate(self.columns)
        }

    @property
    def width(self) -> int:
        """The minimum number of fields required in a line."""
        return max(self.places.values()) + 1

    @property
    def deduplicates(self) -> bool:
        return bool(self.keys and self.version)

    @property
    def key_names(self) -> list[str]:
        """The key column names, using the catalog's casing and order."""
        return [name for name in self.names if find_name(name, self.keys)]

    def find(self, name: str | None) -> CatalogColumn | None:
        return next(
            (
                column
                for column in self.columns
                if name and column.name.lower() == name.lower()
            ),
            None,
        )


@dataclass(frozen=True)
class CookSpec:
    """Settings for building a table from a raw folder.

    :param by_folder: cook each pending ``column=value`` folder into its own partition (e.g. for snapshots and
        deliveries) instead of rebuilding the table from all files.
    :param current_snapshot: a ``column=value`` folder that is reprocessed even if already cooked. Its
        column is the partition column unless ``partition_column`` is set.
    :param output_columns: an allow-list, applied after deduplication. Unknown names are ignored.
    :param allow_empty: publish even if there are no valid lines. By default this is treated as a failed
        delivery or an incorrect catalog, and the table is left unchanged.
    """

    table: TableName
    layout: FeedLayout
    raw_folder: str
    cooked_folder: str
    by_folder: bool = False
    current_snapshot: str | None = None
    partition_column: str | None = None
    output_columns: tuple[str, ...] = ()
    rules: CookRules = CookRules.STANDARD
    allow_empty: bool = False

    def __post_init__(self) -> None:
        require_disjoint_paths(self.raw_folder, self.cooked_folder)
        if self.by_folder and self.partition is None:
            raise SettingError(
                f"cooking {self.table} by folder needs a partition column or current snapshot"
            )
        if not self.data_columns:
            raise SettingError(
                f"{self.table} would have no columns beside its partition column"
            )

    def is_current(self, folder: str) -> bool:
        """Return whether a raw ``column=value`` folder is the current snapshot."""
        if not self.current_snapshot:
            return False
        (name, value), (current_name, current_value) = map(
            parse_partition_folder, (folder, self.current_snapshot)
        )
        return name.lower() == current_name.lower() and value == current_value

    @property
    def kept_columns(self) -> list[CatalogColumn]:
        allowed_names = self.output_columns or self.layout.names
        return [
            column
            for column in self.layout.columns
            if find_name(column.name, allowed_names)
        ]

    @property
    def partition(self) -> str | None:
        """The partition column name, using the catalog's casing if it is in ``kept_columns``."""
        name = self.partition_column
        if name is None and self.by_folder and self.current_snapshot:
            name, _ = parse_partition_folder(self.current_snapshot)
        return name and (
            find_name(name, (column.name for column in self.kept_columns)) or name
        )

    @property
    def data_columns(self) -> list[CatalogColumn]:
        """The non-partition columns stored in the ORC files."""
        return [column for column in self.kept_columns if column.name != self.partition]

    @property
    def typed_partition(self) -> CatalogColumn | None:
        """The partition column's definition in ``kept_columns``, if any. Without one, it is a string column."""
        return next(
            (column for column in self.kept_columns if column.name == self.partition),
            None,
        )
