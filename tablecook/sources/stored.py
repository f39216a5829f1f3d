"""Tables stored as ORC files in a folder, optionally partitioned and optionally registered in the catalog."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from functools import cached_property, partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit
from pyspark.sql.types import StructType

from tablecook.errors import ConcurrentChangeError, SettingError
from tablecook.frames import write_with_metrics
from tablecook.functions.names import (
    NULL_PARTITION,
    column,
    find_name,
    partition_text,
    require_name,
)
from tablecook.operators.keys import upsert_rows
from tablecook.sources import metastore
from tablecook.sources.definition import (
    DEFINITION_FILE,
    TableDefinition,
    Partition,
    list_partition_folders,
)
from tablecook.sources.metastore import TableName
from tablecook.sources.paths import SharedPath
from tablecook.sources.publishing import FolderTransaction, TransactionalFolder

log = logging.getLogger(__name__)

# Writes to at most this many partitions skip the shuffle; each task writes one file per partition.
FEW_PARTITIONS_THRESHOLD = 4
MAX_REWRITE_ATTEMPTS = 20
# Marker in a commit's history entry, indicating that the commit has been synced to the catalog.
_REGISTERED_FLAG = "registered"


class StoredTable(TransactionalFolder):
    """An ORC table in a folder. Every write is atomic and may read from the table that it overwrites.

    :param partition_by: the partition columns to use when the table is created or rebuilt.
    :param name: if given, every write also syncs an external table of this name. Empty strings in partition
        columns then become null, as in the catalog; an unnamed table preserves them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | SharedPath,
        partition_by: Sequence[str] = (),
        name: TableName | None = None,
    ) -> None:
        super().__init__(SharedPath.of(spark, path))
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self.name = name

    @classmethod
    def from_catalog(cls, spark: SparkSession, name: TableName) -> StoredTable:
        """Return the ORC table registered in the catalog as ``name``."""
        details = metastore.get_table_details(spark, name)
        if (
            "orc"
            not in (
                details.get("Provider", "") + details.get("InputFormat", "")
            ).lower()
        ):
            raise SettingError(f"the catalog has no ORC table {name}")
        partition_by = [
            entry.name
            for entry in spark.catalog.listColumns(str(name))
            if entry.isPartition
        ]
        return cls(spark, details["Location"], partition_by, name)

    def __str__(self) -> str:
        return str(self.name or self.path)

    def definition(self) -> TableDefinition | None:
        """Return the table definition, or None if the table does not exist yet."""
        # Every commit replaces the saved definition, so it is briefly missing while another thread publishes.
        with self._renaming:
            self.settle()
            if saved := TableDefinition.load(self.path):
                return saved
        if self.name and self.spark.catalog.tableExists(str(self.name)):
            return TableDefinition.of(
                self.spark.table(str(self.name)).schema, self.partition_by
            )
        return TableDefinition.of_files(self.spark, self.path)

    @property
    def schema(self) -> StructType:
        return self._existing_definition().schema

    def partitions(self) -> dict[Partition, str]:
        """Map each existing partition to its folder, relative to the table path."""
        definition = self.definition()
        return (
            list_partition_folders(self.path, len(definition.partition_by))
            if definition
            else {}
        )

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the partitions that ``rows`` belong to."""
        values_df = rows.select(
            row_partition_values(self._existing_definition().partition_by)
        ).distinct()
        return as_partitions(row[0] for row in values_df.collect())

    def read(self, partitions: Iterable[Sequence] | None = None) -> DataFrame:
        """Read the table directly by path. If ``partitions`` is given, files in other partitions are not listed."""
        definition = self._existing_definition()
        depth = len(definition.partition_by)
        if partitions is None:
            paths = [self.path] if self.path.exists() else []
            null_matches = (
                self.path.matching("*/" * level + f"*={NULL_PARTITION}")
                for level in range(depth)
            )
        else:
            requested = as_partitions(partitions)
            folders = list_partition_folders(self.path, depth) if requested else {}
            paths = [
                self.path / folders[values] for values in folders if values in requested
            ]
            null_matches = (None in values for values in requested)
        # Empty-string flags prevent partition pruning on the column, so use them only when reading a null partition.
        needs_flags = not self.name and definition.empty_flags and any(null_matches)
        reader = self.spark.read.schema(
            definition.flagged_schema if needs_flags else definition.schema
        )
        df = (reader.option("basePath", str(self.path)) if paths else reader).orc(
            list(map(str, paths))
        )
        return definition.with_empty_texts(df) if needs_flags else df

    def count(self) -> int:
        """Return the row count, or 0 if the table does not exist yet."""
        return self.read().count() if self.definition() else 0

    def update_catalog(self, redefined: bool = False) -> None:
        """Sync the external table, if one is configured, with the folder's current contents.

        :param redefined: drop and recreate the table, because its schema may have changed.
        """
        if self.name is None:
            return
        version = self.settle()
        definition = self._existing_definition()
        if redefined or not self.spark.catalog.tableExists(str(self.name)):
            metastore.register_table(
                self.spark,
                self.name,
                self.path,
                definition.shown_schema,
                definition.partition_by,
            )
        else:
            metastore.refresh_table(
                self.spark, self.name, partitioned=bool(definition.partition_by)
            )
        self._note_registered(version, definition)

    def follow_in_catalog(
        self,
        version: int,
        written: Mapping[Partition, str],
        dropped: Iterable[Partition],
    ) -> None:
        """Sync one commit's partitions to the catalog, or do a full sync if it missed the previous commit."""
        if self.name is None:
            return
        is_current = (self.history_entry(version - 1) / _REGISTERED_FLAG).exists()
        if not is_current or not self.spark.catalog.tableExists(str(self.name)):
            return self.update_catalog()
        definition = self._existing_definition()
        folders = {values: self.path / written[values] for values in written}
        metastore.update_partitions(
            self.spark, self.name, definition.partition_by, folders, dropped
        )
        self._note_registered(version, definition)

    def _note_registered(self, version: int, definition: TableDefinition) -> None:
        if version and definition.partition_by:
            (self.history_entry(version) / _REGISTERED_FLAG).make_folder()

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        base_version = self.settle()
        if self.definition() is None:
            empty = StagedRows(
                self, self.begin(), TableDefinition.of(schema, self.partition_by)
            )
            with suppress(ConcurrentChangeError):
                empty.replace_table(base_version)

    def stage(
        self,
        rows: DataFrame,
        *,
        redefine: bool = False,
        rebalance: bool = True,
        **metrics: Column,
    ) -> StagedRows:
        """Write ``rows`` to a staging folder, ready to be published, and collect ``metrics`` during the write.

        :param redefine: use the schema of ``rows`` instead of the existing table definition.
        :param rebalance: shuffle by the partition columns, so that small partitions get few files and large
            ones are split across tasks. Disable it if each task already holds rows for only a few partitions.
        """
        if redefine and self.name:
            metastore.check_replaceable(self.spark, self.name)
        existing = None if redefine else self.definition()
        definition = existing or TableDefinition.of(rows.schema, self.partition_by)
        rows = definition.conform(rows)
        if not self.name and definition.empty_flags:
            rows = definition.with_empty_flags(rows)
        if definition.partition_by and rebalance:
            rows = rows.hint("rebalance", *map(column, definition.partition_by))
        with self.begin() as txn:
            folder = str(txn.files)
            partition_by = list(definition.partition_by)
            observed = write_with_metrics(
                rows,
                lambda rows: rows.write.orc(folder, partitionBy=partition_by),
                **metrics,
            )
        return StagedRows(self, txn, definition, observed["rows"], redefine, observed)

    def rebuild(self, rows: DataFrame) -> int:
        """Overwrite the table's data and definition. Returns the number of rows written."""
        return self.stage(rows, redefine=True).replace_table()

    def replace(self, rows: DataFrame) -> int:
        """Overwrite all rows, keeping the definition. Returns the number of rows written."""
        return self.stage(rows).replace_table()

    def replace_slice(self, key: Mapping[str, object], rows: DataFrame) -> int:
        """Delete the rows matching every value in ``key`` and insert ``rows``, which must also match."""
        self.create(rows.schema)
        partition_filter, is_partition_aligned = self._locate_slice(key)
        if is_partition_aligned:
            return self.stage(rows, rebalance=False).replace_partitions(
                filter(partition_filter, self.partitions())
            )
        rows = self._existing_definition().conform(rows)
        self.rewrite(
            lambda existing_df: _exclude_slice(existing_df, key).unionByName(rows),
            partition_filter,
        )
        return rows.count()

    def delete_slice(self, key: Mapping[str, object]) -> None:
        """Delete the rows matching every value in ``key``. Whole partitions are dropped without being read."""
        partition_filter, is_partition_aligned = self._locate_slice(key)
        if not is_partition_aligned:
            self.rewrite(
                lambda existing_df: _exclude_slice(existing_df, key), partition_filter
            )
        elif to_drop := list(filter(partition_filter, self.partitions())):
            StagedRows(
                self, self.begin(), self._existing_definition()
            ).replace_partitions(to_drop)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        keep_only: DataFrame | None = None,
        within: set[Partition] | None = None,
    ) -> None:
        """Upsert ``rows`` by ``keys``. The input must have one row per key.

        :param keep_only: if given, the keys to retain in addition to those in ``rows``; all others are deleted.
        :param within: the partitions of ``rows``, if known, to avoid an extra scan.
        """
        self.create(rows.schema)
        rows = self._existing_definition().conform(rows)
        if keep_only is None:
            self.rewrite_keys(
                rows, keys, partial(_upsert_or_initialize, rows, keys), within=within
            )
        else:
            self.rewrite(
                lambda existing_df: upsert_rows(existing_df, rows, keys, keep_only)
            )

    def rewrite_keys(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        properties: Mapping[str, object] | None = None,
        within: set[Partition] | None = None,
    ) -> None:
        """Rewrite the partitions that may contain the keys of ``rows`` by applying ``transform`` to them.

        If all partition columns are part of the key, only the partitions present in ``rows`` are rewritten,
        so the cost scales with the size of the update rather than the length of the table's history.
        """
        partition_by = self._existing_definition().partition_by
        if partition_by and all(find_name(name, keys) for name in partition_by):
            affected = self.partitions_of(rows) if within is None else within
            self.rewrite(
                transform,
                lambda values: values in affected,
                properties,
                len(affected) > FEW_PARTITIONS_THRESHOLD,
            )
        else:
            self.rewrite(transform, properties=properties)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partition_filter: Callable[[Partition], bool] = lambda partition: True,
        properties: Mapping[str, object] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Rewrite the partitions matching ``partition_filter`` by applying ``transform`` to their rows.

        Uses optimistic concurrency: if another run commits first, the rewrite is retried on the new version.
        """
        for _ in range(MAX_REWRITE_ATTEMPTS):
            base_version = self.settle()
            affected = list(filter(partition_filter, self.partitions()))
            try:
                staged = self.stage(transform(self.read(affected)), rebalance=rebalance)
            except Exception:
                # A concurrent commit usually surfaces as files going missing during the read.
                if self.settle() == base_version:
                    raise
            else:
                with suppress(ConcurrentChangeError), staged.change:
                    if any(
                        not partition_filter(values)
                        for values in staged.partitions.keys()
                        & self.partitions().keys()
                    ):
                        raise SettingError(
                            f"some rows belong to partitions of {self} that were not to change"
                        )
                    staged.noting(properties or {}).replace_partitions(
                        affected, base_version
                    )
                    return
            log.info(
                "%s was changed by another run; starting again from its new rows", self
            )
        raise ConcurrentChangeError(
            f"other runs keep changing {self} faster than this one can"
        )

    def _existing_definition(self) -> TableDefinition:
        definition = self.definition()
        if definition is None:
            raise SettingError(f"there is no table in {self.path}")
        return definition

    def _locate_slice(
        self, key: Mapping[str, object]
    ) -> tuple[Callable[[Partition], bool], bool]:
        """Return a filter for the partitions that may contain a slice, and whether the slice covers them fully."""
        definition = self._existing_definition()
        slice_values = {
            require_name(name, definition.schema.names, "column"): key[name]
            for name in key
        }
        if any(partition_text(value) is None for value in slice_values.values()):
            raise SettingError(f"a slice needs a value for each of {', '.join(key)}")

        def matches_slice(partition: Partition) -> bool:
            pairs = zip(definition.partition_by, partition)
            return all(
                value == partition_text(slice_values[name])
                for name, value in pairs
                if name in slice_values
            )

        return matches_slice, set(slice_values) <= set(definition.partition_by)


def row_partition_values(partition_by: Sequence[str]) -> Column:
    """Return each row's partition values as a string array column, for :func:`as_partitions`."""
    return array(*(column(name).cast("string") for name in partition_by))


def as_partitions(values: Iterable[Sequence]) -> set[Partition]:
    return {tuple(map(partition_text, partition)) for partition in values}


def _upsert_or_initialize(
    incoming: DataFrame, keys: Sequence[str], stored: DataFrame
) -> DataFrame:
    return upsert_rows(stored, incoming, keys) if stored.inputFiles() else incoming


def _exclude_slice(rows: DataFrame, key: Mapping[str, object]) -> DataFrame:
    return rows.where(
        ~reduce(
            and_, (column(name).eqNullSafe(lit(value)) for name, value in key.items())
        )
    )


@dataclass(frozen=True)
class StagedRows:
    """Rows staged for a table but not yet committed. Every publishing method returns the row count."""

    table: StoredTable
    change: FolderTransaction
    definition: TableDefinition
    count: int = 0
    redefines: bool = False
    measures: Mapping[str, object] = field(default_factory=dict)

    @cached_property
    def partitions(self) -> dict[Partition, str]:
        return list_partition_folders(
            self.change.files, len(self.definition.partition_by)
        )

    def noting(self, properties: Mapping[str, object]) -> StagedRows:
        """Return a copy that commits the given table properties together with the rows."""
        new_definition = replace(
            self.definition, properties={**self.definition.properties, **properties}
        )
        return replace(self, definition=new_definition)

    def replace_table(self, base_version: int | None = None) -> int:
        """Overwrite the whole table with the staged rows."""
        return self._publish(None, base_version)

    def replace_partitions(
        self, clear: Iterable[Sequence] = (), base_version: int | None = None
    ) -> int:
        """Overwrite the partitions that have staged rows, and drop those in ``clear`` that have none."""
        affected = as_partitions(clear) | set(self.partitions)
        current = list_partition_folders(
            self.table.path, len(self.definition.partition_by)
        )
        old_folders = [
            folder for values, folder in current.items() if values in affected
        ]
        return self._publish(
            {*old_folders, *self.partitions.values()},
            base_version,
            affected - set(self.partitions),
        )

    def append(self) -> int:
        """Append the staged rows to the table."""
        files = self.change.files.matching(
            "*/" * len(self.definition.partition_by) + "part-*"
        )
        return self._publish(
            {str(file).removeprefix(f"{self.change.files}/") for file in files}, None
        )

    def _publish(
        self,
        paths: set[str] | None,
        base_version: int | None,
        dropped: Iterable[Partition] = (),
    ) -> int:
        overwrite_all = paths is None or "" in paths
        written = None if overwrite_all or self.redefines else self.partitions
        with self.change:
            self.definition.save(self.change.files)
            version = self.change.publish(
                None if overwrite_all else [*sorted(paths), DEFINITION_FILE],
                base_version,
            )
        if written is None or not self.definition.partition_by:
            self.table.update_catalog(self.redefines)
        else:
            self.table.follow_in_catalog(version, written, dropped)
        return self.count
