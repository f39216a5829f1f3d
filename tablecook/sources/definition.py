"""Schema and partition metadata for stored tables."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tablecook.errors import SchemaMismatchError
from tablecook.functions.names import (
    column,
    find_name,
    parse_partition_folder,
    require_name,
)
from tablecook.sources.paths import SharedPath

DEFINITION_FILE = "_table.json"
# Columns with this prefix are internal to the job that maintains a table and are not registered in the catalog.
HIDDEN_PREFIX = "_hidden_"

# Partition values parsed from folder names, one per partition column.
Partition = tuple[str | None, ...]


@dataclass(frozen=True)
class TableDefinition:
    """Table metadata, stored with the data files so that it survives truncation and preserves partition types.

    ``properties`` holds state, such as streaming progress, that must be committed atomically with the data.
    """

    schema: StructType
    partition_by: tuple[str, ...] = ()
    properties: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def of(cls, schema: StructType, partition_by: Sequence[str]) -> TableDefinition:
        """Build a definition from ``schema``, with all columns nullable and the partition columns last."""
        partition_columns = [
            require_name(name, schema.names, "partition column")
            for name in partition_by
        ]
        names = [
            name for name in schema.names if name not in partition_columns
        ] + partition_columns
        fields = [StructField(name, schema[name].dataType) for name in names]
        return cls(StructType(fields).toNullable(), tuple(partition_columns))

    @classmethod
    def of_files(cls, spark: SparkSession, root: SharedPath) -> TableDefinition | None:
        """Infer a definition from externally written ORC files, if any. Partition values are read as strings."""
        folder, partition_by = root, []
        while subfolders := folder.data_folders():
            partition_by.append(parse_partition_folder(subfolders[0])[0])
            folder = folder / subfolders[0]
        if not partition_by and not folder.data_files():
            return None
        file_schema = spark.read.orc(str(root), recursiveFileLookup=True).schema
        partition_fields = [
            StructField(name, StringType())
            for name in partition_by
            if name not in file_schema.names
        ]
        return cls.of(StructType([*file_schema, *partition_fields]), partition_by)

    @classmethod
    def load(cls, root: SharedPath) -> TableDefinition | None:
        """Load the definition saved in a table's folder, if any."""
        if not (root / DEFINITION_FILE).exists():
            return None
        metadata = json.loads((root / DEFINITION_FILE).read_text())
        return cls(
            StructType.fromJson(metadata["schema"]),
            tuple(metadata["partition_by"]),
            metadata["properties"],
        )

    def save(self, root: SharedPath) -> None:
        (root / DEFINITION_FILE).write_text(
            json.dumps({**vars(self), "schema": self.schema.jsonValue()})
        )

    @property
    def shown_schema(self) -> StructType:
        return StructType(
            [f for f in self.schema if not f.name.startswith(HIDDEN_PREFIX)]
        )

    @property
    def empty_flags(self) -> dict[str, str]:
        """Map string partition columns to hidden empty-string flags, since folder names conflate empty and null."""
        string_columns = (
            name
            for name in self.partition_by
            if isinstance(self.schema[name].dataType, StringType)
        )
        return {
            name: f"{HIDDEN_PREFIX}empty_{self.partition_by.index(name)}"
            for name in string_columns
        }

    @property
    def flagged_schema(self) -> StructType:
        return StructType(
            [
                *self.schema,
                *(
                    StructField(flag, BooleanType())
                    for flag in self.empty_flags.values()
                ),
            ]
        )

    def with_empty_flags(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {flag: column(name) == "" for name, flag in self.empty_flags.items()}
        )

    def with_empty_texts(self, flagged_df: DataFrame) -> DataFrame:
        exprs = {
            name: when(col(flag), "").otherwise(column(name))
            for name, flag in self.empty_flags.items()
        }
        return flagged_df.withColumns(exprs).drop(*self.empty_flags.values())

    def conform(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema by column name, filling missing columns with null."""
        unknown_columns = [
            name for name in df.columns if find_name(name, self.schema.names) is None
        ]
        if unknown_columns:
            raise SchemaMismatchError(
                f"the table has no column {', '.join(unknown_columns)}"
            )
        return df.to(self.schema)


def list_partition_folders(root: SharedPath, depth: int) -> dict[Partition, str]:
    """Map each partition under ``root`` to its relative path. An unpartitioned table counts as one partition."""
    partition_paths: dict[Partition, str] = {(): ""}
    for _ in range(depth):
        partition_paths = {
            (
                *values,
                parse_partition_folder(name)[1],
            ): f"{relative_path}/{name}".lstrip("/")
            for values, relative_path in partition_paths.items()
            for name in (root / relative_path).names()
            if "=" in name and not name.startswith(".")
        }
    return partition_paths
