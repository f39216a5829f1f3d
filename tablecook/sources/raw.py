"""Raw folders: text files landed by extracts, together with the watermarks that track their progress.

A full load writes top-level files, a snapshot load one ``column=value`` folder per snapshot, and a change log
one ``run_no=N`` folder per run. Each folder records its column layout, so that its files remain readable
after source columns are added, dropped or reordered.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    get,
    lit,
    split_part,
    transform,
    when,
)
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tablecook.errors import SettingError
from tablecook.frames import write_with_metrics
from tablecook.functions.names import column, percent_decode
from tablecook.functions.text import (
    RAW_SEPARATOR,
    map_text_columns,
    split_fields,
    strip_row_delimiters,
)
from tablecook.sources.delimited import delimited_reader, delimited_writer
from tablecook.sources.lines import read_lines
from tablecook.sources.paths import SharedPath
from tablecook.sources.publishing import TransactionalFolder

RUN_COLUMN = "run_no"
WATERMARKS_FILE = "_marks.json"
# Other tools land raw text without quoting. This empty marker file indicates that a folder's fields may be quoted.
QUOTED_FLAG = "_quoted"
# Lists the columns of the latest load. In a subfolder, the name is suffixed with a hash of that subfolder's columns.
COLUMNS_FILE = "_columns"
# Metadata files that every load publishes alongside its own subfolder.
FORMAT_FILES = (QUOTED_FLAG, COLUMNS_FILE)

# Lowercase column names, in field order.
Columns = tuple[str, ...]


@dataclass(frozen=True)
class WatermarkState:
    """The state of a change log: its last run number, total row count, and each source's high watermark."""

    run_no: int = 0
    rows: int = 0
    by_source: Mapping[str, str | None] = field(default_factory=dict)

    @property
    def run_folder(self) -> str:
        return f"{RUN_COLUMN}={self.run_no}"

    @property
    def next_run_folder(self) -> str:
        return f"{RUN_COLUMN}={self.run_no + 1}"

    def after_run(
        self, source: str, watermark: str | None, rows_added: int
    ) -> WatermarkState:
        return WatermarkState(
            self.run_no + 1,
            self.rows + rows_added,
            {**self.by_source, source: watermark},
        )

    def save(self, folder: SharedPath) -> None:
        (folder / WATERMARKS_FILE).write_text(json.dumps(asdict(self)))


class RawFolder(TransactionalFolder):
    """The raw files of one table. Watermarks are stored with the data, so that both are committed together."""

    def __init__(self, spark: SparkSession, path: str | SharedPath) -> None:
        super().__init__(SharedPath.of(spark, path))
        self.spark = spark

    def marks(self) -> WatermarkState:
        self.settle()
        state_file = self.path / WATERMARKS_FILE
        return (
            WatermarkState(**json.loads(state_file.read_text()))
            if state_file.exists()
            else WatermarkState()
        )

    def marks_to_continue_from(self) -> WatermarkState:
        """Return the watermarks for an append. Raises if existing data has none, since it would be loaded twice."""
        state = self.marks()
        if state.run_no == 0 and (self.path.data_files() or self.path.data_folders()):
            raise SettingError(
                f"{self.path} holds files but no marks; repair it with a full load first"
            )
        return state

    def is_quoted(self) -> bool:
        self.settle()
        return (self.path / QUOTED_FLAG).exists()

    def latest_columns(self) -> Columns | None:
        """Return the columns of the latest load, or None if another tool landed the files."""
        columns_file = self.path / COLUMNS_FILE
        return (
            tuple(json.loads(columns_file.read_text()))
            if columns_file.exists()
            else None
        )

    def _folders_by_columns(self) -> dict[Columns, list[str]]:
        paths_by_name = defaultdict(list)
        for path in self.path.matching(f"*/{COLUMNS_FILE}-*"):
            paths_by_name[path.name].append(path)
        return {
            tuple(json.loads(paths[0].read_text())): [
                str(path).split("/")[-2] for path in paths
            ]
            for paths in paths_by_name.values()
        }

    def aligned_columns(self, positions: Mapping[str, int]) -> Columns | None:
        """Return the recorded column layout that the catalog's ``positions`` refer to, or None if unknown.

        Fields are matched by position, so the latest layout is used unless the names match an earlier one.
        """
        latest = self.latest_columns()
        names = tuple(name.lower() for name in sorted(positions, key=positions.get))
        return (
            names
            if latest and names != latest and names in self._folders_by_columns()
            else latest
        )

    def aligned(self, lines_df: DataFrame, positions: Mapping[str, int]) -> DataFrame:
        """Rewrite this folder's lines to match :meth:`aligned_columns` wherever their column layout differs.

        Fields are reordered by column name, and columns missing from a load are left empty.
        """
        if not (target_cols := self.aligned_columns(positions)):
            return lines_df
        line = col("line_text")
        fields = split_fields(line, RAW_SEPARATOR, quoted=True)
        folder = percent_decode(split_part("file_path", lit("/"), lit(-2)))
        for source_cols, folders in self._folders_by_columns().items():
            if source_cols != target_cols:
                line = when(
                    folder.isin(folders),
                    _reorder_fields(fields, source_cols, target_cols),
                ).otherwise(line)
        return lines_df.withColumn("line_text", line)

    def read(self, schema: StructType, partition_ddl: str | None = None) -> DataFrame:
        """Read all files into one DataFrame with the source schema. Columns missing from a load are null.

        :param partition_ddl: the partition column to include in the result, as ``"name type"``.
        """
        self.settle()
        partition_fields = (
            list(StructType.fromDDL(partition_ddl)) if partition_ddl else []
        )
        fields_by_name = {f.name.lower(): f for f in schema}
        folders_by_columns = self._folders_by_columns()

        def read_folders(
            fields: Sequence[StructField], folders: Sequence[str]
        ) -> DataFrame:
            reader = delimited_reader(
                self.spark, StructType([*fields, *partition_fields]), RAW_SEPARATOR
            )
            reader = reader.option("basePath", str(self.path)) if folders else reader
            return reader.csv(
                [str(self.path / name) for name in folders],
                recursiveFileLookup=not partition_fields,
            )

        if folders_by_columns.keys() <= {tuple(fields_by_name)}:
            return read_folders(schema, [""] if self.path.exists() else [])
        dfs = (
            read_folders(
                [
                    fields_by_name.get(name, StructField(name, StringType()))
                    for name in source_cols
                ],
                folders,
            )
            for source_cols, folders in folders_by_columns.items()
        )
        return reduce(
            DataFrame.union,
            (
                df.to(StructType([*schema, *partition_fields]).toNullable())
                for df in dfs
            ),
        )

    def count(self) -> int:
        """Count the lines in all files without parsing them."""
        self.settle()
        return read_lines(self.spark, self.path).count()


def _reorder_fields(
    fields: Column, source_cols: Columns, target_cols: Columns
) -> Column:
    def build_line(values: Column) -> Column:
        ordered = (
            get(values, source_cols.index(name)) if name in source_cols else lit("")
            for name in target_cols
        )
        # Missing fields are null and concat_ws skips them, so a line with too few fields is not padded.
        return concat_ws(RAW_SEPARATOR, *ordered)

    return transform(array(fields), build_line)[0]


def write_column_names(names: Sequence[str], root: SharedPath, subfolder: str) -> None:
    """Record the column layout of the files written to ``subfolder`` of a raw folder's ``root``."""
    payload = json.dumps([name.lower() for name in names])
    (root / COLUMNS_FILE).write_text(payload)
    if subfolder:
        (
            root
            / subfolder
            / f"{COLUMNS_FILE}-{hashlib.sha256(payload.encode()).hexdigest()[:16]}"
        ).write_text(payload)


def write_raw_files(
    df: DataFrame, root: SharedPath, subfolder: str = "", **metrics: Column
) -> dict:
    """Write one line per row under a raw folder's ``root``, and return the row count (``rows``) and ``metrics``."""
    binary_columns = [
        field.name for field in df.schema if isinstance(field.dataType, BinaryType)
    ]

    def write(typed_df: DataFrame) -> None:
        output_df = map_text_columns(typed_df, strip_row_delimiters)
        output_df = output_df.withColumns(
            {name: F.hex(column(name)) for name in binary_columns}
        )
        delimited_writer(output_df, RAW_SEPARATOR).csv(str(root / subfolder))

    metric_values = write_with_metrics(df, write, **metrics)
    (root / QUOTED_FLAG).write_text("")
    write_column_names(df.columns, root, subfolder)
    return metric_values
