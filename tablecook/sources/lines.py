"""Read landed text files as DataFrames of lines.

Lines are read whole and split later. Unlike a CSV scan, this preserves blank lines, distinguishes missing fields
from trailing empty fields, and allows a line to be quarantined verbatim.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from tablecook.errors import NoDataError
from tablecook.functions.names import (
    NULL_PARTITION,
    column,
    parse_partition_folder,
    percent_decode,
    quote_name,
)
from tablecook.sources.paths import SharedPath

# Present only in feeds restored from an archive. It contains a random token: in such a feed, a file named
# ESCAPED-NAME.TOKEN-N holds the original file NAME starting at line N. Other file names have no special meaning.
RESTORE_MARKER_FILE = "_restore_mark"


def _get_restored_file_pattern(feed: SharedPath) -> str | None:
    marker_file = feed / RESTORE_MARKER_FILE
    return (
        rf"\A(.*)\.{marker_file.read_text()}-([0-9]+)\z"
        if marker_file.exists()
        else None
    )


def _is_first_in_split() -> Column:
    """Return a column that is true for the first row of each input split in a text scan.

    A task reads each split in order, so comparing adjacent rows is enough. This avoids shuffling every line
    and sends only one integer per line to Python.
    """

    @arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = np.zeros(1, dtype=np.int64)
        for batch in batches:
            split_ids = np.concatenate([previous_id, batch.to_numpy()])
            previous_id = split_ids[-1:]
            yield pa.array(split_ids[1:] != split_ids[:-1])

    split_id = xxhash64("_metadata.file_path", "_metadata.file_block_start")
    return differs_from_previous.asNondeterministic()(split_id)


def flag_first_lines(
    text_df: DataFrame, has_header: bool, partition_column: str | None = None
) -> DataFrame:
    """Select ``line_text``, ``file_path`` and ``folder_value`` from a batch or streaming text scan.

    Also adds ``opens_file``, which is true for the first line of each file when ``has_header`` is set.
    """
    partition_value = (
        column(partition_column) if partition_column else lit(None).cast("string")
    )
    is_first_line = (
        _is_first_in_split() & (col("_metadata.file_block_start") == 0)
        if has_header
        else lit(False)
    )
    return text_df.select(
        "line_text",
        "_metadata.file_path",
        partition_value.alias("folder_value"),
        is_first_line.alias("opens_file"),
    )


def _is_header(feed: SharedPath) -> Column:
    if not (pattern := _get_restored_file_pattern(feed)):
        return col("opens_file")
    return col("opens_file") & regexp_extract("file_path", pattern, 2).isin("", "1")


def drop_headers(flagged_df: DataFrame, feed: SharedPath) -> DataFrame:
    """Drop header lines from the :func:`flag_first_lines` output for ``feed``."""
    return flagged_df.where(~_is_header(feed)).drop("opens_file")


def line_schema(partition_column: str | None = None) -> str:
    """Return the DDL schema of a text scan. Declaring the partition column keeps values such as 007 as strings."""
    return "line_text STRING" + (
        f", {quote_name(partition_column)} STRING" if partition_column else ""
    )


def _scan_all_files(spark: SparkSession, feed: SharedPath) -> DataFrame:
    paths = [str(feed)] if feed.exists() else []
    return spark.read.schema(line_schema()).text(paths, recursiveFileLookup=True)


def read_lines(
    spark: SparkSession, feed: str | SharedPath, has_header: bool = False
) -> DataFrame:
    """Recursively read the data lines of every file under ``feed``. A missing feed gives an empty DataFrame."""
    feed = SharedPath.of(spark, feed)
    return drop_headers(
        flag_first_lines(_scan_all_files(spark, feed), has_header), feed
    )


def list_partition_folder_names(feed: SharedPath) -> list[str]:
    """List a feed's ``column=value`` folder names, one per snapshot or delivery."""
    return [name for name in feed.data_folders() if "=" in name[1:]]


def read_folder_lines(
    spark: SparkSession,
    feed: SharedPath,
    folders: Sequence[str],
    has_header: bool = False,
) -> DataFrame:
    """Read data lines from the given ``column=value`` folders of a feed. No other files are listed or read."""

    def read_partitions(
        partition_column: str | None, names: Sequence[str]
    ) -> DataFrame:
        reader = spark.read.schema(line_schema(partition_column))
        reader = reader.option("basePath", str(feed)) if names else reader
        return flag_first_lines(
            reader.text([str(feed / name) for name in names]),
            has_header,
            partition_column,
        )

    folders_by_column = groupby(
        sorted(folders), key=lambda name: parse_partition_folder(name)[0]
    )
    dfs = [
        read_partitions(partition_column, list(names))
        for partition_column, names in folders_by_column
    ]
    return drop_headers(
        reduce(DataFrame.unionByName, dfs or [read_partitions(None, [])]), feed
    )


def read_headers(spark: SparkSession, feed: str | SharedPath) -> DataFrame:
    """Read the header line of every file under ``feed`` as ``file_path`` and ``line_text``."""
    feed = SharedPath.of(spark, feed)
    first_splits_df = _scan_all_files(spark, feed).where(
        "_metadata.file_block_start = 0"
    )
    return (
        flag_first_lines(first_splits_df, has_header=True)
        .where(_is_header(feed))
        .select("file_path", "line_text")
    )


def parse_file_location(file_path: Column, feed: SharedPath) -> list[Column]:
    """Return the decoded ``folder`` (empty for top-level files) and ``file_name`` columns, relative to ``feed``."""
    depth = len([segment for segment in str(feed).split("/") if segment])
    pattern = _get_restored_file_pattern(feed)

    def get_original_name(name: Column) -> Column:
        if not pattern:
            return name
        return when(
            name.rlike(pattern), percent_decode(regexp_extract(name, pattern, 1))
        ).otherwise(name)

    relative_path = percent_decode(split(file_path, "/+", depth + 1)[depth])
    parent_path = regexp_extract(relative_path, "(?s)(.*)/", 1)
    partition_folder = percent_decode(
        regexp_replace(parent_path, rf"={NULL_PARTITION}\z", "=")
    )
    folder = when(parent_path.contains("="), partition_folder).otherwise(
        get_original_name(parent_path)
    )
    return [
        folder.alias("folder"),
        get_original_name(substring_index(relative_path, "/", -1)).alias("file_name"),
    ]


def _find_last_modified(
    spark: SparkSession, parent: SharedPath, names: Sequence[str], tiebreak: Column
) -> str | None:
    """Return the entry of ``names`` with the latest file. ``content`` is not selected, so no files are opened."""
    files_df = spark.read.format("binaryFile").load(
        [str(parent / name) for name in names]
    )
    latest_path = files_df.agg(
        F.max(struct("modificationTime", tiebreak, "path"))["path"]
    ).first()[0]
    return latest_path and latest_path.removeprefix(f"{parent}/").partition("/")[0]


def find_latest_file(spark: SparkSession, folder: SharedPath) -> SharedPath:
    """Return the last modified file in ``folder``, breaking ties by greatest name. A file path is returned as is."""
    if folder.is_file():
        return folder
    _, file_name = parse_file_location(col("_metadata.file_path"), folder)
    latest_name = _find_last_modified(spark, folder, folder.data_files(), file_name)
    if latest_name is None:
        raise NoDataError(f"there is no file in {folder}")
    return folder / latest_name


def find_latest_delivery(spark: SparkSession, feed: SharedPath) -> str | None:
    """Return the partition folder containing the last modified file, if any, breaking ties by greatest name."""
    folder, _ = parse_file_location(col("_metadata.file_path"), feed)
    return _find_last_modified(spark, feed, list_partition_folder_names(feed), folder)
