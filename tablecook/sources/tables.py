"""Source and target types for load jobs, and helpers for reading tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablecook.functions.names import column, require_name
from tablecook.sources.database import DatabaseTable
from tablecook.sources.stored import StoredTable

# A source is a database table, or any stored table or view as a DataFrame.
Source = DatabaseTable | DataFrame
# Both target types implement schema, read, count, replace, replace_slice, delete_slice and upsert.
Target = DatabaseTable | StoredTable
# Streams process a backlog in batches of about this size, so only one batch is reprocessed after a failure.
BATCH_BYTES = 64 << 30


def read_source(
    source: Source,
    columns: Sequence[str] | None = None,
    condition: str | None = None,
    split_column: str | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read a source, pushing down the column selection and the filter.

    ``split_column`` and ``num_partitions`` parallelize database reads; stored tables are split by file.
    """
    if isinstance(source, DatabaseTable):
        return source.read(columns, condition, split_column, num_partitions)
    df = source.where(condition) if condition else source
    if not columns:
        return df
    return df.select(
        *(column(require_name(name, df.columns, "column")) for name in columns)
    ).toDF(*columns)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``data_dir``. It may be a single file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a Parquet table as a file stream, in batches of about ``max_bytes``."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema).option(
        "maxBytesPerTrigger", max_bytes
    )
    # The file source accepts a single file only through a glob pattern.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
