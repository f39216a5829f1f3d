"""CSV reader and writer configured to round-trip typed values exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Nulls and empty strings are both written as empty fields. A field is quoted only if it contains the separator,
# a quote or a line break. Quotes are escaped by doubling, so backslashes are literal. Whitespace is not trimmed.
_FORMAT = {
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def delimited_writer(
    df: DataFrame, separator: str, *partition_by: str
) -> DataFrameWriter:
    """Return a writer for headerless CSV."""
    return df.write.partitionBy(*partition_by).options(
        **_FORMAT,
        sep=separator,
        emptyValue="",
        timestampFormat=_TIME_FORMAT,
        timestampNTZFormat=_TIME_FORMAT,
        # With a single data column, an unquoted empty field would produce a blank line, which readers skip.
        quoteAll=len(df.columns) - len(partition_by) == 1,
    )


def delimited_reader(
    spark: SparkSession,
    schema: StructType | str,
    separator: str,
    line_breaks: bool = False,
) -> DataFrameReader:
    """Return a CSV reader for :func:`delimited_writer` output. It fails on records that do not match ``schema``.

    :param line_breaks: whether to allow multiline fields, in which case each file is read by a single task.
    """
    return spark.read.schema(schema).options(
        **_FORMAT,
        sep=separator,
        multiLine=line_breaks,
        mode="FAILFAST",
        # This defaults to U+0000, which the parser would then strip from values that contain quotes.
        charToEscapeQuoteEscaping='"',
    )
