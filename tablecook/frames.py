"""Helpers for small job control data, metrics and reports. Nothing larger is collected to the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablecook.errors import SettingError
from tablecook.session import WRITE_SETTINGS, defaults

MAX_CONTROL_ROWS = 100_000


def collect_control_rows(rows: DataFrame, description: str) -> list[Row]:
    """Collect hand-written configuration rows, such as manifest entries. Raise if they exceed ``MAX_CONTROL_ROWS``."""
    collected_rows = rows.take(MAX_CONTROL_ROWS + 1)
    if len(collected_rows) > MAX_CONTROL_ROWS:
        raise SettingError(
            f"there are more than {MAX_CONTROL_ROWS} {description}; is this the right table?"
        )
    return collected_rows


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Return the sorted distinct non-null values of a low-cardinality column, such as a date, snapshot or period."""
    return sorted(row[0] for row in rows.select(column).dropna().distinct().collect())


def create_report_df(
    spark: SparkSession, records: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Build a local DataFrame of job outcomes that can be read without launching Spark tasks."""
    schema = StructType.fromDDL(schema_ddl)
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_with_metrics(
    rows: DataFrame, write_fn: Callable[[DataFrame], None], **metrics: Column
) -> dict:
    """Run ``write_fn`` on ``rows`` and return the row count (key ``rows``) and ``metrics`` without an extra scan."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    with defaults(rows.sparkSession, WRITE_SETTINGS):
        write_fn(rows.observe(observation, count("*").alias("rows"), *metric_columns))
    return observation.get
