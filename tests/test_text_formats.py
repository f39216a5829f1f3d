"""Delimited text tests that exhaustively cover short strings of special characters. All test data is synthetic."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from math import inf, nan

import pytest
from pyspark.sql.functions import array, col, expr

from tablecook.functions.names import parse_partition_folder, partition_folder
from tablecook.functions.text import field_text, has_fields, split_fields
from tablecook.sources.catalog import (
    CatalogColumn,
    get_catalog_columns,
    describe_schema,
    read_catalog,
    write_table_catalog,
)
from tablecook.sources.raw import RawFolder, write_raw_files
from tests.support import assert_rows_equal, write_lines


def generate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


EDGE_CASE_STRINGS = [
    *generate_strings('a ☺|"\\\n\r\x01\x00#', 3),
    *generate_strings('"☺|a', 5),
    "null",
    "NULL",
    "007",
    "é😀 ",
    "x" * 70_000,
]


@pytest.mark.parametrize("separator", ["☺", "|", ".", "\t", "::"])
def test_unquoted_lines_split_at_every_separator(frame, separator):
    lines = generate_strings(["a", '"', separator, separator[0]], 4)
    line_col = col("line")
    field_count_checks = array(
        *(has_fields(line_col, count, separator) for count in range(1, 7))
    )
    result_df = frame("line STRING", [(text,) for text in lines]).select(
        line_col, split_fields(line_col, separator), field_count_checks
    )
    for text, fields, check_results in result_df.collect():
        assert fields == text.split(separator)
        assert check_results == [len(fields) >= count for count in range(1, 7)]


def parse_quoted_fields(lines_df):
    split_df = lines_df.withColumn(
        "fields", split_fields(col("line"), ",", quoted=True)
    )
    return split_df.withColumn(
        "texts", expr(f"transform(fields, field -> {field_text('field', quoted=True)})")
    )


def test_quoted_fields_round_trip_through_csv_writer(frame):
    records = [
        list(fields) for fields in product(generate_strings('a,"', 2), repeat=3)
    ] + [['",' * 20_000, "z"]]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    line_col = col("line")
    lines_df = frame(
        "line STRING", [(line,) for line in buffer.getvalue().splitlines()]
    )
    result_df = parse_quoted_fields(lines_df).select(
        "texts", has_fields(line_col, 3, ",", True)
    )
    expected = [
        ([field or None for field in fields], len(fields) >= 3) for fields in records
    ]
    assert [tuple(row) for row in result_df.collect()] == expected


def test_malformed_quotes_are_parsed_as_literal_text(frame):
    lines_df = frame("line STRING", [('5" disk,"open,end',), ('"a"b,c',)])
    fields_df = parse_quoted_fields(lines_df).select("texts")
    assert [row[0] for row in fields_df.collect()] == [
        ['5" disk', '"open', "end"],
        ['"a"b', "c"],
    ]


def expected_landed_text(text):
    return text.translate(dict.fromkeys(map(ord, "\n\r\x01"))) or None


def test_raw_round_trip_strips_only_row_delimiters(spark, frame, tmp_path):
    df = frame(
        "a STRING, b STRING, c STRING",
        [(text, text, text) for text in EDGE_CASE_STRINGS],
    )
    raw_folder = RawFolder(spark, str(tmp_path / "raw"))
    write_raw_files(df, raw_folder.path)
    assert_rows_equal(
        raw_folder.read(df.schema),
        [(expected_landed_text(text),) * 3 for text in EDGE_CASE_STRINGS],
    )
    assert raw_folder.count() == len(EDGE_CASE_STRINGS)


def test_single_column_table_preserves_empty_rows(spark, frame, tmp_path):
    df = frame("a STRING", [(None,), ("",), ("  ",), ("x",)])
    raw_folder = RawFolder(spark, str(tmp_path / "raw"))
    write_raw_files(df, raw_folder.path)
    assert_rows_equal(raw_folder.read(df.schema), [(None,), (None,), ("  ",), ("x",)])


def test_raw_values_keep_full_precision(spark, frame, tmp_path):
    values = [
        (
            -(2**63),
            Decimal("-0.0000000001"),
            0.1 + 0.2,
            True,
            date(1, 1, 1),
            datetime(2024, 3, 10, 2, 30, 0, 1),
        ),
        (
            2**63 - 1,
            Decimal(10**27),
            5e-324,
            False,
            date(9999, 12, 31),
            datetime(1900, 1, 1),
        ),
        *((None, None, number, None, None, None) for number in (nan, inf, -inf, None)),
    ]
    df = frame(
        "a BIGINT, b DECIMAL(38, 10), c DOUBLE, d BOOLEAN, e DATE, f TIMESTAMP_NTZ",
        values,
    )
    raw_folder = RawFolder(spark, str(tmp_path / "raw"))
    write_raw_files(df, raw_folder.path)
    assert_rows_equal(raw_folder.read(df.schema), values)


def test_partition_folder_names_match_spark(frame, tmp_path):
    values = [f"a{chr(code)}b" for code in range(1, 128) if not chr(code).isalnum()] + [
        "Ü ",
        "007",
        None,
    ]
    frame("n INT, part STRING", [(1, value) for value in values]).write.partitionBy(
        "part"
    ).csv(str(tmp_path / "t"))
    folder_names = {path.name for path in (tmp_path / "t").glob("part=*")}
    assert folder_names == {partition_folder("part", value) for value in values}
    assert {parse_partition_folder(name) for name in folder_names} == {
        ("part", value) for value in values
    }


def test_read_catalog_preserves_row_order_and_accepts_empty_or_literal_null(
    spark, tmp_path
):
    write_lines(
        tmp_path / "a.txt",
        ["Books_Lots|second|4|YES|int|10|0", "lots_old|x|1|YES|int|10|0"],
    )
    write_lines(
        tmp_path / "b.txt",
        ["LOTS|first|1|NO|varchar|-1|null", "lots|third|2|YES|float||"],
    )
    assert get_catalog_columns(
        read_catalog(spark, str(tmp_path)), "lots", "books_lots"
    ) == (
        CatalogColumn("second", 4, "int", 10, 0),
        CatalogColumn("first", 1, "varchar", -1, None, "NO"),
        CatalogColumn("third", 2, "float"),
    )


def test_catalog_from_spark_schema_round_trips_through_file(spark, frame, tmp_path):
    columns = describe_schema(
        frame('`a ☺ "b"` DECIMAL(9, 2), `order` BIGINT, at TIMESTAMP_NTZ').schema
    )
    write_table_catalog(spark, "t", columns, str(tmp_path / "schema"))
    assert [column.data_type for column in columns] == [
        "decimal",
        "bigint",
        "datetime2",
    ]
    assert (
        get_catalog_columns(read_catalog(spark, str(tmp_path / "schema")), "T")
        == columns
    )
