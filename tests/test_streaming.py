"""Streaming tests that restart queries between batches and fail them after a batch is written to force a replay.

The raw lines are synthetic; ``|`` is a placeholder for the raw field separator.
"""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tablecook.jobs.cook import cook_table
from tablecook.plans.cooking import CookSpec, CookRules
from tablecook.sources.metastore import TableName
from tablecook.sources.raw import RawFolder
from tablecook.sources.rejects import RejectsTable
from tablecook.sources.stored import StoredTable
from tablecook.streaming.batches import SLICE_MONTH, StreamRunConfig
from tablecook.streaming.cooking import cook_stream
from tablecook.streaming.landing import land_changes
from tablecook.streaming.merging import merge_snapshot_stream
from tablecook.streaming.totals import maintain_slice_totals
from tests.support import (
    Stopped,
    assert_rows_equal,
    data_files,
    parse_layout,
    write_lines,
)


class StopsAfterFirstBatch(StreamRunConfig):
    def for_each_batch(self, stream_df, process_batch, *settings):
        def process_and_stop(batch):
            process_batch(batch)
            raise Stopped

        return super().for_each_batch(stream_df, process_and_stop, *settings)


@pytest.fixture
def run(tmp_path):
    return StreamRunConfig(str(tmp_path / "checkpoint"))


@pytest.fixture
def catch_up(run):
    """Return a helper that fails a query after its next batch is written, then restarts it to replay that batch."""

    def run_with_replay(start_query):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_query(StopsAfterFirstBatch(run.checkpoint)).awaitTermination()
        start_query(run).awaitTermination()

    return run_with_replay


@pytest.fixture
def deliver(spark, tmp_path, catch_up):
    """Return a helper that appends DataFrames to the source folder, running the query with a replay after each."""

    def append_and_process(start_query, *batch_dfs):
        for batch_df in batch_dfs:
            batch_df.write.mode("append").parquet(str(tmp_path / "source"))
            catch_up(
                lambda run: start_query(
                    spark.readStream.schema(batch_df.schema).parquet(
                        str(tmp_path / "source")
                    ),
                    run,
                )
            )

    return append_and_process


@pytest.fixture
def spec_of(tmp_path, database_name):
    def make_spec(layout, **settings):
        folders = str(tmp_path / "raw"), str(tmp_path / "cooked")
        return CookSpec(
            TableName(database_name, "streamed"), layout, *folders, **settings
        )

    return make_spec


def assert_matches_batch_output(spark, spec):
    batch_spec = replace(
        spec,
        table=replace(spec.table, table="batch"),
        cooked_folder=f"{spec.cooked_folder}-batch",
    )
    rejected_count = cook_table(spark, batch_spec).rows_rejected
    assert (
        spark.table(str(spec.table)).dtypes == spark.table(str(batch_spec.table)).dtypes
    )
    assert_rows_equal(spark.table(str(spec.table)), spark.table(str(batch_spec.table)))
    assert (
        RejectsTable.beside(spark, spec.cooked_folder).read().count() == rejected_count
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"partition_column": "day"},
        {"partition_column": "state", "output_columns": ("state", "v")},
        {"rules": CookRules.LEGACY},
        {"by_folder": True, "partition_column": "run"},
    ],
    ids=["by key column", "by changing column", "legacy", "by folder"],
)
def test_streamed_change_log_matches_batch_output(
    spark, spec_of, catch_up, tmp_path, settings
):
    spec = spec_of(
        parse_layout(
            "id int, day int, v int, state varchar", keys=("id", "day"), version="v"
        ),
        **settings,
    )
    lines_by_path = {
        "run=1/a": [
            "1|1|9|old",
            "2|1|5|tie",
            "3|2|5|kept",
            "07|1|1|not seven",
            "4||x|unversioned",
            "short",
        ],
        "run=1/b": [
            "1|1|10|new",
            "2|1|5|tie",
            "7|1|2|seven",
            "4|||unversioned",
            "short",
        ],
        "run=2/c": ["1|1|8|late"],
    }
    for path, lines in lines_by_path.items():
        write_lines(tmp_path / "raw" / path, lines)
        catch_up(lambda run: cook_stream(spark, spec, run))
    assert_matches_batch_output(spark, spec)


def test_micro_batch_rewrites_only_affected_partitions(spark, spec_of, run, tmp_path):
    spec = spec_of(
        parse_layout("id int, day int, v int", keys=("id", "day"), version="v"),
        partition_column="day",
    )
    write_lines(tmp_path / "raw/a", ["1|1|1", "1|2|1"])
    cook_stream(spark, spec, run).awaitTermination()
    files_before = data_files(tmp_path / "cooked/day=1")
    for version in (2, 3):
        write_lines(tmp_path / f"raw/b{version}", [f"1|2|{version}"])
    query = cook_stream(spark, spec, run, max_bytes=1)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    assert_rows_equal(spark.table(str(spec.table)), [(1, 1, 1), (1, 3, 2)])
    assert files_before and data_files(tmp_path / "cooked/day=1") == files_before


def test_deliveries_are_appended_once_regardless_of_file_age(
    spark, spec_of, catch_up, tmp_path
):
    layout = parse_layout(
        "code varchar, n int", separator=",", quoted=True, has_header=True
    )
    spec = spec_of(layout, by_folder=True, partition_column="delivery")
    write_lines(tmp_path / "raw/loose", ["h", "loose,0"])
    write_lines(tmp_path / "raw/day=007/a", ["h", '"a,b",1', "short"])
    catch_up(lambda run: cook_stream(spark, spec, run))
    write_lines(tmp_path / "raw/day=007/late", ["h", '"a,b",1'], modified=1000)
    write_lines(tmp_path / "raw/day=a b%3D/a", ["h", "c,2"])
    catch_up(lambda run: cook_stream(spark, spec, run))
    assert_rows_equal(
        spark.table(str(spec.table)),
        [("a,b", 1, "007"), ("a,b", 1, "007"), ("c", 2, "a b=")],
    )
    assert_matches_batch_output(spark, spec)


def test_running_stream_ingests_first_delivery_to_empty_source(
    spark, spec_of, run, tmp_path
):
    spec = spec_of(parse_layout("n int"), by_folder=True, partition_column="day")
    query = cook_stream(spark, spec, replace(run, every="100 milliseconds"))
    try:
        query.processAllAvailable()
        write_lines(tmp_path / "incoming/file", ["1"])
        (tmp_path / "incoming").rename(tmp_path / "raw/day=01")
        # The first call may return based on a file listing that started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(spark.table(str(spec.table)), [(1, "01")])


def test_stream_rejects_table_populated_by_batch_job(spark, spec_of, run, tmp_path):
    spec = spec_of(parse_layout("n int"))
    write_lines(tmp_path / "raw/a", ["1"])
    cook_table(spark, spec)
    with pytest.raises(StreamingQueryException, match="doubled"):
        cook_stream(spark, spec, run).awaitTermination()
    assert_rows_equal(spark.table(str(spec.table)), [(1,)])


def test_changes_land_exactly_once(spark, frame, deliver, tmp_path):
    first_df = frame("id INT, note STRING", [(1, 'a☺"\nb'), (2, "")])
    second_df = frame("id INT, note STRING", [(2, None)])
    deliver(
        lambda stream_df, run: land_changes(stream_df, str(tmp_path / "raw"), run),
        first_df,
        second_df,
    )
    assert_rows_equal(
        RawFolder(spark, str(tmp_path / "raw")).read(first_df.schema),
        [(1, 'a☺"b'), (2, None), (2, None)],
    )


def test_older_snapshot_does_not_overwrite_newer_snapshot(
    spark, frame, deliver, tmp_path
):
    def make_snapshot_df(*rows):
        return frame(
            "id INT, state STRING, day DATE",
            [(key, state, date(2024, 1, day)) for key, state, day in rows],
        )

    serving_table = StoredTable(spark, str(tmp_path / "serving"))
    latest_df = make_snapshot_df((1, None, 3), (2, "twice", 3), (2, "twice", 3))
    older_df = make_snapshot_df(
        (1, "stale", 1), (2, "first", 1), (2, "second", 2), (None, "keyless", 1)
    )
    deliver(
        lambda stream_df, run: merge_snapshot_stream(
            stream_df, serving_table, ["id"], "day", run
        ),
        latest_df,
        older_df,
    )
    assert_rows_equal(
        serving_table.read(),
        make_snapshot_df((1, None, 3), (2, "second", 2), (None, "keyless", 1)),
    )
    assert_rows_equal(
        RejectsTable.beside(spark, serving_table.path).read().select("state"),
        [("twice",)] * 2,
    )


def test_snapshot_row_is_retracted_when_later_batch_duplicates_its_key(
    spark, frame, deliver, tmp_path
):
    schema = "id INT, state STRING, day INT"
    serving_table = StoredTable(spark, str(tmp_path / "serving"))
    first_df = frame(
        schema,
        [
            (1, "older", 1),
            (1, "twice", 2),
            (2, "twice", 2),
            (3, "once", 2),
            *[(4, "thrice", 2)] * 2,
        ],
    )
    second_df = frame(schema, [(1, "twice", 2), (2, "twice", 2), (4, "thrice", 2)])
    deliver(
        lambda stream_df, run: merge_snapshot_stream(
            stream_df, serving_table, ["id"], "day", run
        ),
        first_df,
        second_df,
    )
    assert_rows_equal(serving_table.read(), [(1, "older", 1), (3, "once", 2)])
    assert_rows_equal(
        RejectsTable.beside(spark, serving_table.path).read().select("state"),
        [("twice",)] * 4 + [("thrice",)] * 3,
    )


def test_totals_include_late_rows_and_are_idempotent_on_replay(
    spark, frame, deliver, tmp_path
):
    schema = "key INT, at TIMESTAMP_NTZ, amount INT"
    totals_path = str(tmp_path / "totals")
    first_df = frame(
        schema, [(None, datetime(2024, 5, 20), 1), (1, datetime(2024, 5, 13), None)]
    )
    second_df = frame(
        schema,
        [(None, datetime(2024, 5, 14), 2), (1, datetime(1900, 1, 1), 4), (1, None, 8)],
    )
    deliver(
        lambda stream_df, run: maintain_slice_totals(
            stream_df, totals_path, ["key"], "at", ["amount"], run
        ),
        first_df,
        second_df,
    )
    assert_rows_equal(
        StoredTable(spark, totals_path).read().drop("slice_end", SLICE_MONTH),
        [
            (None, datetime(2024, 5, 13), 2, 3, datetime(2024, 5, 20)),
            (1, datetime(2024, 5, 13), 1, None, datetime(2024, 5, 13)),
            (1, datetime(1899, 12, 13), 1, 4, datetime(1900, 1, 1)),
        ],
    )
