from concurrent.futures import ThreadPoolExecutor
from itertools import count
from types import SimpleNamespace

import pytest

from tablecook.errors import ConcurrentChangeError, SettingError
from tablecook.sources.metastore import TableName
from tablecook.sources.paths import SharedPath
from tablecook.sources.publishing import TransactionalFolder
from tablecook.sources.stored import StoredTable
from tablecook.workspace import ScratchSpace, Workspace, get_shared_folder
from tests.support import Stopped, assert_rows_equal, data_files

OLD_FILES = {"a/file": "old a", "b/file": "old b", "c/file": "old c"}
NEW_FILES = {"a/file": "new a", "d/file": "new d"}


@pytest.fixture
def folder(spark, tmp_path):
    return TransactionalFolder(SharedPath.of(spark, str(tmp_path / "table")))


def publish(folder, files, **options):
    with folder.begin() as transaction:
        for name, text in files.items():
            (transaction.files / name).write_text(text)
        transaction.publish(**options)


def read_files(path):
    return {
        str(file.relative_to(path)): file.read_text() for file in path.rglob("file")
    }


def test_publish_replaces_only_listed_partitions_and_archives_old_files(
    folder, tmp_path
):
    publish(folder, OLD_FILES)
    publish(folder, NEW_FILES, parts=["a", "b", "d"])
    assert read_files(tmp_path / "table") == {**NEW_FILES, "c/file": "old c"}
    assert read_files(tmp_path / ".table.history") == {
        "000002/old/a/file": "old a",
        "000002/old/b/file": "old b",
    }


def test_failed_write_cleans_up_staged_files(folder, tmp_path):
    publish(folder, OLD_FILES)
    with pytest.raises(Stopped), folder.begin() as transaction:
        (transaction.files / "a/file").write_text("half")
        raise Stopped
    assert read_files(tmp_path) == {
        f"table/{name}": text for name, text in OLD_FILES.items()
    }


@pytest.mark.parametrize(
    ("parts", "moves", "after"),
    [(None, 4, NEW_FILES), (["a", "b", "d"], 7, {**NEW_FILES, "c/file": "old c"})],
)
def test_crash_at_any_rename_recovers_to_old_or_new_state(
    spark, tmp_path, stop_before_move, parts, moves, after
):
    for fail_at in range(moves):
        folder = TransactionalFolder(
            SharedPath.of(spark, str(tmp_path / f"table{fail_at}"))
        )
        publish(folder, OLD_FILES)
        stop_before_move(
            lambda source, target, counter=count(): next(counter) == fail_at
        )
        with pytest.raises(Stopped):
            publish(folder, NEW_FILES, parts=parts)
        TransactionalFolder(folder.path).settle()
        assert read_files(tmp_path / f"table{fail_at}") == (
            after if fail_at else OLD_FILES
        )


@pytest.mark.parametrize(("whole", "moves"), [(True, 4), (False, 9)])
def test_external_readers_see_old_rows_after_failed_rename(
    spark, frame, tmp_path, database_name, stop_before_move, whole, moves
):
    table_name = TableName(database_name, "t")
    old_rows = [(1, "a"), (2, "b"), (3, "c")]
    new_rows = [(4, "a"), (5, "d")]
    table = StoredTable(spark, str(tmp_path / "t"), ["part"], table_name)
    table.rebuild(frame("n INT, part STRING", old_rows))

    def overwrite():
        staged = table.stage(frame("n INT, part STRING", new_rows))
        return (
            staged.replace_table()
            if whole
            else staged.replace_partitions(clear=[("b",)])
        )

    for fail_at in range(moves):
        stop_before_move(
            lambda source, target, counter=count(): next(counter) == fail_at,
            killed=False,
        )
        with pytest.raises(Stopped):
            overwrite()
        assert_rows_equal(spark.table(str(table_name)), old_rows)
        assert_rows_equal(spark.read.orc(str(tmp_path / "t")), old_rows)
    stop_before_move(lambda source, target, counter=count(): next(counter) == moves)
    overwrite()
    assert_rows_equal(
        spark.table(str(table_name)), new_rows if whole else [*new_rows, (3, "c")]
    )


def test_parallel_partition_swaps_roll_back_together(
    folder, tmp_path, stop_before_move
):
    partitions = [str(number) for number in range(40)]
    publish(
        folder,
        old_files := {f"{partition}/file": "old" for partition in partitions[:30]},
    )
    stop_before_move(
        lambda source, target: str(source).endswith("new/25"), killed=False
    )
    with pytest.raises(Stopped):
        publish(
            folder,
            {f"{partition}/file": "new" for partition in partitions[10:]},
            parts=partitions,
        )
    assert read_files(tmp_path / "table") == old_files


def test_replaced_files_are_deleted_only_if_written_by_this_process(
    spark, frame, tmp_path
):
    frame("n INT, part STRING", [(1, "foreign")]).write.partitionBy("part").orc(
        str(tmp_path / "t")
    )
    table = StoredTable(spark, str(tmp_path / "t"))
    table.stage(frame("n INT, part STRING", [(2, "own"), (3, "kept")])).append()
    for partition in ("foreign", "own"):
        table.delete_slice({"part": partition})
    partitions_with_files = {
        name.split("/")[-2] for name in data_files(tmp_path) if name.endswith(".orc")
    }
    assert partitions_with_files == {"part=foreign", "part=kept"}


def test_scratch_files_are_deleted_on_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        (file,) = scratch.keep(spark.range(1, numPartitions=1)).rows.inputFiles()
    assert not SharedPath.of(spark, file).exists()


def test_publish_rejects_stale_base_version(folder, tmp_path):
    base_version = folder.settle()
    publish(folder, OLD_FILES)
    with pytest.raises(ConcurrentChangeError):
        publish(folder, NEW_FILES, based_on=base_version)
    assert read_files(tmp_path / "table") == OLD_FILES


def test_concurrent_writes_to_disjoint_partitions_all_commit(folder, tmp_path):
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda name: publish(folder, {f"{name}/file": name}, parts=[name]),
                "abcdef",
            )
        )
    assert read_files(tmp_path / "table") == {f"{name}/file": name for name in "abcdef"}


def test_move_never_overwrites_or_nests_directories(spark, tmp_path):
    root = SharedPath.of(spark, str(tmp_path))
    (root / "x/x/file").write_text("namesake")
    (root / "y/file").write_text("taken")
    assert not (root / "x").move_to(root / "y")
    assert (root / "x").move_to(root / "deep/z")
    assert read_files(tmp_path) == {"deep/z/x/file": "namesake", "y/file": "taken"}


def test_paths_resolve_against_root_unless_absolute(spark):
    root = SharedPath.of(spark, "/lake")
    assert str(root.resolve("raw/a")) == "file:/lake/raw/a"
    assert str(root.resolve("/elsewhere/a")) == "file:/elsewhere/a"


def test_workspace_root_is_under_checkpoint_dir(spark):
    assert str(Workspace(spark).root.parent) == "file:" + spark.conf.get(
        "spark.checkpoint.dir"
    )


def test_local_session_without_checkpoint_dir_falls_back_to_warehouse_dir(spark):
    conf = {"spark.sql.warehouse.dir": "file:/lake/warehouse"}
    spark_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    local_session = SimpleNamespace(
        conf=conf, sparkContext=spark_context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert str(get_shared_folder(local_session)) == "file:/lake/warehouse"


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
