"""Path utilities for any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import SparkSession

Item = TypeVar("Item")
_MAX_CONCURRENT_CALLS = 16


def for_each_path(action: Callable[[Item], object], items: Collection[Item]) -> None:
    """Run a file system call per item, concurrently for large inputs. Waits for in-flight calls before raising."""
    if len(items) <= _MAX_CONCURRENT_CALLS:
        for item in items:
            action(item)
        return
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        list(pool.map(action, items))


def _is_visible(name: str) -> bool:
    return name[0] != "." and (name[0] != "_" or "=" in name)


class FolderStats(NamedTuple):
    """The number of files under a folder and their total size in bytes."""

    files: int
    size: int


@dataclass(frozen=True)
class SharedPath:
    """A path on a Hadoop-compatible file system, for metadata operations and small control files, not row data."""

    location: str
    _file_system: Any = field(repr=False, compare=False)
    _path_class: Any = field(repr=False, compare=False)

    @classmethod
    def of(cls, spark: SparkSession, location: str | SharedPath) -> SharedPath:
        if isinstance(location, SharedPath):
            return location
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = path_class(str(location))
        file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(file_system.makeQualified(path).toString(), file_system, path_class)

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, relative_path: str) -> SharedPath:
        return (
            replace(self, location=f"{self.location.rstrip('/')}/{relative_path}")
            if relative_path
            else self
        )

    def resolve(self, location: str) -> SharedPath:
        """Resolve ``location`` against this folder, unless it is an absolute path or a URI."""
        path = self._path_class(self._path, location)
        file_system = path.getFileSystem(self._file_system.getConf())
        return SharedPath(
            file_system.makeQualified(path).toString(), file_system, self._path_class
        )

    @cached_property
    def _path(self) -> Any:
        return self._path_class(self.location)

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return replace(self, location=self._path.getParent().toString())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def names(self) -> list[str]:
        """List all entry names in this folder, including hidden ones. A missing folder is treated as empty."""
        return sorted(status.getPath().getName() for status in self._statuses())

    def data_folders(self) -> list[str]:
        """List the names of the subfolders that Spark would read."""
        return self._visible(folders=True)

    def data_files(self) -> list[str]:
        """List the names of the files that Spark would read."""
        return self._visible(folders=False)

    def any_data_file(self) -> str | None:
        """Search recursively for a file that Spark would read, and return its name or None."""
        for status in self._file_system.listStatus(self._path) if self.exists() else ():
            if _is_visible(name := status.getPath().getName()):
                if file_name := (
                    (self / name).any_data_file() if status.isDirectory() else name
                ):
                    return file_name
        return None

    def matching(self, pattern: str) -> list[SharedPath]:
        """Return the paths under this folder that match a relative glob pattern."""
        escaped_location = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.location)
        statuses = (
            self._file_system.globStatus(
                self._path_class(f"{escaped_location}/{pattern}")
            )
            or ()
        )
        return [
            replace(self, location=status.getPath().toString()) for status in statuses
        ]

    def extent(self) -> FolderStats:
        summary = self._file_system.getContentSummary(self._path)
        return FolderStats(summary.getFileCount(), summary.getLength())

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def set_modified(self, epoch_millis: int) -> None:
        self._file_system.setTimes(self._path, epoch_millis, -1)

    def move_to(self, target: SharedPath) -> bool:
        """Rename to ``target``. Does nothing and returns False if the source is missing or the target exists."""
        if target.exists() or not self.exists():
            return False
        has_same_name_child = (self / self.name).exists()
        target.parent.make_folder()
        if not self._file_system.rename(self._path, target._path):
            if target.exists():
                return False
            raise OSError(f"cannot move {self} to {target}")
        # Race condition: if another process created the target after the check, the rename moved this path inside it.
        nested_path = target / self.name
        if not has_same_name_child and nested_path.exists():
            self._file_system.rename(nested_path._path, self._path)
            return False
        return True

    def _statuses(self) -> list[Any]:
        return list(self._file_system.listStatus(self._path)) if self.exists() else []

    def _visible(self, folders: bool) -> list[str]:
        names = (
            status.getPath().getName()
            for status in self._statuses()
            if status.isDirectory() == folders
        )
        return sorted(filter(_is_visible, names))


class ScratchFolder:
    """A unique temporary folder. The library deletes only these and files tracked by :class:`WrittenFileTracker`."""

    def __init__(self, parent: SharedPath) -> None:
        self._path = parent / f"staging-{uuid.uuid4().hex}"

    @property
    def path(self) -> SharedPath:
        return self._path

    def discard(self) -> None:
        self._path._file_system.delete(self._path._path, True)

    def __enter__(self) -> SharedPath:
        return self._path

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


class WrittenFileTracker:
    """Tracks the data files written by this process, using the UUID that Spark puts in their names."""

    _WRITE_ID = re.compile(r"part-[0-9]+-([0-9a-f-]{36})")

    def __init__(self) -> None:
        self._write_ids: set[str] = set()

    def claim(self, output_path: SharedPath) -> None:
        """Record the write ID of a new output folder that this process has just written."""
        if (file_name := output_path.any_data_file()) and (
            match := self._WRITE_ID.match(file_name)
        ):
            self._write_ids.add(match[1])

    def remove_from(self, folder: SharedPath) -> None:
        """Delete the files under ``folder`` that this process wrote, leaving other files and all folders intact."""

        def remove_if_tracked(path: SharedPath) -> None:
            if (match := self._WRITE_ID.match(path.name)) and match[
                1
            ] in self._write_ids:
                path._file_system.delete(path._path, False)

        pattern = "[^_]*"
        while paths := folder.matching(pattern):
            for_each_path(
                remove_if_tracked,
                [path for path in paths if path.name.startswith("part-")],
            )
            pattern = f"*/{pattern}"
