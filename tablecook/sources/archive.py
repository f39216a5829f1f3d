"""Restore archived deliveries to a landing zone, so that they can be validated and reprocessed.

An archive has one row per line: ``feed``, ``folder`` (empty for a file in the feed's root), ``file_name``,
``modified_at``, ``line_no`` (1-based) and ``line_text``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr

from tablecook.errors import SettingError
from tablecook.functions.calendar import timestamp_ntz_literal, seconds_between
from tablecook.functions.names import parse_partition_folder, partition_folder
from tablecook.sources.lines import RESTORE_MARKER_FILE
from tablecook.sources.paths import ScratchFolder, SharedPath, for_each_path

LINES_PER_PART_FILE = 250_000
# Names that Spark skips or the file system rejects, and the characters that are escaped to store them.
_UNREADABLE_NAME = re.compile(r"\A[._]|:|\._COPYING_\Z")
_ESCAPED = re.compile(r"[%:=._\r\n]")


class _PartFile(NamedTuple):
    """A part file written by Spark, with the restore metadata parsed from its partition folders."""

    written: SharedPath
    place: str
    first_line: int
    micros: int
    file_name: str

    @classmethod
    def of(cls, path: SharedPath) -> _PartFile:
        feed_folder, label = (
            parse_partition_folder(name)[1] for name in str(path).split("/")[-3:-1]
        )
        first_line, micros, file_name = label.split("/", 2)
        return cls(
            path, feed_folder, int(first_line), int(micros), _validate_name(file_name)
        )


def restore_lines(archive: DataFrame, landing: str) -> SharedPath:
    """Write the archived lines to their folders under ``landing``, for feeds whose files have no header.

    File names, modification times and line order are not preserved, since cook jobs do not need them. This avoids
    a shuffle, and each new folder takes a single rename regardless of its file count.
    """
    zone = _LandingZone(SharedPath.of(archive.sparkSession, landing))
    with ScratchFolder(zone.root / ".restoring") as scratch:
        archive.select(_feed_folder_path(), "line_text").write.partitionBy(
            "place"
        ).text(str(scratch))
        # This order lists a feed's root folder before its subfolders.
        for name in scratch.data_folders():
            source, target = scratch / name, zone.folder(
                parse_partition_folder(name)[1]
            )
            if not source.move_to(target):
                for_each_path(
                    _move_to_landing_zone,
                    [(file, target / file.name) for file in source.matching("part-*")],
                )
    return zone.root


def restore_files(
    archive: DataFrame, landing: str, lines_per_piece: int = LINES_PER_PART_FILE
) -> SharedPath:
    """Write each archived file to ``landing/feed/folder/file_name``, preserving line order and modification time.

    A file with more than ``lines_per_piece`` lines is split into parts, so that no single task has to write it all.
    Parts after the first, and files whose names readers would skip, get encoded names that the library's
    readers decode. Existing files in the landing zone are never overwritten.
    """
    zone = _LandingZone(SharedPath.of(archive.sparkSession, landing))
    part_index = expr(f"(line_no - 1) div {int(lines_per_piece)}")
    part_window = Window.partitionBy("feed", "folder", "file_name", part_index)
    micros = (
        seconds_between(
            timestamp_ntz_literal("1970-01-01"), F.max("modified_at").over(part_window)
        )
        * 1_000_000
    ).cast("long")
    # Spark's output file names cannot be set, so encode each part's target name in its partition value.
    label = concat_ws(
        "/", F.min("line_no").over(part_window), micros, "file_name"
    ).alias("piece")
    labelled_df = archive.select(_feed_folder_path(), label, "line_no", "line_text")
    sorted_df = labelled_df.sortWithinPartitions("place", "piece", "line_no").drop(
        "line_no"
    )
    with ScratchFolder(zone.root / ".restoring") as scratch:
        sorted_df.write.partitionBy("place", "piece").text(str(scratch))
        part_files = [_PartFile.of(path) for path in scratch.matching("*/*/part-*")]
        moves = [
            (part.written, zone.file(part.place, part.file_name, part.first_line))
            for part in part_files
        ]
        millis_by_micros = _to_ordered_millis(part.micros for part in part_files)
        for_each_path(
            lambda part: part.written.set_modified(millis_by_micros[part.micros]),
            part_files,
        )
        for_each_path(_move_to_landing_zone, moves)
    return zone.root


def _feed_folder_path() -> Column:
    return concat_ws("/", "feed", "folder").alias("place")


def _to_ordered_millis(micros: Iterable[int]) -> dict[int, int]:
    """Map microsecond timestamps to millisecond file times, incrementing on collision to preserve their order."""
    sorted_micros = sorted(set(micros))
    return dict(
        zip(
            sorted_micros,
            accumulate(
                (ts // 1000 for ts in sorted_micros),
                lambda prev, curr: max(prev + 1, curr),
            ),
        )
    )


def _validate_name(name: str) -> str:
    if name in ("", ".", "..") or "/" in name:
        raise SettingError(
            f"cannot restore under the name {name!r}: it names no file or folder"
        )
    return name


def _move_to_landing_zone(move: tuple[SharedPath, SharedPath]) -> None:
    source, target = move
    if not source.move_to(target):
        raise FileExistsError(f"{target} is in the landing zone already")


class _LandingZone:
    """Maps archived folder and file names to storage paths."""

    def __init__(self, root: SharedPath) -> None:
        self.root = root
        self._marks: dict[str, str] = {}

    def folder(self, feed_folder: str) -> SharedPath:
        """Return the path for ``feed/folder``, escaping a ``column=value`` folder as readers expect."""
        feed, _, folder = feed_folder.partition("/")
        name, equals, value = folder.partition("=")
        if equals:
            folder = re.sub(r"\A\.", "%2E", partition_folder(name, value))
        elif folder:
            folder = self._stored_name(feed, _validate_name(folder))
        return self.root / _validate_name(feed) / folder

    def file(self, feed_folder: str, name: str, first_line: int) -> SharedPath:
        return self.folder(feed_folder) / self._stored_name(
            feed_folder.partition("/")[0], name, first_line
        )

    def _stored_name(self, feed: str, name: str, first_line: int = 1) -> str:
        if first_line == 1 and not _UNREADABLE_NAME.search(name):
            return name
        if feed not in self._marks:
            marker_file = self.root / _validate_name(feed) / RESTORE_MARKER_FILE
            if not marker_file.exists():
                marker_file.write_text(uuid.uuid4().hex[:12])
            self._marks[feed] = marker_file.read_text()
        escaped = _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", name)
        return f"{escaped}.{self._marks[feed]}-{first_line}"
