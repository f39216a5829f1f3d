"""Transactional folder overwrites that can recover from a failure at any point.

Spark's overwrite mode clears a folder before writing, so a failed job loses the old data and a job cannot
read the data it replaces. Instead, jobs write to a staging folder and then swap it in by renaming::

    prices/                     current data, visible to readers
    .prices.history/
        staging-<id>/new/       write in progress; deleted if the write fails
        000007/old/             data replaced by version 7; retained unless the same process wrote it

Renaming the staging folder to the next version number is the commit point, and only one run can claim a version.
If a later rename fails, the preceding ones are rolled back, so readers see the old contents. If the process is
killed mid-swap, the next run to open the folder completes the remaining renames.
"""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Iterable
from weakref import WeakValueDictionary

from tablecook.errors import ConcurrentChangeError, format_error
from tablecook.sources.paths import (
    WrittenFileTracker,
    ScratchFolder,
    SharedPath,
    for_each_path,
)

log = logging.getLogger(__name__)

_WHOLE_FOLDER = ""
_PENDING = "pending.json"
_DONE = "done.json"
_UNDONE = "undone.json"
_written_files = WrittenFileTracker()
_locks: WeakValueDictionary[str, threading.RLock] = WeakValueDictionary()
_lock_registry_lock = threading.Lock()


def _delete_replaced_files(backup_path: SharedPath) -> None:
    """Clean up replaced files on a best-effort basis. The commit has already succeeded, so errors are only logged."""
    try:
        _written_files.remove_from(backup_path)
    except Exception as error:
        log.warning("replaced files stay in %s: %s", backup_path, format_error(error))


class TransactionalFolder:
    """A folder that is modified only through all-or-nothing, versioned commits."""

    def __init__(self, path: SharedPath) -> None:
        self.path = path
        self.history = path.parent / f".{path.name}.history"
        self._last_seen = 0
        with _lock_registry_lock:
            self._renaming = _locks.setdefault(path.location, threading.RLock())

    def settle(self) -> int:
        """Complete any interrupted commit and return the latest version."""
        with self._renaming:
            version = self._last_number()
            pending_file = self.history_entry(version) / _PENDING
            if pending_file.exists():
                self._swap(
                    self.history_entry(version), json.loads(pending_file.read_text())
                )
            return version

    def begin(self) -> FolderTransaction:
        return FolderTransaction(self)

    def publish(
        self,
        staging_path: SharedPath,
        parts: Iterable[str] | None,
        based_on: int | None,
    ) -> int:
        """Commit staged files as the next version and swap them in. See :meth:`FolderTransaction.publish`."""
        parts = None if parts is None else list(parts)
        _written_files.claim(staging_path / "new")
        with self._renaming:
            while True:
                latest_version = self.settle()
                if based_on is not None and based_on != latest_version:
                    raise ConcurrentChangeError(
                        f"{self.path} was changed by another run"
                    )
                parts_to_replace = (
                    parts
                    if parts is not None and self.path.exists()
                    else [_WHOLE_FOLDER]
                )
                part_existed = {
                    part: (self.path / part).exists() for part in parts_to_replace
                }
                (staging_path / _PENDING).write_text(json.dumps(part_existed))
                if staging_path.move_to(
                    commit_path := self.history_entry(latest_version + 1)
                ):
                    break
            try:
                self._swap(commit_path, part_existed)
            except BaseException:
                self._undo(commit_path, part_existed)
                raise
        if any(part_existed.values()):
            _delete_replaced_files(commit_path / "old")
        return latest_version + 1

    def _last_number(self) -> int:
        """Return the latest version. Streams commit every batch, so the history is listed once and then probed."""
        if not self.history_entry(self._last_seen).exists():
            self._last_seen = max(
                (int(name) for name in self.history.names() if name.isdigit()),
                default=0,
            )
        while self.history_entry(self._last_seen + 1).exists():
            self._last_seen += 1
        return self._last_seen

    def history_entry(self, version: int) -> SharedPath:
        return self.history / f"{version:06d}"

    def _swap(self, commit_path: SharedPath, part_existed: dict[str, bool]) -> None:
        def swap_part(part: str) -> None:
            # Idempotent: repeating a completed move is a no-op, because its source is missing or its target exists.
            if part_existed[part]:
                (self.path / part).move_to(commit_path / "old" / part)
            (commit_path / "new" / part).move_to(self.path / part)

        for_each_path(swap_part, part_existed)
        (commit_path / _PENDING).move_to(commit_path / _DONE)

    def _undo(self, commit_path: SharedPath, part_existed: dict[str, bool]) -> None:
        """Roll back a swap in reverse order, so that it can still be rolled forward if the rollback is interrupted."""

        def roll_back_part(part: str) -> None:
            if not part_existed[part] or (commit_path / "old" / part).exists():
                (self.path / part).move_to(commit_path / "new" / part)
                (commit_path / "old" / part).move_to(self.path / part)

        if (commit_path / _PENDING).exists():
            for_each_path(roll_back_part, part_existed)
            (commit_path / _PENDING).move_to(commit_path / _UNDONE)


class FolderTransaction:
    """A staged write to a folder, invisible until published. As a context manager, it cleans up on failure."""

    def __init__(self, folder: TransactionalFolder) -> None:
        self._folder = folder
        self._staging = ScratchFolder(folder.history)
        self.files = self._staging.path / "new"

    def __enter__(self) -> FolderTransaction:
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        if exc_type is not None:
            self.discard()

    def discard(self) -> None:
        self._staging.discard()

    def publish(
        self, parts: Iterable[str] | None = None, based_on: int | None = None
    ) -> int:
        """Commit :attr:`files` as the contents of the folder and return the new version.

        :param parts: the relative paths to replace. Defaults to the whole folder. A listed path that is missing
            from :attr:`files` is removed from the folder.
        :param based_on: the version returned by :meth:`TransactionalFolder.settle` before the folder was read.
            Pass it if the new contents depend on the old; the commit is then rejected if the version has changed.
        """
        return self._folder.publish(self._staging.path, parts, based_on)
