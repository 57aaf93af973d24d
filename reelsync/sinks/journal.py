"""Atomic publishing: data is written to a new folder, then a commit record makes it current.

Nothing is overwritten, so readers see the previous version until the record exists, and an
interrupted write is never referenced. Each journal supports one writer at a time.

Cleanup only deletes versions published by the current process. Data from earlier runs may still be
in use elsewhere, so it is only listed.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from reelsync.files import FileSystemClient
from reelsync.settings import load_settings

_FOLDER_PREFIX = "data-"


class CorruptJournalError(RuntimeError):
    """Raised when saved state is corrupt. Guessing at it could lose or duplicate changes."""


@dataclass(frozen=True)
class RetentionSettings:
    """Settings under ``spark.reelsync.retention.*``.

    ``versions`` is how many of its own versions of a table a run retains; 0 retains all of them.
    A reader must finish before that many newer versions are written.
    """

    versions: int = 0

    def __post_init__(self) -> None:
        if self.versions < 0 or self.versions == 1:
            raise ValueError(
                "Keep at least 2 versions: jobs read one while they write the next"
            )


class _WriteTracker:
    """Tracks this process's folders and records in one journal, and each record's references."""

    def __init__(self) -> None:
        self.folders: set[str] = set()
        self.records: deque[tuple[str, set[str]]] = deque()


_write_trackers: dict[str, _WriteTracker] = defaultdict(_WriteTracker)


class Journal:
    """A commit log of versioned JSON records under ``path``. The latest is the current state."""

    def __init__(
        self, spark: SparkSession, path: str, kept_versions: int | None = None
    ):
        self.path = path.rstrip("/")
        self.files = FileSystemClient(spark, path)
        self._kept_versions = (
            kept_versions
            or load_settings(spark, "retention", RetentionSettings).versions
        )

    def current(self) -> dict | None:
        """Return the latest record, or None if nothing has been published."""
        name = self._last_name()
        if name is None:
            return None
        try:
            return json.loads(self.files.read_text(f"{self.path}/journal/{name}"))
        except (ValueError, Py4JJavaError) as error:
            raise CorruptJournalError(
                f"Cannot read {self.path}/journal/{name}"
            ) from error

    def publish(self, record: dict, version: int | None = None) -> None:
        """Append a record. If ``version`` is given, fail if another writer already committed it."""
        name = self._last_name()
        next_version = int(name.removesuffix(".json")) + 1 if name else 0
        if version not in (None, next_version):
            raise FileExistsError(
                f"Another writer has published in {self.path} meanwhile"
            )
        record_path = f"{self.path}/journal/{next_version:012d}.json"
        self.files.create_text(record_path, json.dumps(record))
        if self._kept_versions:
            _write_trackers[self.path].records.append(
                (record_path, _get_referenced_folders(record))
            )
            self._expire()

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a new folder path and publish it as the current version if the block succeeds."""
        name = self.new_folder_name()
        yield f"{self.path}/{name}"
        self.publish({"folder": name})

    def published_folder(self) -> str:
        """Return the folder most recently committed by :meth:`publishing`."""
        record = self.current()
        if record is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return f"{self.path}/{record['folder']}"

    def new_folder_name(self) -> str:
        name = f"{_FOLDER_PREFIX}{uuid4().hex}"
        if self._kept_versions:
            _write_trackers[self.path].folders.add(name)
        return name

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted data folders, so their owner can expire them by age."""
        existing = set(self.files.names(f"{self.path}/{_FOLDER_PREFIX}*"))
        unused = existing - _get_referenced_folders(self.current() or {})
        return [f"{self.path}/{name}" for name in sorted(unused)]

    def _expire(self) -> None:
        tracker = _write_trackers[self.path]
        while len(tracker.records) > self._kept_versions:
            record_path, folders = tracker.records.popleft()
            self.files.remove(record_path)
            for name in (
                folders.difference(*(referenced for _, referenced in tracker.records))
                & tracker.folders
            ):
                self.files.remove(f"{self.path}/{name}")
                tracker.folders.remove(name)

    def _last_name(self) -> str | None:
        return self.files.last_name(f"{self.path}/journal/*.json")


def _get_referenced_folders(record: dict) -> set[str]:
    """Return the data folders a record references, as scalar values or list elements."""
    values = (
        v
        for value in record.values()
        for v in (value if type(value) is list else [value])
    )
    return {value for value in values if str(value).startswith(_FOLDER_PREFIX)}
