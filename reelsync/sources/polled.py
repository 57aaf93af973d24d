"""The catalog source interface for polling syncs, and its table-backed implementations."""

from __future__ import annotations

from collections.abc import Callable
from itertools import cycle, islice
from typing import Protocol

from reelsync.catalog import Catalog
from reelsync.operators.changes import Cursors, build_affected_catalog
from reelsync.sources.database import is_outage
from reelsync.workspace import Materialize


class PolledSource(Protocol):
    """A pollable catalog. ``materialize`` persists a table for as long as the caller needs it."""

    def catalog(self) -> Catalog:
        """Return the current tables, for scans whose filters can be pushed down to the source."""

    def snapshot(self, materialize: Materialize) -> Catalog:
        """Return a snapshot of the full catalog that supports repeatable reads."""

    def affected(self, cursors: Cursors, materialize: Materialize) -> Catalog:
        """Return the catalog subset for the films affected by changes after ``cursors``."""

    def is_transient(self, error: Exception) -> bool:
        """Return whether a read that failed with ``error`` may succeed on retry."""


class TableSource:
    """A catalog backed by tables that Spark scans directly. It is reopened for every poll."""

    def __init__(self, open_catalog: Callable[[], Catalog]):
        self.catalog = open_catalog

    def snapshot(self, materialize: Materialize) -> Catalog:
        return self.catalog()

    def affected(self, cursors: Cursors, materialize: Materialize) -> Catalog:
        return build_affected_catalog(self.catalog(), cursors, materialize)

    def is_transient(self, error: Exception) -> bool:
        return False


class FlakyTableSource(TableSource):
    """A table source that fails its first connection attempts to simulate a database outage."""

    def __init__(self, open_catalog: Callable[[], Catalog], num_failures: int = 150):
        error_messages = islice(
            cycle(["Connection refused", "Sorry, too many clients already"]),
            num_failures,
        )

        def connect() -> Catalog:
            if message := next(error_messages, None):
                raise OSError(message)
            return open_catalog()

        super().__init__(connect)

    def is_transient(self, error: Exception) -> bool:
        return is_outage(error)
