"""Persistent polling state: one cursor (high-water mark) per watched table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsync.catalog import WATCHED_TABLES
from reelsync.functions.instants import from_micros, timestamp_literal
from reelsync.functions.sql import is_in
from reelsync.operators.changes import Cursors
from reelsync.sinks.keyed_table import KeyedTable
from reelsync.sources.tables import SCHEMAS, read_table

_CHANGE_SCHEMA = "source string, id string, updated_at timestamp"


def collect_cursors(state_df: DataFrame) -> Cursors:
    """Collect cursors from a ``(source, synced_to)`` DataFrame with at most one row per source."""
    watched_df = state_df.where(is_in("source", WATCHED_TABLES)).selectExpr(
        "source", "unix_micros(synced_to)"
    )
    saved_cursors = {
        table: from_micros(synced_to) for table, synced_to in watched_df.collect()
    }
    return {table: saved_cursors.get(table) for table in WATCHED_TABLES}


class CursorStore:
    """Stores cursors separately from the source. Falls back to ``initial`` until the first save."""

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self._table = KeyedTable(spark, path, SCHEMAS["sync_state"], ["source"])
        self._initial = initial
        # Already synced changes within the lookback window, used to deduplicate the next poll.
        self.handled = KeyedTable(
            spark, f"{path}_handled", _CHANGE_SCHEMA, ["source", "id"]
        )

    def are_saved(self) -> bool:
        return self._table.is_loaded()

    def read(self) -> Cursors:
        if self._initial is None or self.are_saved():
            return collect_cursors(self._table.read())
        return collect_cursors(self._initial)

    def save(self, cursors: Cursors) -> None:
        """Save all cursors atomically. An interrupted save leaves the previous cursors intact."""
        values_sql = ", ".join(
            f"('{table}', {timestamp_literal(cursor)})"
            for table, cursor in cursors.items()
        )
        state_df = self._table.spark.sql(
            f"VALUES {values_sql} AS state(source, synced_to)"
        )
        self._table.load(state_df.where("synced_to IS NOT NULL"))


def read_cursors(spark: SparkSession, data_dir: str) -> Cursors:
    """Read the cursors from an extract's ``sync_state`` table."""
    return collect_cursors(read_table(spark, data_dir, "sync_state"))


def open_cursor_store(spark: SparkSession, data_dir: str, work_dir: str) -> CursorStore:
    """Open the cursor store in ``work_dir``, seeded from the extract's ``sync_state`` table."""
    return CursorStore(
        spark, f"{work_dir}/cursors", read_table(spark, data_dir, "sync_state")
    )
