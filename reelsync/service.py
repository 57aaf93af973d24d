"""Polling-based sync: an initial full load, then incremental rebuilds of affected documents.

Cursors are committed only after the documents are written. A crash can therefore repeat a write
but never skip one (at-least-once delivery), and writes are idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelsync.catalog import WATCHED_TABLES, Catalog
from reelsync.functions.sql import is_in
from reelsync.operators.changes import (
    Cursors,
    advance_to_latest,
    get_backlogs,
    summarize_backlogs,
    changed_since,
    after_cursor_condition,
)
from reelsync.operators.documents import CANONICAL_RULES, DocumentRules, build_documents
from reelsync.operators.links import fan_out, filter_catalog_by_films
from reelsync.retry import Backoff
from reelsync.sinks.cursors import CursorStore
from reelsync.sinks.keyed_table import KeyedTable
from reelsync.sinks.targets import Target
from reelsync.sources.polled import PolledSource
from reelsync.workspace import ScratchSpace, new_folder_path

logger = logging.getLogger(__name__)


class IncompleteRebuildError(RuntimeError):
    """Raised when a rebuild does not contain exactly one document per film."""


@dataclass
class SyncService:
    """Keeps ``target`` in sync with ``source``.

    If ``lookback`` is set, each poll re-reads that interval before its cursors to catch
    transactions that committed long after their timestamp. Already synced changes are skipped.
    """

    spark: SparkSession
    source: PolledSource
    target: Target
    cursors: CursorStore
    load_rules: DocumentRules = CANONICAL_RULES
    refresh_rules: DocumentRules = CANONICAL_RULES
    lookback: timedelta = timedelta(0)
    backoff: Backoff = Backoff()

    def start(self, poll_interval: timedelta) -> StreamingQuery:
        """Call :meth:`run_once` at every poll interval, until the returned query is stopped."""
        rate_stream = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return (
            rate_stream.writeStream.foreachBatch(
                lambda batch_df, batch_id: self.run_once()
            )
            .trigger(processingTime=f"{poll_interval.total_seconds()} seconds")
            .option("checkpointLocation", new_folder_path(self.spark, "ticks"))
            .start()
        )

    def run_once(self) -> DataFrame | None:
        """Run the initial load if needed, then poll all watched tables."""
        self.load()
        return self.poll()

    def load(self) -> None:
        """Run a full load, unless a previous one has completed and saved its cursors."""
        if not (self.target.is_loaded() and self.cursors.are_saved()):
            self.backoff.call(self._load, self.source.is_transient)

    def poll(self, tables: Sequence[str] = WATCHED_TABLES) -> DataFrame | None:
        """Rebuild and upsert each film affected by changes to ``tables``, once per film.

        Returns the result of the target's upsert, or None if no rows changed.
        """
        return self.backoff.call(lambda: self._poll(tables), self.source.is_transient)[
            0
        ]

    def _load(self) -> None:
        # Capture the cursors first so that the next poll picks up writes made during the load.
        empty_cursors = dict.fromkeys(WATCHED_TABLES)
        latest_cursors = advance_to_latest(
            empty_cursors, get_backlogs(self.source.catalog(), empty_cursors)
        )
        with ScratchSpace(self.spark) as scratch:
            window_df = self._window(latest_cursors, scratch) if self.lookback else None
            catalog = self.source.snapshot(scratch.materialize)
            self.target.load(build_documents(catalog, self.load_rules))
            self._save(latest_cursors, window_df)
        logger.info("Loaded all documents")

    def _poll(self, tables: Sequence[str]) -> DataFrame | None:
        saved_cursors = self.cursors.read()
        polled_cursors = {table: saved_cursors[table] for table in tables}
        with ScratchSpace(self.spark) as scratch:
            if self.lookback:
                window_df = self._window(polled_cursors, scratch)
                changes_df = window_df.join(
                    self.cursors.handled.read(), window_df.columns, "left_anti"
                )
            else:
                window_df, changes_df = None, changed_since(
                    self.source.catalog(), polled_cursors
                )
            if not (backlogs := summarize_backlogs(changes_df)):
                return None
            since = self._looking_back(
                {table: saved_cursors[table] for table in backlogs}
            )
            catalog = self.source.affected(since, scratch.materialize)
            if self.lookback:
                catalog = filter_catalog_by_films(
                    catalog, fan_out(catalog, changes_df), scratch.materialize
                )
            written_df = self.target.upsert(
                build_documents(catalog, self.refresh_rules)
            )
            self._save(advance_to_latest(saved_cursors, backlogs), window_df, tables)
        logger.info(
            "Synced %s", {table: backlog.rows for table, backlog in backlogs.items()}
        )
        return written_df

    def _looking_back(self, cursors: Cursors) -> Cursors:
        return {
            table: cursor and cursor - self.lookback
            for table, cursor in cursors.items()
        }

    def _window(self, cursors: Cursors, scratch: ScratchSpace) -> DataFrame:
        """Materialize the changes since ``cursors`` minus the lookback, before building documents."""
        changes_df = changed_since(self.source.catalog(), self._looking_back(cursors))
        return scratch.materialize(changes_df)

    def _save(
        self,
        cursors: Cursors,
        window_df: DataFrame | None,
        tables: Sequence[str] = WATCHED_TABLES,
    ) -> None:
        """Save the cursors and the synced changes that overlap the next lookback window."""
        if window_df is not None:
            since = self._looking_back(cursors)
            overlap_filter = " OR ".join(
                f"(source = '{t}' AND {after_cursor_condition(since[t])})"
                for t in tables
            )
            unpolled_df = self.cursors.handled.read().where(
                f"NOT {is_in('source', tables)}"
            )
            self.cursors.handled.load(
                window_df.where(overlap_filter).unionByName(unpolled_df)
            )
        self.cursors.save(cursors)


def rebuild_index(target: KeyedTable, catalog: Catalog) -> DataFrame:
    """Write all documents as a new version and validate it before switching readers to it."""

    def validate_counts(written_df: DataFrame) -> None:
        document_counts = written_df.selectExpr("id", "1 AS surplus")
        signed_counts = document_counts.unionByName(
            catalog.films.selectExpr("id", "-1 AS surplus")
        )
        mismatches = (
            signed_counts.groupBy("id")
            .agg(F.sum("surplus").alias("surplus"))
            .where("surplus != 0")
        )
        if mismatch := mismatches.first():
            raise IncompleteRebuildError(
                f"Film {mismatch.id} is off by {mismatch.surplus:+d} documents"
            )

    return target.load(build_documents(catalog), check=validate_counts)
