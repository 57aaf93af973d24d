"""Change log jobs: merges, point-in-time queries, and audits of changes that a sync misses."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelsync.catalog import WATCHED_TABLES, Catalog
from reelsync.functions.instants import timestamp_literal
from reelsync.operators import drift, history, logs
from reelsync.operators.documents import build_documents
from reelsync.sinks.keyed_table import KeyedTable
from reelsync.sources.tables import SCHEMAS, read_catalog, read_table
from reelsync.workspace import materialize, run_concurrently, resolve_work_folder

RESTORE_POINT = datetime(2024, 6, 8, 3, tzinfo=timezone.utc)


def merge_row_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the three watched tables with the row changes merged in; report each row's outcome."""
    work_dir = resolve_work_folder(spark, work_dir)
    catalog = read_catalog(spark, data_dir)
    latest_changes = materialize(
        logs.latest_changes(read_table(spark, data_dir, "row_changes"))
    )
    merged = logs.apply_changes(catalog, latest_changes)

    def load_or_upsert(table: str) -> DataFrame:
        target = KeyedTable(spark, f"{work_dir}/{table}", SCHEMAS[table], ["id"])
        if not target.is_loaded():
            return target.load(merged[table])
        target.upsert(logs.rows_for(table, latest_changes))
        return target.read()

    stored = run_concurrently(
        spark, *(partial(load_or_upsert, table) for table in WATCHED_TABLES)
    )
    return logs.merge_report(
        catalog, Catalog(dict(zip(WATCHED_TABLES, stored)).get), latest_changes
    )


def row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every film, person and genre, excluding no-op writes."""
    changes = read_table(spark, data_dir, "row_changes")
    return history.versions(read_catalog(spark, data_dir), changes)


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the writes that polling once a minute with a wall-clock cursor would miss."""
    return history.find_missed_by_clock_cursors(
        read_table(spark, data_dir, "row_changes")
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged changes that each candidate lookback window would still miss."""
    return history.count_missed_by_lookback(read_table(spark, data_dir, "row_changes"))


def documents_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = RESTORE_POINT
) -> DataFrame:
    """Build a snapshot of all documents at ``as_of``, applying deletes and link edits too."""
    changes, edits = (
        read_table(spark, data_dir, log_table).where(
            f"committed_at <= {timestamp_literal(as_of)}"
        )
        for log_table in ("row_changes", "silent_edits")
    )
    return build_documents(
        logs.apply_logs(read_catalog(spark, data_dir), changes, edits)
    )


def document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each affected document as new, changed or unchanged, and list changed fields."""
    changes = read_table(spark, data_dir, "row_changes")
    return drift.classify_document_changes(read_catalog(spark, data_dir), changes)


def index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents left stale or orphaned if a sync applies row changes but not silent edits."""
    latest_changes = materialize(
        logs.latest_changes(read_table(spark, data_dir, "row_changes"))
    )
    indexed_catalog = logs.apply_changes(read_catalog(spark, data_dir), latest_changes)
    return drift.detect_drift_from_edits(
        indexed_catalog, read_table(spark, data_dir, "silent_edits")
    )


def index_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile films with the bulk actions, marking each current, behind, never sent or unknown."""
    tables = ("film_work", "row_changes", "bulk_actions")
    return drift.reconcile(*(read_table(spark, data_dir, table) for table in tables))
