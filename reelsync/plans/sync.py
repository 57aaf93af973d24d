"""Jobs for the initial load and incremental sync of the document target."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelsync.catalog import FILMS_TABLE, GENRES, PERSONS, WATCHED_TABLES
from reelsync.definition import load_configured_mapping
from reelsync.operators.documents import (
    CANONICAL_RULES,
    FIRST_LOAD_RULES,
    REFRESH_RULES,
    DocumentRules,
)
from reelsync.operators.logs import apply_logs
from reelsync.retry import Backoff, SimulatedBackoff
from reelsync.service import SyncService, rebuild_index
from reelsync.settings import load_settings
from reelsync.sinks.bulk_endpoint import RECEIPT_SCHEMA
from reelsync.sinks.cursors import CursorStore, open_cursor_store
from reelsync.sinks.stand_ins import FlakySearchServer
from reelsync.sinks.targets import configured_sender, document_table, search_index
from reelsync.sources.database import Database, DatabaseSettings
from reelsync.sources.polled import TableSource, FlakyTableSource
from reelsync.sources.tables import read_catalog, read_table
from reelsync.workspace import create_empty_df, resolve_work_folder


def bootstrap_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the target using the first-load rules, unless already loaded, and return its contents."""
    work_dir = resolve_work_folder(spark, work_dir)
    target = document_table(spark, work_dir)
    source = TableSource(lambda: read_catalog(spark, data_dir))
    cursor_store = CursorStore(spark, f"{work_dir}/cursors")
    SyncService(spark, source, target, cursor_store, load_rules=FIRST_LOAD_RULES).load()
    return target.read()


def refresh_changed_films(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild and upsert films changed since the saved cursor, and return the written documents."""
    return _refresh(spark, data_dir, work_dir, [FILMS_TABLE], REFRESH_RULES)


def refresh_by_person(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild and upsert films linked to a changed person, including each film's full cast."""
    return _refresh(spark, data_dir, work_dir, [PERSONS.table], REFRESH_RULES)


def refresh_by_genre(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild and upsert films linked to a changed genre."""
    return _refresh(spark, data_dir, work_dir, [GENRES.table], REFRESH_RULES)


def incremental_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild and upsert each affected film once, using the same rules as a full rebuild."""
    return _refresh(spark, data_dir, work_dir, WATCHED_TABLES, CANONICAL_RULES)


def sync_through_outages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Poll once and send the documents, handling outages, throttling and oversized requests.

    Returns each document as sent, with its final status and counts of retryable responses and
    dropped connections. Unless a database and an endpoint are configured, fakes simulate all of
    these failures.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    db_settings = load_settings(spark, "database", DatabaseSettings)
    if db_settings.url:
        source = Database(spark, db_settings)
        backoff_cls = Backoff
    else:
        source = FlakyTableSource(lambda: read_catalog(spark, data_dir))
        backoff_cls = SimulatedBackoff
    sender = replace(configured_sender(spark, FlakySearchServer), keep_commands=True)
    target = search_index(spark, work_dir, load_configured_mapping(spark), sender)
    cursor_store = open_cursor_store(spark, data_dir, work_dir)
    backoff = load_settings(spark, "retry", backoff_cls)
    receipts = SyncService(spark, source, target, cursor_store, backoff=backoff).poll()
    return (
        create_empty_df(spark, RECEIPT_SCHEMA) if receipts is None else receipts
    ).selectExpr(
        "id",
        "substring_index(command, '\\n', -1) AS body",
        "status",
        "busy_answers",
        "dropped",
    )


def rebuild_and_switch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply both change logs, rebuild all documents and switch readers to the new version.

    This picks up changes that polling cannot detect. The old version stays live until the new one
    is complete and validated.
    """
    target = document_table(spark, resolve_work_folder(spark, work_dir))
    changes = read_table(spark, data_dir, "row_changes")
    edits = read_table(spark, data_dir, "silent_edits")
    rebuild_index(target, apply_logs(read_catalog(spark, data_dir), changes, edits))
    return target.read()


def _refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    tables: Sequence[str],
    rules: DocumentRules,
) -> DataFrame:
    work_dir = resolve_work_folder(spark, work_dir)
    target = document_table(spark, work_dir)
    source = TableSource(lambda: read_catalog(spark, data_dir))
    cursor_store = open_cursor_store(spark, data_dir, work_dir)
    written_df = SyncService(
        spark, source, target, cursor_store, refresh_rules=rules
    ).poll(tables)
    return target.read().limit(0) if written_df is None else written_df
