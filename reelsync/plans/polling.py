"""Jobs that poll for changes since the saved cursors, without writing any documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsync.catalog import GENRES, PERSONS, RELATIONS, Relation
from reelsync.functions.instants import timestamp_literal
from reelsync.operators import changes
from reelsync.operators.links import union_all
from reelsync.sinks.cursors import open_cursor_store, read_cursors
from reelsync.sources.tables import read_catalog
from reelsync.workspace import resolve_work_folder


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films, persons and genres whose ``updated_at`` is after their table's cursor."""
    return changes.changed_since(
        read_catalog(spark, data_dir), read_cursors(spark, data_dir)
    )


def ordered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed rows in processing order: oldest first per table, in pages of 100."""
    return changes.paginate_changes(changed_rows(spark, data_dir))


def change_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page: the 100 oldest person changes and the 100 oldest genre changes."""
    catalog = read_catalog(spark, data_dir)
    cursors = read_cursors(spark, data_dir)
    return union_all(
        changes.get_next_page(catalog[table], cursors[table]).selectExpr(
            f"'{table}' AS source", "*"
        )
        for table in (relation.table for relation in RELATIONS)
    )


def affected_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films on which a changed person is credited, in any role."""
    return _find_films_affected_by(spark, data_dir, PERSONS)


def affected_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films linked to a changed genre."""
    return _find_films_affected_by(spark, data_dir, GENRES)


def affected_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film to rebuild, with its change sources and queue position."""
    catalog = read_catalog(spark, data_dir)
    cursors = read_cursors(spark, data_dir)
    return changes.rank_oldest_first(changes.find_films_to_rebuild(catalog, cursors))


def filter_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full film rows that a refresh fetches; duplicate keys match only once."""
    catalog = read_catalog(spark, data_dir)
    cursors = read_cursors(spark, data_dir)
    return changes.build_affected_catalog(catalog, cursors).films


def change_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that must be rebuilt for each changed person and genre."""
    return changes.compute_rebuild_costs(
        read_catalog(spark, data_dir), read_cursors(spark, data_dir)
    )


def advance_cursors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Advance each cursor to its table's latest ``updated_at``, save it, and report the change."""
    cursor_store = open_cursor_store(
        spark, data_dir, resolve_work_folder(spark, work_dir)
    )
    old_cursors = cursor_store.read()
    backlogs = changes.get_backlogs(read_catalog(spark, data_dir), old_cursors)
    new_cursors = changes.advance_to_latest(old_cursors, backlogs)
    cursor_store.save(new_cursors)
    row_counts = {table: backlog.rows for table, backlog in backlogs.items()}
    values_sql = ", ".join(
        f"('{table}', {timestamp_literal(old_cursors[table])}, {timestamp_literal(new_cursors[table])}, {row_counts.get(table, 0)}L)"
        for table in old_cursors
    )
    return spark.sql(
        f"VALUES {values_sql} AS moves(source, old_cursor, new_cursor, changed_rows)"
    )


def _find_films_affected_by(
    spark: SparkSession, data_dir: str, relation: Relation
) -> DataFrame:
    cursors = {relation.table: read_cursors(spark, data_dir)[relation.table]}
    films = changes.find_films_to_rebuild(read_catalog(spark, data_dir), cursors)
    return films.select("id", "updated_at")
