"""Change detection by polling for rows whose ``updated_at`` is later than their table's cursor."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_micros

from reelsync.catalog import FILMS_TABLE, GENRES, PERSONS, RELATIONS, Catalog
from reelsync.functions.instants import from_micros, timestamp_literal
from reelsync.functions.sql import quoted
from reelsync.operators.links import fan_out, filter_catalog_by_films, union_all
from reelsync.operators.ordering import OrderedRows
from reelsync.operators.skew import skew_join
from reelsync.workspace import Materialize, materialize

# Maps each polled table to its high-water mark, or None if it has never been read.
Cursors = Mapping[str, datetime | None]

PAGE_SIZE = 100


@dataclass(frozen=True)
class Backlog:
    """The number of pending rows after a table's cursor, and their latest timestamp."""

    rows: int
    newest: datetime


def after_cursor_condition(cursor: datetime | None) -> str:
    """Build the predicate for changed rows. It excludes null timestamps and the cursor itself."""
    return (
        "updated_at IS NOT NULL"
        if cursor is None
        else f"updated_at > {timestamp_literal(cursor)}"
    )


def changed_since(catalog: Catalog, cursors: Cursors) -> DataFrame:
    """Return ``(source, id, updated_at)`` for changed rows, pushing the predicate down to scans."""
    return union_all(
        catalog[table]
        .where(after_cursor_condition(cursor))
        .selectExpr(f"'{table}' AS source", "id", "updated_at")
        for table, cursor in cursors.items()
    )


def get_backlogs(catalog: Catalog, cursors: Cursors) -> dict[str, Backlog]:
    """Return the backlog of each polled table with pending changes."""
    return summarize_backlogs(changed_since(catalog, cursors))


def summarize_backlogs(changes: DataFrame) -> dict[str, Backlog]:
    """Aggregate the output of :func:`changed_since` into one backlog per table with changes."""
    table_stats = changes.groupBy("source").agg(
        F.count("*"), unix_micros(F.max("updated_at"))
    )
    return {
        table: Backlog(count, from_micros(latest))
        for table, count, latest in table_stats.collect()
    }


def advance_to_latest(cursors: Cursors, backlogs: Mapping[str, Backlog]) -> Cursors:
    """Advance the cursors to the latest timestamps read, never using wall-clock time."""
    advanced = {
        table: max(backlog.newest, cursors.get(table) or backlog.newest)
        for table, backlog in backlogs.items()
    }
    return {**cursors, **advanced}


def paginate_changes(changes: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign each change a ``position`` and ``page`` within its source, oldest first."""
    numbered = OrderedRows.of(changes, ["source"], ["updated_at", "id"]).numbered(
        "earlier"
    )
    return numbered.selectExpr(
        *changes.columns,
        "earlier + 1 AS position",
        f"earlier div {page_size} + 1 AS page",
    )


def get_next_page(
    table: DataFrame,
    after: datetime | None,
    after_id: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the ``page_size`` oldest changes, with their ``position`` in the page.

    Uses keyset pagination: pass the last row's timestamp and id to get the next page, so that rows
    sharing that timestamp are neither skipped nor repeated.
    """
    condition = after_cursor_condition(after)
    if after_id is not None:
        condition += (
            f" OR (updated_at = {timestamp_literal(after)} AND id > {quoted(after_id)})"
        )
    oldest = table.where(condition).orderBy("updated_at", "id").limit(page_size)
    page = oldest.selectExpr("sort_array(collect_list(struct(updated_at, id))) AS page")
    return page.selectExpr("posexplode(page)").selectExpr(
        "col.id", "col.updated_at", "pos + 1 AS position"
    )


def build_affected_catalog(
    catalog: Catalog, cursors: Cursors, materialize_fn: Materialize = materialize
) -> Catalog:
    """Filter the catalogue to the films affected by changes, including their casts."""
    return filter_catalog_by_films(
        catalog,
        fan_out(catalog, changed_since(catalog, cursors), cursors),
        materialize_fn,
    )


def find_films_to_rebuild(catalog: Catalog, cursors: Cursors) -> DataFrame:
    """Return one row per existing film affected by a change, with a flag for each cause."""
    causes = (
        fan_out(catalog, changed_since(catalog, cursors), cursors)
        .groupBy(expr("film_work_id AS id"))
        .agg(
            expr(f"bool_or(source = '{FILMS_TABLE}') AS direct"),
            expr(f"bool_or(source = '{PERSONS.table}') AS by_person"),
            expr(f"bool_or(source = '{GENRES.table}') AS by_genre"),
        )
    )
    return catalog.films.select("id", "updated_at").join(causes, "id")


def rank_oldest_first(films: DataFrame) -> DataFrame:
    """Assign films a one-based ``position`` ordered by their own ``updated_at``, nulls last."""
    sort_keys = ["updated_at IS NULL", "updated_at", "id"]
    numbered = OrderedRows.of(films, [], sort_keys).numbered("earlier")
    return numbered.selectExpr(*films.columns, "earlier + 1 AS position")


def compute_rebuild_costs(catalog: Catalog, cursors: Cursors) -> DataFrame:
    """Count each changed person's and genre's films, and those that it alone makes stale."""
    affected = fan_out(
        catalog, changed_since(catalog, cursors).drop("updated_at"), cursors
    )
    affected = skew_join(
        materialize(affected.distinct()),
        catalog.film_keys(),
        "film_work_id",
        "left_semi",
    )
    sole_causes = (
        affected.groupBy("film_work_id")
        .agg(expr("count(*) AS causes"), expr("min(struct(source, id)) AS cause"))
        .where("causes = 1")
        .selectExpr("cause.source", "cause.id", "true AS sole")
    )
    counts = (
        affected.selectExpr("source", "id", "false AS sole")
        .unionByName(sole_causes)
        .groupBy("source", "id")
        .agg(expr("count_if(NOT sole) AS films"), expr("count_if(sole) AS sole_films"))
    )
    changed_entities = union_all(
        catalog[relation.table]
        .where(after_cursor_condition(cursors[relation.table]))
        .selectExpr(
            f"'{relation.table}' AS source", "id", f"{relation.name_column} AS name"
        )
        for relation in RELATIONS
    )
    return changed_entities.join(counts, ["source", "id"], "left").fillna(
        0, ["films", "sole_films"]
    )
