"""Drift detection: compare documents across build rules, over time, and with index actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelsync.catalog import (
    FILMS_TABLE,
    NAME_FIELD_ROLES,
    PEOPLE_FIELD_ROLES,
    PERSONS,
    INDEXED_ROLES,
    Catalog,
)
from reelsync.functions.sql import matching_names
from reelsync.mapping import MOVIES_MAPPING
from reelsync.operators import logs
from reelsync.operators.documents import build_documents
from reelsync.operators.links import (
    fan_out,
    resolve_links,
    filter_catalog_by_keys,
    union_all,
)
from reelsync.operators.skew import HotKeys
from reelsync.workspace import materialize


def diff_documents(documents: DataFrame, other_documents: DataFrame) -> DataFrame:
    """Return the ``fields`` that differ for each ``id``, or null if ``other_documents`` lacks it."""

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr("id", f"struct(*) AS {alias}")

    changed_fields_expr = matching_names(
        {
            name: f"own.{name} IS DISTINCT FROM other.{name}"
            for name in sorted(MOVIES_MAPPING.names)
        }
    )
    pairs = pack_as_struct(documents, "own").join(
        pack_as_struct(other_documents, "other"), "id", "left"
    )
    return pairs.selectExpr(
        "id", f"if(other IS NULL, NULL, {changed_fields_expr}) AS fields"
    )


def classify_document_changes(catalog: Catalog, changes: DataFrame) -> DataFrame:
    """Classify each document affected by the change log as ``new``, ``changed`` or ``same``."""
    latest_changes = materialize(logs.latest_changes(changes))
    affected_films = materialize(
        fan_out(catalog, latest_changes.select("source", "id"))
        .select("film_work_id")
        .distinct()
    )
    before = build_documents(filter_catalog_by_keys(catalog, affected_films))
    after = build_documents(
        filter_catalog_by_keys(
            logs.apply_changes(catalog, latest_changes), affected_films
        )
    )
    return diff_documents(after, before).selectExpr(
        "id",
        "CASE WHEN fields IS NULL THEN 'new' WHEN size(fields) > 0 THEN 'changed' ELSE 'same' END"
        " AS outcome",
        "coalesce(fields, array()) AS changed_fields",
    )


def detect_drift_from_edits(indexed_catalog: Catalog, edits: DataFrame) -> DataFrame:
    """Return the indexed documents that are orphaned or stale once untracked edits are applied."""
    latest_edits = materialize(logs.latest_edits(logs.edit_states(edits)))
    affected_films = materialize(
        logs.films_touched_by_edits(indexed_catalog, latest_edits).distinct()
    )
    indexed_docs = build_documents(
        filter_catalog_by_keys(indexed_catalog, affected_films)
    )
    expected_docs = build_documents(
        filter_catalog_by_keys(
            logs.apply_edits(indexed_catalog, latest_edits), affected_films
        )
    )
    drifted = diff_documents(indexed_docs, expected_docs).where(
        "coalesce(array_size(fields) > 0, true)"
    )
    return drifted.selectExpr(
        "id",
        "if(fields IS NULL, 'orphaned', 'stale') AS state",
        "coalesce(fields, array()) AS stale_fields",
    )


def find_rule_disagreements(catalog: Catalog) -> DataFrame:
    """Find where the initial-load and refresh rules produce different documents for a film.

    The rules differ in three ways: whether a film without genre links is dropped, whether a role
    with no credits is null or empty, and whether people with the same name are deduplicated. All
    three can be detected from counts, so no documents are built.
    """
    people = resolve_links(
        catalog.in_roles(*INDEXED_ROLES), PERSONS, keep_dangling=True
    )
    people = HotKeys.of(catalog.credits, "film_work_id").cluster(people).distinct()
    name_counts = people.groupBy("film_work_id", "role", "name").agg(
        expr("count(*) AS bearers")
    )
    size_exprs = {
        field: f"count_if(role = '{role}')" for field, role in NAME_FIELD_ROLES.items()
    }
    size_exprs |= {
        f: f"sum(if(role = '{role}', bearers, 0))"
        for f, role in PEOPLE_FIELD_ROLES.items()
    }
    field_sizes = name_counts.groupBy("film_work_id").agg(
        *(
            expr(f"int({size_expr}) AS {field}")
            for field, size_expr in size_exprs.items()
        )
    )
    films_with_genres = catalog.genre_links.selectExpr(
        "film_work_id", "true AS loaded"
    ).distinct()
    films = catalog.film_keys().join(films_with_genres, "film_work_id", "left")

    def build_mismatch_expr(
        condition: str, field: str, load_size: str = "NULL", refresh_size: str = "NULL"
    ) -> str:
        size_columns = (
            f"int({load_size}) AS load_size, int({refresh_size}) AS refresh_size"
        )
        return f"if({condition}, struct('{field}' AS field, {size_columns}), NULL)"

    mismatch_exprs = [
        build_mismatch_expr("loaded IS NULL", "document"),
        *(
            build_mismatch_expr(f"loaded AND coalesce({f}, 0) = 0", f, refresh_size="0")
            for f in NAME_FIELD_ROLES
        ),
        *(
            build_mismatch_expr(f"loaded AND {f} > {f}_names", f, f, f"{f}_names")
            for f in PEOPLE_FIELD_ROLES
        ),
    ]
    return films.join(field_sizes, "film_work_id", "left").selectExpr(
        "film_work_id AS id",
        f"inline(array_compact(array({', '.join(mismatch_exprs)})))",
    )


def reconcile(films: DataFrame, changes: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the last write time, last send time and sync state of each id in the catalog or index."""

    def to_events(
        df: DataFrame, id_column: str, timestamp_column: str, is_write: bool
    ) -> DataFrame:
        return df.selectExpr(
            f"{id_column} AS id", f"{timestamp_column} AS at", f"{is_write} AS is_write"
        )

    events = union_all(
        [
            to_events(films, "id", "updated_at", True),
            to_events(
                changes.where(f"source = '{FILMS_TABLE}'"), "id", "committed_at", True
            ),
            to_events(actions, "doc_id", "sent_at", False),
        ]
    )
    latest_timestamps = events.groupBy("id").agg(
        expr("bool_or(is_write) AS known"),
        expr("max(if(is_write, at, NULL)) AS written_at"),
        expr("max(if(is_write, NULL, at)) AS sent_at"),
    )
    state_expr = """
        CASE WHEN NOT known THEN 'unknown'
             WHEN sent_at IS NULL THEN 'never_sent'
             WHEN written_at > sent_at THEN 'behind'
             ELSE 'current' END"""
    return latest_timestamps.selectExpr(
        "id", "written_at", "sent_at", f"{state_expr} AS state"
    )
