"""Joins through the link tables, from films to their persons and genres and in reverse."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from reelsync.catalog import FILMS_TABLE, RELATIONS, WATCHED_TABLES, Catalog, Relation
from reelsync.operators.sifting import filter_possible_matches
from reelsync.operators.skew import fits_broadcast, skew_join
from reelsync.workspace import Materialize, materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def resolve_links(
    catalog: Catalog, relation: Relation, keep_dangling: bool = False
) -> DataFrame:
    """Join links to the ``id`` and ``name`` they reference; both are null for a dangling link."""
    links = catalog[relation.link_table]
    targets = catalog[relation.table].selectExpr(
        f"id AS {relation.link_column}", "id", f"{relation.name_column} AS name"
    )
    join_type = "left" if keep_dangling else "inner"
    joined = skew_join(
        links,
        targets,
        relation.link_column,
        join_type,
        _get_origin_links(catalog, relation),
    )
    return joined.drop(relation.link_column)


def filter_to_existing_films(
    catalog: Catalog, relation: Relation, links: DataFrame
) -> DataFrame:
    """Keep the rows whose film exists. ``links`` must derive from the relation's link table."""
    origin_links = _get_origin_links(catalog, relation)
    return skew_join(
        links, catalog.film_keys(), "film_work_id", "left_semi", keys_from=origin_links
    )


def get_valid_links(catalog: Catalog, relation: Relation) -> DataFrame:
    """Return the links whose film and target both exist, including duplicates."""
    links = catalog[relation.link_table]
    matched_links = skew_join(
        links, catalog.keys(relation), relation.link_column, "left_semi"
    )
    return filter_to_existing_films(catalog, relation, matched_links)


def fan_out(
    catalog: Catalog, changed_rows: DataFrame, sources: Iterable[str] = WATCHED_TABLES
) -> DataFrame:
    """Repeat each changed row for every film it affects, adding that film's ``film_work_id``.

    ``changed_rows`` must have ``source`` and ``id``, with few rows per source and id; other columns
    are passed through. A film row maps to itself, and a person or genre row maps to a film once
    per link, in any role. The film need not exist.
    """
    sources = set(sources)
    dfs = []
    if FILMS_TABLE in sources:
        dfs.append(
            changed_rows.where(f"source = '{FILMS_TABLE}'").selectExpr(
                "*", "id AS film_work_id"
            )
        )
    for relation in RELATIONS:
        if relation.table in sources:
            link_table = catalog[relation.link_table]
            join_key = relation.link_column
            links = link_table.where("film_work_id IS NOT NULL").select(
                join_key, "film_work_id"
            )
            source_changes = changed_rows.where(
                f"source = '{relation.table}'"
            ).selectExpr("*", f"id AS {join_key}")
            links = filter_possible_matches(links, source_changes, [join_key])
            dfs.append(
                skew_join(
                    links,
                    source_changes,
                    join_key,
                    "inner",
                    _get_origin_links(catalog, relation),
                ).drop(join_key)
            )
    return union_all(dfs)


def filter_catalog_by_films(
    catalog: Catalog,
    affected_films: DataFrame,
    materialize_fn: Materialize = materialize,
) -> Catalog:
    """Filter the catalog to the films in ``affected_films.film_work_id``.

    The ids are materialized first so that their size is known. If they are small enough to
    broadcast, the large tables are filtered at the scan without a shuffle. Otherwise only the
    candidate matches are shuffled.
    """
    return filter_catalog_by_keys(
        catalog,
        materialize_fn(affected_films.select("film_work_id").distinct()),
        materialize_fn,
    )


def filter_catalog_by_keys(
    catalog: Catalog, film_keys: DataFrame, materialize_fn: Materialize = materialize
) -> Catalog:
    """Like :func:`filter_catalog_by_films`, for keys that are already distinct and materialized."""
    ids = film_keys.toDF("id")
    tables = {
        FILMS_TABLE: filter_possible_matches(catalog.films, ids, ["id"]).join(
            ids, "id", "left_semi"
        )
    }
    for relation in RELATIONS:
        links = catalog[relation.link_table]
        targets = catalog[relation.table]
        links = filter_possible_matches(links, film_keys, ["film_work_id"])
        links = skew_join(
            links,
            film_keys,
            "film_work_id",
            "left_semi",
            _get_origin_links(catalog, relation),
        )
        if fits_broadcast(film_keys) and not fits_broadcast(targets):
            links = materialize_fn(links)
            target_ids = links.selectExpr(f"{relation.link_column} AS id")
            if fits_broadcast(target_ids):
                tables[relation.table] = targets.join(target_ids, "id", "left_semi")
        tables[relation.link_table] = links
    return catalog.having(tables)


def _get_origin_links(catalog: Catalog, relation: Relation) -> DataFrame:
    return catalog.origin[relation.link_table]
