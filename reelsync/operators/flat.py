"""Denormalized view of the catalog, with one row per combination of film, credit and genre link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelsync.catalog import (
    FILM_CONTENT_COLUMNS,
    GENRES,
    PERSONS,
    INDEXED_ROLES,
    Catalog,
    Relation,
)
from reelsync.functions.sql import is_in
from reelsync.operators.documents import GENRE_ROLE, REFRESH_RULES, format_documents
from reelsync.operators.links import resolve_links
from reelsync.operators.skew import HotKeys, fan_out_join

# ``id`` and ``full_name`` refer to the credited person; ``name`` refers to the genre.
FLAT_COLUMNS = ("fw_id", *FILM_CONTENT_COLUMNS, "role", "id", "full_name", "name")


def flatten(catalog: Catalog, needs_genre_link: bool = False) -> DataFrame:
    """Join each film to every combination of its credits and genre links.

    A film with no credits or no genre links gets nulls for that side, unless ``needs_genre_link``
    is set, which drops films without a genre link. Duplicate links produce duplicate rows.
    """
    credits = _resolve_links_with_null_rows(catalog, PERSONS).withColumnRenamed(
        "name", "full_name"
    )
    if needs_genre_link:
        genres = resolve_links(catalog, GENRES, keep_dangling=True)
    else:
        genres = _resolve_links_with_null_rows(catalog, GENRES)
    credit_hot_keys = HotKeys.of(catalog.credits, "film_work_id")
    genre_hot_keys = HotKeys.of(catalog.genre_links, "film_work_id")
    # Join the film's text columns to its few genre links first, leaving the high fan-out credits last.
    films = catalog.films.selectExpr("id AS film_work_id", *FILM_CONTENT_COLUMNS)
    film_genres = genre_hot_keys.join(genres.drop("id"), films)
    flat_df = fan_out_join(credits, film_genres, credit_hot_keys, genre_hot_keys)
    return flat_df.selectExpr("film_work_id AS fw_id", *FLAT_COLUMNS[1:])


def aggregate_flat_rows(flat_df: DataFrame) -> DataFrame:
    """Aggregate denormalized rows into documents using the refresh rules."""
    person_expr = "struct(role, struct(id, full_name AS name) AS member)"
    genre_expr = (
        f"struct('{GENRE_ROLE}' AS role, struct(string(NULL) AS id, name) AS member)"
    )
    people_expr = (
        f"collect_set({person_expr}) FILTER (WHERE {is_in('role', INDEXED_ROLES)})"
    )
    aggregated = flat_df.groupBy("fw_id").agg(
        expr(f"any_value(struct({', '.join(FILM_CONTENT_COLUMNS)})) AS film"),
        expr(f"concat({people_expr}, collect_set({genre_expr})) AS members"),
    )
    return format_documents(
        aggregated.selectExpr("fw_id AS id", "film.*", "members"), REFRESH_RULES
    )


def _resolve_links_with_null_rows(catalog: Catalog, relation: Relation) -> DataFrame:
    """Return the resolved links, plus a null-padded row for each film without links."""
    linked_films = catalog[relation.link_table].select("film_work_id").distinct()
    unlinked_films = catalog.film_keys().join(linked_films, "film_work_id", "left_anti")
    links = resolve_links(catalog, relation, keep_dangling=True)
    return links.unionByName(unlinked_films, allowMissingColumns=True)
