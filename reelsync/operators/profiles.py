"""Build one search document per person and per genre.

A person or genre can be linked to a large share of all films, so their full film lists are never
collected. Counts are aggregated directly, and only the top-rated films are collected into an array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelsync.catalog import GENRES, PERSONS, INDEXED_ROLES, Catalog
from reelsync.functions.lists import empty_if_null
from reelsync.functions.sql import matching_names
from reelsync.operators.ordering import top_k
from reelsync.operators.skew import HotKeys, skew_join

_ROLE_COUNT_COLUMNS = {"actor": "acted", "director": "directed", "writer": "wrote"}


def build_person_profiles(catalog: Catalog, top_n: int = 10) -> DataFrame:
    """Return each person with their roles, distinct film counts per role and top-rated films."""
    credits = catalog.in_roles(*INDEXED_ROLES).credits.where("person_id IS NOT NULL")
    hot_keys = HotKeys.of(catalog.credits, "film_work_id")
    role_flags = (
        expr(f"bool_or(role = '{role}') AS {name}")
        for role, name in _ROLE_COUNT_COLUMNS.items()
    )
    person_films = (
        hot_keys.cluster(credits).groupBy("film_work_id", "person_id").agg(*role_flags)
    )
    rated_films = hot_keys.join(person_films, _select_film_ratings(catalog))
    film_counts = rated_films.groupBy("person_id").agg(
        expr("count(*) AS films"),
        *(expr(f"count_if({name}) AS {name}") for name in _ROLE_COUNT_COLUMNS.values()),
    )
    summary = film_counts.join(
        _collect_top_films(rated_films, "person_id", top_n), "person_id"
    )
    roles_expr = matching_names(
        {role: f"{name} > 0" for role, name in _ROLE_COUNT_COLUMNS.items()}
    )
    return catalog.persons.join(
        summary.withColumnRenamed("person_id", "id"), "id", "left"
    ).selectExpr(
        "id",
        "full_name",
        f"{roles_expr} AS roles",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("films", *_ROLE_COUNT_COLUMNS.values())
        ),
        f"{empty_if_null('top_films')} AS top_films",
    )


def build_genre_profiles(catalog: Catalog, top_n: int = 10) -> DataFrame:
    """Return each genre with its film and person counts, mean rating and top-rated films."""
    links = skew_join(
        catalog.genre_links, catalog.keys(GENRES), "genre_id", "left_semi"
    )
    links = HotKeys.of(catalog.genre_links, "film_work_id").cluster(links).distinct()
    rated_films = links.join(_select_film_ratings(catalog), "film_work_id")
    film_stats = rated_films.groupBy("genre_id").agg(
        expr("count(*) AS films"), expr("avg(rating) AS mean_rating")
    )

    credits = catalog.in_roles(*INDEXED_ROLES).credits.drop("role")
    valid_credits = skew_join(credits, catalog.keys(PERSONS), "person_id", "left_semi")
    film_genres = rated_films.select("film_work_id", "genre_id")
    person_counts = (
        skew_join(valid_credits, film_genres, "film_work_id", keys_from=credits)
        .groupBy("genre_id")
        .agg(expr("count(DISTINCT person_id) AS persons"))
    )

    summary = film_stats.join(
        _collect_top_films(rated_films, "genre_id", top_n), "genre_id"
    ).join(person_counts, "genre_id", "left")
    return catalog.genres.join(
        summary.withColumnRenamed("genre_id", "id"), "id", "left"
    ).selectExpr(
        "id",
        "name",
        "coalesce(films, 0) AS films",
        "coalesce(persons, 0) AS persons",
        "mean_rating",
        f"{empty_if_null('top_films')} AS top_films",
    )


def _select_film_ratings(catalog: Catalog) -> DataFrame:
    return catalog.films.selectExpr("id AS film_work_id", "title", "rating")


def _collect_top_films(rated_films: DataFrame, group_key: str, top_n: int) -> DataFrame:
    ranked = top_k(
        rated_films, [group_key], "rating DESC NULLS LAST, film_work_id", top_n
    )
    entry_expr = "struct(rank, struct(film_work_id AS id, title, rating) AS film)"
    return ranked.groupBy(group_key).agg(
        expr(f"sort_array(collect_list({entry_expr})).film AS top_films")
    )
