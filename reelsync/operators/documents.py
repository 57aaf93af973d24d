"""Denormalisation of the catalogue into one nested document per film.

Credits and genre links are unioned and aggregated once, so the cost per film is the sum of its link
counts rather than their product. Film text is joined only afterwards, and ids are shuffled packed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelsync.catalog import (
    GENRES,
    NAME_FIELD_ROLES,
    PEOPLE_FIELD_ROLES,
    PERSONS,
    INDEXED_ROLES,
    Catalog,
)
from reelsync.functions import ids, lists
from reelsync.mapping import MOVIES_MAPPING
from reelsync.operators.links import resolve_links
from reelsync.operators.skew import HotKeys

# Genres are aggregated together with people, as members with a dedicated role.
GENRE_ROLE = "genre"


@dataclass(frozen=True)
class DocumentRules:
    """Rules for converting a film's members into array fields.

    Each callable takes a SQL expression for the members and returns one for the output array.
    """

    keep_dangling: bool
    needs_genre_link: bool
    people: Callable[[str], str]
    names: Callable[[str], str]
    genres: Callable[[str], str]


# All films. Dangling links are ignored, name arrays contain no nulls, and arrays are never null.
CANONICAL_RULES = DocumentRules(
    keep_dangling=False,
    needs_genre_link=False,
    people=lambda members: f"sort_array({members})",
    names=lists.known_names,
    genres=lists.known_names,
)

# Only films with a genre link. Dangling links become nulls; a role with no members has null names.
FIRST_LOAD_RULES = DocumentRules(
    keep_dangling=True,
    needs_genre_link=True,
    people=lists.by_id,
    names=lambda members: lists.null_if_empty(lists.all_names(members)),
    genres=lists.all_names,
)

# All films. Dangling links become nulls, people are deduplicated by name, and a film with no
# genres gets [null].
REFRESH_RULES = DocumentRules(
    keep_dangling=True,
    needs_genre_link=False,
    people=lambda members: lists.by_id(lists.deduplicate_by_name(members)),
    names=lists.all_names,
    genres=lambda members: f"if(size({members}) > 0, {lists.all_names(members)}, array(NULL))",
)


def build_documents(
    catalog: Catalog,
    rules: DocumentRules = CANONICAL_RULES,
    members: DataFrame | None = None,
    extras: DataFrame | None = None,
) -> DataFrame:
    """Build one document per film, with the fields of the index mapping.

    Pass ``members`` to reuse a precomputed :func:`get_film_members` result for ``catalog.packed``.
    ``extras`` supplies additional fields and must have at most one row per packed film ``id``.
    """
    catalog = catalog.packed
    if members is None:
        members = get_film_members(catalog, rules.keep_dangling)
    members_by_film = collect_members(catalog, members)
    if rules.needs_genre_link:
        films = catalog.films.join(members_by_film.where("has_genre_link"), "id")
    else:
        films = catalog.films.join(members_by_film, "id", "left")
    if extras is not None:
        films = films.join(extras, "id", "left")
    extra_columns = [] if extras is None else extras.drop("id").columns
    member_expr = f"struct({ids.unpack('held.member.id')} AS id, held.member.name AS name) AS member"
    unpacked_members = expr(
        f"transform(members, held -> struct(held.role AS role, {member_expr}))"
    )
    return format_documents(
        ids.unpack_ids(films, "id").withColumn("members", unpacked_members),
        rules,
        *extra_columns,
    )


def collect_members(
    catalog: Catalog, members: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Aggregate :func:`get_film_members`-style rows into ``(id, members, has_genre_link)``."""
    links = catalog.origin.links if keys_from is None else keys_from
    hot_keys = HotKeys.of(catalog.links, "film_work_id", links)
    if hot_keys.slices:
        # A hot key may refer to a missing film; avoid collecting members that no document uses.
        members = hot_keys.join(members, catalog.film_keys(), "left_semi")
    # Collecting one set and splitting it by role later is about twice as fast as one set per role.
    return (
        hot_keys.cluster(members)
        .groupBy(expr("film_work_id AS id"))
        .agg(
            expr("collect_set(struct(role, struct(id, name) AS member)) AS members"),
            expr(f"bool_or(role = '{GENRE_ROLE}') AS has_genre_link"),
        )
        # Both sides are already partitioned by film; a broadcast would only serialise the work.
        .hint("merge")
    )


def get_film_members(catalog: Catalog, keep_dangling: bool = False) -> DataFrame:
    """Return ``(film_work_id, role, id, name)`` for each indexed credit and each genre link."""
    indexed_catalog = catalog.in_roles(*INDEXED_ROLES)
    people = resolve_links(indexed_catalog, PERSONS, keep_dangling)
    genres = resolve_links(indexed_catalog, GENRES, keep_dangling)
    members = people.unionByName(genres.selectExpr("*", f"'{GENRE_ROLE}' AS role"))
    return members.where("film_work_id IS NOT NULL")


def members_with_role(role: str) -> str:
    """Return SQL selecting the ``(id, name)`` of a film's ``members`` with the given role."""
    return lists.empty_if_null(f"filter(members, held -> held.role = '{role}').member")


def format_documents(
    films: DataFrame, rules: DocumentRules, *extra_columns: str
) -> DataFrame:
    """Build documents from films with a ``members`` array of distinct ``(role, (id, name))``."""
    field_exprs = {
        "genre": rules.genres(members_with_role(GENRE_ROLE)),
        **{
            name: rules.people(members_with_role(role))
            for name, role in PEOPLE_FIELD_ROLES.items()
        },
        **{
            name: rules.names(members_with_role(role))
            for name, role in NAME_FIELD_ROLES.items()
        },
    }
    select_exprs = (
        f"{field_exprs.get(name, name)} AS {name}" for name in MOVIES_MAPPING.names
    )
    return films.selectExpr(*select_exprs, *extra_columns)
