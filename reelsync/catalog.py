"""The film catalog: three tables watched for changes and the two link tables that join them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import DataFrame

from reelsync.functions import ids
from reelsync.functions.sql import is_in

FILM_CONTENT_COLUMNS = ("title", "description", "rating")

# Roles included in documents. A credit with any other role still links a person to a film.
INDEXED_ROLES = ("actor", "director", "writer")

# The credit role that populates each people field and each name field of a document.
PEOPLE_FIELD_ROLES = {"actors": "actor", "writers": "writer"}
NAME_FIELD_ROLES = {
    "actors_names": "actor",
    "director": "director",
    "writers_names": "writer",
}


@dataclass(frozen=True)
class Relation:
    """A table that is joined into film documents through a many-to-many link table."""

    table: str
    name_column: str
    link_table: str
    link_column: str


PERSONS = Relation("person", "full_name", "person_film_work", "person_id")
GENRES = Relation("genre", "name", "genre_film_work", "genre_id")
RELATIONS = (PERSONS, GENRES)

FILMS_TABLE = "film_work"
WATCHED_TABLES = (PERSONS.table, GENRES.table, FILMS_TABLE)
TABLES = (*WATCHED_TABLES, PERSONS.link_table, GENRES.link_table)
_ID_COLUMNS = ("id", "film_work_id", PERSONS.link_column, GENRES.link_column)


class Catalog:
    """The five catalog tables, each loaded lazily on first access.

    Ids are unique and non-null. Link tables may contain duplicates, orphaned rows and nulls.

    ``origin`` is the catalog this one was derived from through filters and edits. Hot keys are
    detected on the origin, so each table and key is profiled once for all derived catalogs.
    """

    def __init__(
        self, open_table: Callable[[str], DataFrame], origin: Catalog | None = None
    ):
        self._open_table = cache(open_table)
        self.origin = origin or self

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    @property
    def films(self) -> DataFrame:
        return self[FILMS_TABLE]

    @property
    def persons(self) -> DataFrame:
        return self[PERSONS.table]

    @property
    def genres(self) -> DataFrame:
        return self[GENRES.table]

    @property
    def credits(self) -> DataFrame:
        return self[PERSONS.link_table]

    @property
    def genre_links(self) -> DataFrame:
        return self[GENRES.link_table]

    @cached_property
    def links(self) -> DataFrame:
        """The union of credits and genre links."""
        return self.credits.unionByName(self.genre_links, allowMissingColumns=True)

    @cached_property
    def packed(self) -> Catalog:
        """This catalog with all ids in the binary encoding of :mod:`reelsync.functions.ids`."""
        origin = None if self.origin is self else self.origin.packed
        return Catalog(lambda table: ids.packed(self[table], *_ID_COLUMNS), origin)

    def having(self, overrides: Mapping[str, DataFrame]) -> Catalog:
        """Return a copy of this catalog with the given tables replaced."""
        return Catalog(
            lambda table: overrides[table] if table in overrides else self[table],
            self.origin,
        )

    def in_roles(self, *roles: str) -> Catalog:
        """Return a copy of this catalog with credits filtered to exact matches on ``roles``."""
        return self.having(
            {PERSONS.link_table: self.credits.where(is_in("role", roles))}
        )

    def film_keys(self) -> DataFrame:
        """Return the film ids, aliased to the join key used by the link tables."""
        return self.films.selectExpr("id AS film_work_id")

    def keys(self, relation: Relation) -> DataFrame:
        """Return a related table's ids, aliased to the join key used by its link table."""
        return self[relation.table].selectExpr(f"id AS {relation.link_column}")
