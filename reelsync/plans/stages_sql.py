"""DuckDB reference queries for the jobs in :mod:`reelsync.plans.stages`."""

from reelsync.plans.documents_sql import (
    FIRST_LOAD_DOCUMENTS,
    FIRST_LOAD_LISTS,
    SHOWN_ROLE_CONDITION,
)

FILM_COLUMNS = "SELECT id AS fw_id, title, description, rating FROM film_work"

SHOWN_CREDITS = f"SELECT * FROM person_film_work WHERE {SHOWN_ROLE_CONDITION}"

GENRE_LISTS = f"SELECT id, genre FROM ({FIRST_LOAD_DOCUMENTS})"

NAME_LISTS = f"""
SELECT id, actors_names, director, writers_names FROM ({FIRST_LOAD_LISTS})
WHERE coalesce(actors_names, director, writers_names) IS NOT NULL
"""

PEOPLE_LISTS_OR_EMPTY = f"SELECT id, actors, writers FROM ({FIRST_LOAD_LISTS})"

PEOPLE_LISTS = f"""
SELECT id, nullif(actors, []) AS actors, nullif(writers, []) AS writers
FROM ({PEOPLE_LISTS_OR_EMPTY}) WHERE len(actors) + len(writers) > 0
"""
