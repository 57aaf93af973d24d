"""DuckDB reference queries for the jobs in :mod:`reelsync.plans.polling`."""

CHANGED_ROWS = """
SELECT source, id, updated_at
FROM (SELECT 'film_work' AS source, id, updated_at FROM film_work
      UNION ALL SELECT 'person', id, updated_at FROM person
      UNION ALL SELECT 'genre', id, updated_at FROM genre)
LEFT JOIN sync_state USING (source)
WHERE updated_at > synced_to OR (synced_to IS NULL AND updated_at IS NOT NULL)
"""

ORDERED_CHANGES = f"""
SELECT *, row_number() OVER (PARTITION BY source ORDER BY updated_at, id) AS position,
       (position + 99) // 100 AS page
FROM ({CHANGED_ROWS})
"""

CHANGE_PAGE = f"""
SELECT source, id, updated_at, position::INT AS position
FROM ({ORDERED_CHANGES})
WHERE page = 1 AND source <> 'film_work'
"""


def touched_films_sql(changes_sql: str) -> str:
    """Return SQL that pairs each distinct row of ``changes_sql`` with the films it affects.

    ``changes_sql`` must select ``source`` and ``id``.
    """
    return f"""
    SELECT c.*, c.id AS film_work_id FROM ({changes_sql}) c WHERE source = 'film_work'
    UNION
    SELECT c.*, l.film_work_id FROM ({changes_sql}) c JOIN person_film_work l ON l.person_id = c.id
    WHERE source = 'person' AND l.film_work_id IS NOT NULL
    UNION
    SELECT c.*, l.film_work_id FROM ({changes_sql}) c JOIN genre_film_work l ON l.genre_id = c.id
    WHERE source = 'genre' AND l.film_work_id IS NOT NULL
    """


AFFECTED_FILMS = f"""
SELECT f.id, f.updated_at,
       bool_or(source = 'film_work') AS direct,
       bool_or(source = 'person') AS by_person,
       bool_or(source = 'genre') AS by_genre,
       row_number() OVER (ORDER BY f.updated_at NULLS LAST, f.id) AS position
FROM film_work f JOIN ({touched_films_sql(CHANGED_ROWS)}) t ON t.film_work_id = f.id
GROUP BY f.id, f.updated_at
"""

AFFECTED_BY_PERSON = f"SELECT id, updated_at FROM ({AFFECTED_FILMS}) WHERE by_person"

AFFECTED_BY_GENRE = f"SELECT id, updated_at FROM ({AFFECTED_FILMS}) WHERE by_genre"

AFFECTED_FILM_ROWS = f"SELECT * FROM film_work SEMI JOIN ({AFFECTED_FILMS}) USING (id)"

CHANGE_FANOUT = f"""
WITH causes AS (
    SELECT *, count(*) OVER (PARTITION BY film_work_id) AS rivals
    FROM ({touched_films_sql(CHANGED_ROWS)})
    WHERE film_work_id IN (SELECT id FROM film_work)
), named AS (
    SELECT 'person' AS source, id, full_name AS name FROM person
    UNION ALL SELECT 'genre', id, name FROM genre
)
SELECT source, id, name, count(film_work_id) AS films, count(*) FILTER (rivals = 1) AS sole_films
FROM named JOIN ({CHANGED_ROWS}) USING (source, id) LEFT JOIN causes USING (source, id)
GROUP BY ALL
"""

CURSOR_MOVES = f"""
SELECT source, synced_to AS old_cursor, coalesce(max(updated_at), synced_to) AS new_cursor,
       count(id) AS changed_rows
FROM (VALUES ('film_work'), ('person'), ('genre')) watched(source)
LEFT JOIN sync_state USING (source) LEFT JOIN ({CHANGED_ROWS}) USING (source)
GROUP BY source, synced_to
"""
