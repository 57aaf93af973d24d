"""DuckDB reference queries for the jobs in :mod:`reelsync.plans.documents`."""

from reelsync.plans.polling_sql import AFFECTED_FILMS

SHOWN_ROLE_CONDITION = "role IN ('actor', 'writer', 'director')"

_ALL_FLAT_ROWS = """
SELECT f.id AS fw_id, title, description, rating, role, person_key AS id, full_name, name
FROM film_work f
LEFT JOIN (SELECT film_work_id, role, id AS person_key, full_name
           FROM person_film_work LEFT JOIN person ON id = person_id) c ON c.film_work_id = f.id
LEFT JOIN (SELECT film_work_id, name
           FROM genre_film_work LEFT JOIN genre ON id = genre_id) g ON g.film_work_id = f.id
"""

CATALOG_JOIN = f"""
SELECT * FROM ({_ALL_FLAT_ROWS}) WHERE fw_id IN (SELECT film_work_id FROM genre_film_work)
"""

FLAT_ROWS = f"""
SELECT * FROM ({_ALL_FLAT_ROWS})
WHERE fw_id IN (SELECT id FROM ({AFFECTED_FILMS}) WHERE direct OR by_person)
"""


def _sorted_distinct_sql(value: str, condition: str = "true") -> str:
    """Return SQL for a sorted list of distinct values, nulls last; null if no rows match."""
    return (
        f"list_sort(list(DISTINCT {value}) FILTER ({condition}), 'ASC', 'NULLS LAST')"
    )


def _people_list_sql(role: str, person_id: str = "id") -> str:
    people = _sorted_distinct_sql(
        f"{{'id': {person_id}, 'name': full_name}}", f"role = '{role}'"
    )
    return f"coalesce({people}, [])"


def _names(role: str) -> str:
    return _sorted_distinct_sql("full_name", f"role = '{role}'")


def _drop_nulls_sql(list_expr: str) -> str:
    return f"[known FOR known IN coalesce({list_expr}, []) IF known IS NOT NULL]"


FIRST_LOAD_LISTS = f"""
SELECT fw_id AS id, title, description, rating, {_sorted_distinct_sql("name")} AS genre,
       {_people_list_sql("actor", "flat.id")} AS actors, {_names("actor")} AS actors_names,
       {_names("director")} AS director,
       {_people_list_sql("writer", "flat.id")} AS writers, {_names("writer")} AS writers_names
FROM ({_ALL_FLAT_ROWS}) flat
GROUP BY fw_id, title, description, rating
"""

FIRST_LOAD_DOCUMENTS = f"""
SELECT * FROM ({FIRST_LOAD_LISTS}) WHERE id IN (SELECT film_work_id FROM genre_film_work)
"""

REFRESH_DOCUMENTS = f"""
SELECT fw_id AS id, title, description, rating, {_sorted_distinct_sql("name")} AS genre,
       {_people_list_sql("actor", "lowest")} AS actors, coalesce({_names("actor")}, []) AS actors_names,
       coalesce({_names("director")}, []) AS director,
       {_people_list_sql("writer", "lowest")} AS writers, coalesce({_names("writer")}, []) AS writers_names
FROM (SELECT *, min(id) OVER (PARTITION BY fw_id, role, full_name) AS lowest
      FROM ({_ALL_FLAT_ROWS}))
GROUP BY fw_id, title, description, rating
"""

CANONICAL_DOCUMENTS = f"""
SELECT f.id, title, description, rating, {_drop_nulls_sql("genres")} AS genre,
       coalesce(actors, []) AS actors, {_drop_nulls_sql("actors_names")} AS actors_names,
       {_drop_nulls_sql("director")} AS director,
       coalesce(writers, []) AS writers, {_drop_nulls_sql("writers_names")} AS writers_names
FROM film_work f
LEFT JOIN (SELECT film_work_id, {_sorted_distinct_sql("name")} AS genres
           FROM genre_film_work JOIN genre ON id = genre_id GROUP BY ALL) g ON g.film_work_id = f.id
LEFT JOIN (SELECT film_work_id, {_people_list_sql("actor")} AS actors, {_people_list_sql("writer")} AS writers,
                  {_names("actor")} AS actors_names, {_names("writer")} AS writers_names,
                  {_names("director")} AS director
           FROM person_film_work JOIN person ON id = person_id
           GROUP BY film_work_id) c ON c.film_work_id = f.id
"""

VALID_CREDITS = """
SELECT DISTINCT film_work_id, person_id, role, full_name
FROM person_film_work JOIN person p ON p.id = person_id JOIN film_work f ON f.id = film_work_id
"""

NESTED_CHILDREN = f"""
SELECT film_work_id AS id, role || 's' AS path,
       (row_number() OVER (PARTITION BY film_work_id, role ORDER BY person_id) - 1)::INT
       AS child_no,
       person_id AS child_id, full_name AS child_name
FROM ({VALID_CREDITS}) WHERE role IN ('actor', 'writer')
"""

_TOP_FILMS = """
coalesce((list({'id': f.id, 'title': f.title, 'rating': f.rating}
               ORDER BY f.rating DESC NULLS LAST, f.id) FILTER (f.id IS NOT NULL))[:10], [])
"""

PERSON_DOCUMENTS = f"""
SELECT p.id, p.full_name, list_sort(list_distinct(flatten(list(held)))) AS roles,
       count(f.id) AS films,
       count(*) FILTER (list_contains(held, 'actor')) AS acted,
       count(*) FILTER (list_contains(held, 'director')) AS directed,
       count(*) FILTER (list_contains(held, 'writer')) AS wrote,
       {_TOP_FILMS} AS top_films
FROM person p
LEFT JOIN (SELECT person_id, film_work_id, list(role) AS held
           FROM ({VALID_CREDITS}) WHERE {SHOWN_ROLE_CONDITION} GROUP BY ALL) c ON c.person_id = p.id
LEFT JOIN film_work f ON f.id = c.film_work_id
GROUP BY p.id, p.full_name
"""

GENRE_DOCUMENTS = f"""
SELECT g.id, g.name, count(f.id) AS films,
       (SELECT count(DISTINCT person_id)
        FROM ({VALID_CREDITS}) JOIN genre_film_work USING (film_work_id)
        WHERE genre_id = g.id AND {SHOWN_ROLE_CONDITION}) AS persons,
       avg(f.rating) AS mean_rating, {_TOP_FILMS} AS top_films
FROM genre g
LEFT JOIN (SELECT DISTINCT * FROM genre_film_work) l ON l.genre_id = g.id
LEFT JOIN film_work f ON f.id = l.film_work_id
GROUP BY g.id, g.name
"""

_DIFFERING_LISTS = " UNION ALL ".join(
    f"""SELECT id, '{field}', len(loaded.{field})::INT, len(refreshed.{field})::INT
        FROM loaded JOIN refreshed USING (id)
        WHERE loaded.{field} IS DISTINCT FROM refreshed.{field}"""
    for field in (
        "genre",
        "actors",
        "actors_names",
        "director",
        "writers",
        "writers_names",
    )
)

BUILDER_DISAGREEMENTS = f"""
WITH loaded AS ({FIRST_LOAD_DOCUMENTS}), refreshed AS ({REFRESH_DOCUMENTS})
SELECT id, 'document' AS field, NULL::INT AS load_size, NULL::INT AS refresh_size
FROM refreshed ANTI JOIN loaded USING (id)
UNION ALL {_DIFFERING_LISTS}
"""

LINK_AUDIT = f"""
SELECT * FROM (
    SELECT 'person_film_work' AS link_table, film_work_id, person_id AS other_id, role,
           count(*) AS copies, f.id IS NULL AS missing_film, p.id IS NULL AS missing_other,
           role IS NULL OR NOT {SHOWN_ROLE_CONDITION} AS ignored_role
    FROM person_film_work
    LEFT JOIN film_work f ON f.id = film_work_id LEFT JOIN person p ON p.id = person_id
    GROUP BY ALL
    UNION ALL
    SELECT 'genre_film_work', film_work_id, genre_id, NULL, count(*),
           f.id IS NULL, g.id IS NULL, false
    FROM genre_film_work
    LEFT JOIN film_work f ON f.id = film_work_id LEFT JOIN genre g ON g.id = genre_id
    GROUP BY ALL
) WHERE copies > 1 OR missing_film OR missing_other OR ignored_role
"""

CATALOG_GAPS = rf"""
WITH credits AS ({VALID_CREDITS}), watched AS (
    SELECT 'film_work' AS source, id, title AS name, updated_at FROM film_work
    UNION ALL SELECT 'person', * FROM person
    UNION ALL SELECT 'genre', * FROM genre
)
SELECT source, id, 'no_name' AS gap FROM watched
WHERE name IS NULL OR NOT regexp_matches(name, '[\pL\pN]')
UNION ALL SELECT source, id, 'no_updated_at' FROM watched WHERE updated_at IS NULL
UNION ALL SELECT 'film_work', id, 'no_genre_link'
FROM film_work ANTI JOIN genre_film_work ON id = film_work_id
UNION ALL SELECT 'film_work', id, 'no_people'
FROM film_work ANTI JOIN credits ON id = film_work_id AND {SHOWN_ROLE_CONDITION}
UNION ALL SELECT 'person', id, 'unused' FROM person ANTI JOIN credits ON id = person_id
UNION ALL SELECT 'genre', id, 'unused'
FROM genre ANTI JOIN (SELECT genre_id FROM genre_film_work JOIN film_work ON id = film_work_id)
ON id = genre_id
"""
