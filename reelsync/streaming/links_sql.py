"""DuckDB reference SQL for the final output of the jobs in :mod:`reelsync.streaming.links`."""

from reelsync.plans.history_sql import apply_change_logs
from reelsync.plans.polling_sql import CHANGED_ROWS

_CURRENT_LINKS = """
SELECT * FROM (
    SELECT 'person' AS source, person_id AS id, film_work_id,
           list(role ORDER BY role NULLS LAST) AS roles
    FROM (SELECT DISTINCT * FROM person_film_work)
    ANTI JOIN (SELECT person_id FROM edits WHERE kind = 'delete_person') USING (person_id)
    GROUP BY person_id, film_work_id
    UNION ALL SELECT DISTINCT 'genre', genre_id, film_work_id, []::VARCHAR[] FROM genre_film_work)
ANTI JOIN (SELECT film_work_id FROM edits WHERE kind = 'delete_film') USING (film_work_id)
WHERE id IS NOT NULL AND film_work_id IS NOT NULL
"""

LINK_INDEX = apply_change_logs(_CURRENT_LINKS, edits="true")

FILMS_OF_CHANGED_MEMBERS = f"""
SELECT film_work_id, count(*) FILTER (source = 'person') AS changed_persons,
       count(*) FILTER (source = 'genre') AS changed_genres, max(updated_at) AS last_updated_at
FROM ({LINK_INDEX}) JOIN ({CHANGED_ROWS}) USING (source, id)
GROUP BY film_work_id
"""
