"""DuckDB reference queries for the jobs in :mod:`reelsync.plans.indexing` that need no stemmer."""

from reelsync.plans.documents_sql import NESTED_CHILDREN

# DuckDB does not apply Unicode's special lowercasing rules for final sigma and dotted I.
_LOWERCASE_TEXT = (
    r"lower(regexp_replace(replace(text, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"
)

_WORDS = rf"""
SELECT id, field, regexp_extract_all({_LOWERCASE_TEXT}, '[\pL\pN_]+(?:[''’]\pL+)*') AS words
FROM (SELECT id, 'title' AS field, title AS text FROM film_work
      UNION ALL SELECT id, 'description', description FROM film_work)
WHERE text IS NOT NULL
"""

TOKENS = f"""
SELECT id, field, unnest(range(len(words)))::INT AS position, unnest(words) AS token FROM ({_WORDS})
"""

TOKENS_WITHOUT_STOP_WORDS = f"""
WITH kept AS (
    SELECT id, field, list(token ORDER BY position) AS tokens,
           list(position ORDER BY position) AS positions
    FROM ({TOKENS}) ANTI JOIN stop_words ON token = word AND lang IN ('en', 'ru')
    GROUP BY id, field
)
SELECT id, field, coalesce(tokens, []) AS tokens, coalesce(positions, []) AS positions,
       (len(words) - coalesce(len(tokens), 0))::INT AS removed
FROM ({_WORDS}) LEFT JOIN kept USING (id, field)
"""

KEYWORD_POSTINGS = f"""
SELECT * FROM (
    SELECT 'id' AS field, id AS value, id FROM film_work
    UNION SELECT 'title.raw', title, id FROM film_work
    UNION SELECT path || '.id', child_id, id FROM ({NESTED_CHILDREN})
    UNION SELECT 'genre', name, f.id
    FROM film_work f JOIN genre_film_work ON film_work_id = f.id JOIN genre g ON genre_id = g.id
) WHERE value IS NOT NULL
"""
