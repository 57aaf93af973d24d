"""DuckDB reference queries for the jobs in :mod:`reelsync.plans.search` that need no stemmer."""

LISTINGS = """
WITH shelved AS (
    SELECT f.id, title, rating, list(g.name) AS genres
    FROM film_work f
    LEFT JOIN genre_film_work ON film_work_id = f.id LEFT JOIN genre g ON genre_id = g.id
    GROUP BY ALL
)
SELECT case_id, id,
       (row_number() OVER (PARTITION BY case_id
                           ORDER BY rating DESC NULLS LAST, title NULLS LAST, id))::INT AS rank,
       title, rating, count(*) OVER (PARTITION BY case_id) AS total
FROM search_cases c JOIN shelved
  ON (c.genre IS NULL OR list_contains(genres, c.genre))
 AND (min_rating IS NULL OR rating >= min_rating)
WHERE kind = 'listing'
QUALIFY rank <= 50
"""
