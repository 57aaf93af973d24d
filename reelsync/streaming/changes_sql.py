"""DuckDB reference SQL for the final output of the jobs in :mod:`reelsync.streaming.changes`."""

from reelsync.plans.polling_sql import touched_films_sql

_DISTINCT_CHANGES = (
    "SELECT DISTINCT change_id, committed_at, source, id, updated_at FROM row_changes"
)

REBUILD_QUEUE = f"""
SELECT film_work_id AS id,
       count(*) FILTER (source = 'film_work') AS film_changes,
       count(*) FILTER (source = 'person') AS person_changes,
       count(*) FILTER (source = 'genre') AS genre_changes,
       min(committed_at) AS first_committed_at, max(change_id) AS last_change_id
FROM ({touched_films_sql(_DISTINCT_CHANGES)})
GROUP BY film_work_id
"""

EDIT_BURSTS = f"""
WITH paused AS (
    SELECT *, lag(committed_at) OVER (PARTITION BY source, id ORDER BY committed_at)
              < committed_at - INTERVAL 5 MINUTE AS after_pause
    FROM ({_DISTINCT_CHANGES})
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY source, id ORDER BY committed_at)
              AS burst
    FROM paused
)
SELECT source, id, min(committed_at) AS started_at, max(committed_at) AS ended_at,
       count(*) AS changes, max(change_id) AS last_change_id
FROM numbered GROUP BY source, id, burst
"""

HOURLY_CHANGE_RATES = f"""
SELECT source, make_timestamptz(epoch_us(committed_at) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS changes, count(DISTINCT id) AS changed_rows,
       count(*) FILTER (updated_at IS NULL) AS undated,
       max(epoch_us(committed_at) - epoch_us(updated_at)) AS max_lag_micros
FROM ({_DISTINCT_CHANGES}) GROUP BY ALL
"""
