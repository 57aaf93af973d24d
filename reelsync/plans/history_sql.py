"""DuckDB reference queries for the jobs in :mod:`reelsync.plans.history`."""

from reelsync.mapping import MOVIES_MAPPING
from reelsync.plans.documents_sql import CANONICAL_DOCUMENTS
from reelsync.plans.polling_sql import touched_films_sql


def apply_change_logs(query: str, changes: str = "true", edits: str = "false") -> str:
    """Wrap ``query`` in CTEs that apply both change logs to the five catalogue tables.

    ``changes`` and ``edits`` are SQL predicates that filter ``row_changes`` and ``silent_edits``.
    """

    def build_entity_cte(table: str, content_columns: str, deleted_ids_sql: str) -> str:
        return f"""{table} AS (
            SELECT * FROM (
                SELECT * FROM main.{table}
                WHERE id NOT IN (SELECT id FROM winners WHERE source = '{table}')
                UNION ALL SELECT id, {content_columns}, updated_at FROM winners WHERE source = '{table}'
            ) ANTI JOIN ({deleted_ids_sql}) deleted(id) USING (id))"""

    def build_link_cte(table: str, kind: str, columns: str) -> str:
        from_clause = f"FROM edits WHERE kind IN ('link_{kind}', 'unlink_{kind}')"
        return f"""{table} AS (
            (SELECT * FROM main.{table} EXCEPT SELECT {columns} {from_clause})
            UNION ALL SELECT {columns} {from_clause}
            GROUP BY {columns} HAVING arg_max(kind, edit_id) = 'link_{kind}')"""

    deleted_films = "SELECT film_work_id FROM edits WHERE kind = 'delete_film'"
    deleted_persons = "SELECT person_id FROM edits WHERE kind = 'delete_person'"
    return f"""
    WITH winners AS (
        SELECT * FROM row_changes WHERE {changes}
        QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY change_id DESC) = 1
    ), edits AS (SELECT * FROM silent_edits WHERE {edits}),
    {build_entity_cte("film_work", "title, description, rating", deleted_films)},
    {build_entity_cte("person", "name", deleted_persons)},
    {build_entity_cte("genre", "name", "SELECT NULL::VARCHAR")},
    {build_link_cte("person_film_work", "person", "film_work_id, person_id, role")},
    {build_link_cte("genre_film_work", "genre", "film_work_id, genre_id")}
    SELECT * FROM ({query})
    """


DOCUMENTS_AFTER_ROW_CHANGES = apply_change_logs(CANONICAL_DOCUMENTS)

DOCUMENTS_AFTER_BOTH_LOGS = apply_change_logs(CANONICAL_DOCUMENTS, edits="true")

_RESTORE_POINT_CONDITION = "committed_at <= TIMESTAMPTZ '2024-06-08 03:00:00+00'"

DOCUMENTS_AS_OF = apply_change_logs(
    CANONICAL_DOCUMENTS, _RESTORE_POINT_CONDITION, _RESTORE_POINT_CONDITION
)

_ENTRIES = """
SELECT 'film_work' AS source, id, title, description, rating, NULL::VARCHAR AS name, updated_at,
       NULL::BIGINT AS change_id, NULL::TIMESTAMPTZ AS committed_at
FROM film_work
UNION ALL SELECT 'person', id, NULL, NULL, NULL, full_name, updated_at, NULL, NULL FROM person
UNION ALL SELECT 'genre', id, NULL, NULL, NULL, name, updated_at, NULL, NULL FROM genre
UNION ALL
SELECT DISTINCT source, id, title, description, rating, NULL, updated_at, change_id, committed_at
FROM row_changes WHERE source = 'film_work'
UNION ALL
SELECT DISTINCT source, id, NULL, NULL, NULL, name, updated_at, change_id, committed_at
FROM row_changes WHERE source IN ('person', 'genre')
"""

MERGED_ROWS = f"""
SELECT * EXCLUDE (committed_at),
       CASE WHEN change_id IS NULL THEN 'kept'
            WHEN bool_or(change_id IS NULL) OVER (PARTITION BY source, id) THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM ({_ENTRIES})
QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY change_id DESC NULLS LAST) = 1
"""

ROW_HISTORY = f"""
WITH marked AS (
    SELECT *, lag(row(title, description, rating, name)) OVER in_order
              IS DISTINCT FROM row(title, description, rating, name) AS starts
    FROM ({_ENTRIES})
    WINDOW in_order AS (PARTITION BY source, id ORDER BY change_id NULLS FIRST)
), versioned AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY source, id ORDER BY change_id NULLS FIRST)::INT
              AS version
    FROM marked
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY source, id, version) - 1 AS idle_writes FROM versioned
)
SELECT source, id, version, change_id, committed_at AS valid_from,
       lead(committed_at) OVER (PARTITION BY source, id ORDER BY version) AS valid_to,
       title, description, rating, name, idle_writes
FROM counted WHERE starts
"""

LATE_CHANGES = """
WITH polled AS (
    SELECT DISTINCT change_id, source, id, updated_at,
           make_timestamptz((epoch_us(committed_at) + 59999999) // 60000000 * 60000000) AS poll_at
    FROM row_changes
), judged AS (
    SELECT change_id, source, id, poll_at,
           epoch_us(poll_at) - 60000000 - epoch_us(updated_at) AS behind_micros
    FROM polled
)
SELECT *, EXISTS (SELECT 1 FROM judged later
                  WHERE later.source = lost.source AND later.id = lost.id
                    AND later.change_id > lost.change_id AND later.behind_micros < 0) AS healed
FROM judged lost WHERE coalesce(behind_micros >= 0, true)
"""

LOOKBACK_COVERAGE = """
WITH marked AS (
    SELECT *, max(updated_at) OVER (PARTITION BY source ORDER BY change_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM (SELECT DISTINCT source, change_id, updated_at FROM row_changes)
)
SELECT source, lookback_seconds, count(*) AS changes, count(*) - count(updated_at) AS undated,
       count(*) FILTER (updated_at <= mark - to_seconds(lookback_seconds)) AS missed
FROM (SELECT *, unnest([0, 1, 60, 3600, 86400]) AS lookback_seconds FROM marked)
GROUP BY source, lookback_seconds
"""

_FIELD_IF_DIFFERENT = ", ".join(
    f"CASE WHEN one.{field} IS DISTINCT FROM other.{field} THEN '{field}' END"
    for field in sorted(MOVIES_MAPPING.names)
)
_DIFFERENT_FIELDS = f"""
CASE WHEN other.id IS NULL THEN [] ELSE [f FOR f IN [{_FIELD_IF_DIFFERENT}] IF f IS NOT NULL] END
"""

DOCUMENT_CHANGES = f"""
SELECT one.id,
       CASE WHEN other.id IS NULL THEN 'new' WHEN len({_DIFFERENT_FIELDS}) > 0 THEN 'changed'
            ELSE 'same' END AS outcome,
       {_DIFFERENT_FIELDS} AS changed_fields
FROM ({DOCUMENTS_AFTER_ROW_CHANGES}) one LEFT JOIN ({CANONICAL_DOCUMENTS}) other USING (id)
WHERE one.id IN (SELECT film_work_id FROM ({touched_films_sql("SELECT source, id FROM row_changes")}))
"""

INDEX_DRIFT = f"""
SELECT one.id, CASE WHEN other.id IS NULL THEN 'orphaned' ELSE 'stale' END AS state,
       {_DIFFERENT_FIELDS} AS stale_fields
FROM ({DOCUMENTS_AFTER_ROW_CHANGES}) one LEFT JOIN ({DOCUMENTS_AFTER_BOTH_LOGS}) other USING (id)
WHERE other.id IS NULL OR len(stale_fields) > 0
"""

INDEX_RECONCILIATION = """
WITH known AS (
    SELECT id, max(updated_at) AS written_at
    FROM (SELECT id, updated_at FROM film_work
          UNION ALL SELECT id, committed_at FROM row_changes WHERE source = 'film_work')
    GROUP BY id
), sent AS (SELECT doc_id, max(sent_at) AS sent_at FROM bulk_actions GROUP BY doc_id)
SELECT coalesce(id, doc_id) AS id, written_at, sent_at,
       CASE WHEN known.id IS NULL THEN 'unknown' WHEN doc_id IS NULL THEN 'never_sent'
            WHEN written_at > sent_at THEN 'behind' ELSE 'current' END AS state
FROM known FULL JOIN sent ON id = doc_id
"""
