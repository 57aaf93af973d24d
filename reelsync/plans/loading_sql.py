"""DuckDB reference query for the upsert job in :mod:`reelsync.plans.loading`."""

UPSERTED_DOCUMENTS = """
WITH halves AS (
    SELECT *, sent_at >= TIMESTAMPTZ '2024-06-08 00:00:00+00' AS in_batch FROM bulk_actions
)
SELECT doc_id, action_id, sent_at, body,
       CASE WHEN NOT in_batch THEN 'kept'
            WHEN bool_and(in_batch) OVER (PARTITION BY doc_id) THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM halves
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY in_batch DESC, action_id DESC) = 1
"""
