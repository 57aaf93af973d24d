"""DuckDB reference SQL for the final output of the jobs in :mod:`reelsync.streaming.deliveries`."""

from reelsync.plans.delivery_sql import FAILED_ITEMS

LATEST_VERSIONS = """
SELECT doc_id, action_id, sent_at, body, count(*) OVER (PARTITION BY doc_id) AS versions
FROM (SELECT DISTINCT * FROM bulk_actions)
QUALIFY action_id = max(action_id) OVER (PARTITION BY doc_id)
"""

DEAD_LETTERS = f"""
WITH sent AS (
    SELECT * FROM bulk_actions
    QUALIFY row_number() OVER (PARTITION BY request_id, doc_id ORDER BY action_id DESC) = 1
)
SELECT response_id, item_no, doc_id, status, error_type, action_id, body
FROM ({FAILED_ITEMS}) LEFT JOIN sent USING (request_id, doc_id)
"""

REQUEST_STATUS = """
WITH sent AS (
    SELECT request_id, count(DISTINCT action_id) AS actions, min(sent_at) AS sent_at
    FROM bulk_actions GROUP BY request_id
), attempted AS (
    SELECT request_id, count(DISTINCT response_id) AS attempts,
           min(ended_at) FILTER (http_status = 200) AS answered_at
    FROM bulk_responses GROUP BY request_id
)
SELECT request_id, coalesce(actions, 0) AS actions, coalesce(attempts, 0) AS attempts,
       sent_at, answered_at, epoch_us(answered_at) - epoch_us(sent_at) AS waited_micros,
       CASE WHEN answered_at IS NOT NULL THEN 'answered' WHEN attempts > 0 THEN 'failing'
            ELSE 'silent' END AS state
FROM sent FULL JOIN attempted USING (request_id)
"""
