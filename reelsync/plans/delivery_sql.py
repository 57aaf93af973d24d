"""DuckDB reference queries for the expected output of :mod:`reelsync.plans.delivery` jobs."""

_ITEMS = """
SELECT response_id, item_no::INT AS item_no, request_id, item ->> '$.index._id' AS doc_id,
       try_cast(item ->> '$.index.status' AS INT) AS status,
       item ->> '$.index.error.type' AS error_type, item ->> '$.index.error.reason' AS reason,
       coalesce(json_type(item, '$.index.error'), 'NULL') <> 'NULL' AS failed
FROM (SELECT *, unnest(items) AS item, unnest(range(len(items))) AS item_no
      FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.items[*]') AS items
            FROM (SELECT DISTINCT * FROM bulk_responses)))
"""

FAILED_ITEMS = f"SELECT * EXCLUDE (failed) FROM ({_ITEMS}) WHERE failed"

UNREADABLE_RESPONSES = """
SELECT DISTINCT response_id, request_id, http_status,
       CASE WHEN body IS NULL THEN 'no_body'
            WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            ELSE 'no_items' END AS problem,
       strlen(body) AS body_bytes
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM bulk_responses)
WHERE json_type(parsed, '$.items') IS DISTINCT FROM 'ARRAY'
"""

RESEND_QUEUE = f"""
WITH newest AS (
    SELECT * FROM bulk_actions
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY action_id DESC) = 1
)
SELECT doc_id, action_id, request_id, body,
       CASE WHEN count(item_no) > 0 THEN 'rejected' ELSE 'unanswered' END AS state,
       last(error_type ORDER BY response_id, item_no) AS error_type,
       (SELECT count(DISTINCT response_id) FROM bulk_responses r
        WHERE r.request_id = newest.request_id) AS attempts
FROM newest LEFT JOIN ({_ITEMS}) USING (request_id, doc_id)
GROUP BY doc_id, action_id, request_id, body
HAVING count(*) FILTER (NOT failed) = 0
"""

OUTAGE_SPELLS = """
WITH attempts AS (
    SELECT DISTINCT response_id, request_id, ended_at, http_status IS DISTINCT FROM 200 AS failed
    FROM bulk_responses
), runs AS (
    SELECT *, lead(ended_at) OVER (ORDER BY ended_at, response_id) AS next_at,
           row_number() OVER (ORDER BY ended_at, response_id)
           - row_number() OVER (PARTITION BY failed ORDER BY ended_at, response_id) AS run
    FROM attempts
)
SELECT first(response_id ORDER BY ended_at, response_id) AS first_response_id,
       min(ended_at) AS started_at, max(ended_at) AS last_failed_at,
       last(next_at ORDER BY ended_at, response_id) AS recovered_at,
       count(*) AS attempts, count(DISTINCT request_id) AS requests
FROM runs WHERE failed GROUP BY run
"""
