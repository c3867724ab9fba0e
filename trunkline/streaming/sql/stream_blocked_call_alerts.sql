WITH blocked AS (
    SELECT
        endpoint_id,
        requester,
        request_time,
        request_time > lag(request_time) OVER (
            PARTITION BY endpoint_id, requester ORDER BY request_time
        ) + INTERVAL 5 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM endpoint_calls)
    JOIN ${classified_endpoints} USING (endpoint_id)
    WHERE is_foundation AND NOT approved
)
SELECT
    endpoint_id,
    requester,
    min(request_time) AS first_call,
    max(request_time) AS last_call,
    count(*) AS calls
FROM (
    SELECT
        *,
        count(*) FILTER (after_pause) OVER (
            PARTITION BY endpoint_id, requester ORDER BY request_time
        ) AS spell
    FROM blocked
)
GROUP BY endpoint_id, requester, spell
HAVING count(*) >= 3
