WITH limits AS (
    SELECT
        endpoint_id,
        list_min(
            [l.calls FOR l IN ai_gateway.rate_limits IF l.key = 'user' AND l.renewal_period = 'minute']
        ) AS user_limit
    FROM serving_endpoints
),
numbered AS (
    SELECT
        endpoint_id,
        requester,
        date_trunc('minute', request_time) AS minute_start,
        row_number() OVER (PARTITION BY endpoint_id, requester, minute_start) AS call_no
    FROM (SELECT DISTINCT * FROM endpoint_calls)
)
SELECT
    endpoint_id,
    requester,
    minute_start,
    user_limit,
    count(*) AS calls,
    count(*) FILTER (call_no > user_limit) AS refused_calls
FROM numbered
JOIN limits USING (endpoint_id)
GROUP BY ALL
HAVING refused_calls > 0
