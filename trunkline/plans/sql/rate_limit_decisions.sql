WITH limits AS (
    SELECT
        endpoint_id,
        CASE
            WHEN is_foundation AND NOT approved THEN 0
            ELSE list_min(
                [
                    l.calls FOR l IN ai_gateway.rate_limits IF l.key = 'endpoint'
                        AND l.renewal_period = 'minute'
                ]
            )
        END AS call_limit
    FROM ${classified_endpoints}
)
SELECT
    request_id,
    endpoint_id,
    date_trunc('minute', request_time) AS minute_start,
    row_number() OVER (PARTITION BY endpoint_id, minute_start ORDER BY request_time, request_id) AS call_no,
    call_limit,
    coalesce(call_no <= call_limit, true) AS allowed
FROM (SELECT DISTINCT * FROM endpoint_calls)
LEFT JOIN limits USING (endpoint_id)
