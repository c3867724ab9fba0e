WITH made AS (
    SELECT
        endpoint_id,
        date_trunc('minute', request_time) AS minute_start,
        count(*) OVER (
            PARTITION BY endpoint_id
            ORDER BY epoch_us(request_time)
            RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
        ) AS sliding
    FROM (SELECT DISTINCT * FROM endpoint_calls)
),
loads AS (
    SELECT endpoint_id, list_sort(list(n)) AS loads, max(sliding) AS sliding
    FROM (SELECT endpoint_id, minute_start, count(*) AS n, max(sliding) AS sliding FROM made GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    endpoint_id,
    name,
    coalesce(list_sum(loads), 0)::BIGINT AS calls,
    coalesce(len(loads), 0) AS active_minutes,
    coalesce(loads[(95 * len(loads) + 99) // 100], 0) AS p95_minute_calls,
    coalesce(loads[-1], 0) AS peak_minute_calls,
    coalesce(sliding, 0) AS peak_sliding_calls
FROM ${classified_endpoints}
LEFT JOIN loads USING (endpoint_id)
WHERE approved
