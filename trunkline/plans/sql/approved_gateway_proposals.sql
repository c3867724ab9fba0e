WITH windows AS (
    SELECT
        endpoint_id,
        count(*) OVER (
            PARTITION BY endpoint_id
            ORDER BY epoch_us(request_time)
            RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
        ) AS calls
    FROM (SELECT DISTINCT * FROM endpoint_calls)
),
peaks AS (
    SELECT endpoint_id, name, coalesce(max(calls), 0) AS peak_sliding_calls
    FROM ${classified_endpoints}
    LEFT JOIN windows USING (endpoint_id)
    WHERE approved AND ai_gateway IS NULL
    GROUP BY ALL
)
SELECT
    *,
    {
        'rate_limits': [
            {
                'key': 'endpoint',
                'renewal_period': 'minute',
                'calls': greatest((3 * peak_sliding_calls + 1) // 2, 10)
            }
        ],
        'usage_tracking': true,
        'inference_table': NULL::VARCHAR,
        'guardrails': NULL::VARCHAR[]
    } AS ai_gateway
FROM peaks
