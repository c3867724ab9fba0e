SELECT
    endpoint_id,
    minute_start,
    count(*) FILTER (admitted) AS admitted_calls,
    count(*) FILTER (NOT admitted) AS refused_calls,
    sum(if(admitted, tokens, 0))::BIGINT AS admitted_tokens,
    sum(if(admitted, 0, tokens))::BIGINT AS refused_tokens
FROM (
    SELECT
        endpoint_id,
        date_trunc('minute', request_time) AS minute_start,
        if(input_tokens > 0, input_tokens, 0)::BIGINT + if(output_tokens > 0, output_tokens, 0) AS tokens,
        coalesce(
            sum(tokens) OVER (
                PARTITION BY endpoint_id, minute_start
                ORDER BY request_time, request_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ),
            0
        ) < if(approved, 10000, 0) AS admitted
    FROM (SELECT DISTINCT * FROM endpoint_calls)
    JOIN ${classified_endpoints} USING (endpoint_id)
    WHERE is_foundation
)
GROUP BY ALL
