SELECT
    endpoint_id,
    date_trunc('minute', request_time) AS minute_start,
    count(*) AS calls,
    sum(coalesce(input_tokens, 0)::BIGINT + coalesce(output_tokens, 0))::BIGINT AS tokens
FROM (SELECT DISTINCT * FROM endpoint_calls)
WHERE logged_at <= request_time + INTERVAL 10 MINUTE
GROUP BY ALL
