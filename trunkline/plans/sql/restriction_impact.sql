SELECT
    workspace_id,
    requester,
    count(*) AS calls,
    count(*) FILTER (blocked) AS blocked_calls,
    blocked_calls / calls AS blocked_share,
    count(DISTINCT endpoint_id) FILTER (blocked) AS blocked_endpoints,
    (
        sum(coalesce(input_tokens, 0)::BIGINT + coalesce(output_tokens, 0)) FILTER (blocked)
    )::BIGINT AS blocked_tokens,
    max(request_time) FILTER (blocked) AS last_blocked_time
FROM (SELECT DISTINCT * FROM endpoint_calls)
JOIN (SELECT *, is_foundation AND NOT approved AS blocked FROM ${classified_endpoints}) USING (endpoint_id)
GROUP BY workspace_id, requester
HAVING bool_or(blocked)
