SELECT
    endpoint_id,
    workspace_id,
    name,
    is_foundation,
    approved,
    ai_gateway IS NOT NULL AS has_gateway,
    CASE WHEN NOT is_foundation THEN 'SKIP' WHEN approved THEN 'KEEP' ELSE 'RESTRICT' END AS action,
    CASE action WHEN 'RESTRICT' THEN 0 END::BIGINT AS new_calls_per_minute,
    NOT is_foundation OR api_error IS NULL AS ok,
    CASE WHEN is_foundation THEN api_error END AS error
FROM ${classified_endpoints}
