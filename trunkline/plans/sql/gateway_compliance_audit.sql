WITH foundation AS (
    SELECT
        *,
        coalesce(
            len([l FOR l IN ai_gateway.rate_limits IF l.key = 'endpoint' AND l.calls = 0]) > 0, false
        ) AS blocked
    FROM ${classified_endpoints}
    WHERE is_foundation
)
SELECT endpoint_id, 'unapproved_open' AS finding, workspace_id, name
FROM foundation
WHERE NOT approved AND NOT blocked
UNION ALL
SELECT endpoint_id, 'approved_blocked', workspace_id, name
FROM foundation
WHERE approved AND blocked
UNION ALL
SELECT endpoint_id, 'approved_no_gateway', workspace_id, name
FROM foundation
WHERE approved AND ai_gateway IS NULL
UNION ALL
SELECT endpoint_id, 'settings_at_risk', workspace_id, name
FROM foundation
WHERE NOT approved
    AND (
        ai_gateway.usage_tracking OR ai_gateway.inference_table IS NOT NULL OR len(ai_gateway.guardrails) > 0
    )
