SELECT
    endpoint_id,
    name,
    CASE
        WHEN replaced
            THEN {
                'rate_limits': [{'key': 'endpoint', 'renewal_period': 'minute', 'calls': 0::BIGINT}],
                'usage_tracking': NULL::BOOLEAN,
                'inference_table': NULL::VARCHAR,
                'guardrails': NULL::VARCHAR[]
            }
        ELSE ai_gateway
    END AS ai_gateway,
    replaced
FROM (SELECT *, is_foundation AND NOT approved AND api_error IS NULL AS replaced FROM ${classified_endpoints})
