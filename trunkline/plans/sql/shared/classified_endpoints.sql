-- Every endpoint with what the default policy makes of its name.
SELECT
    *,
    coalesce(starts_with(name, 'hosted-'), false) AS is_foundation,
    coalesce(name IN ('hosted-alder-70b', 'hosted-alder-400b', 'hosted-birch-4'), false) AS approved
FROM serving_endpoints
