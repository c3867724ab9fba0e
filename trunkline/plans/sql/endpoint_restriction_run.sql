SELECT
    workspace_id,
    count(*) FILTER (approved AND api_error IS NULL) AS approved_count,
    count(*) FILTER (is_foundation AND NOT approved AND api_error IS NULL) AS restricted_count,
    count(api_error) FILTER (is_foundation) AS error_count
FROM ${classified_endpoints}
GROUP BY ALL
