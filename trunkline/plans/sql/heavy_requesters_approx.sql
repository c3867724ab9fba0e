SELECT
    requester,
    count(*) AS estimated_calls,
    (sum(count(*)) OVER ())::BIGINT AS total_calls
FROM (SELECT DISTINCT * FROM endpoint_calls WHERE requester IS NOT NULL)
GROUP BY requester
QUALIFY estimated_calls * 100 >= total_calls
