WITH calls AS (
    SELECT job_name, doc
    FROM ${latest_calls}
)
SELECT
    lower(content) AS term,
    count(*) AS occurrences,
    count(DISTINCT job_name) AS calls,
    mean(confidence) AS avg_confidence
FROM ${items}
WHERE item_type = 'pronunciation' AND content <> '' AND confidence IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT job_name) >= 3 AND sum(confidence - 0.7) < 0
