WITH calls AS (
    SELECT job_name, doc
    FROM ${latest_calls}
)
SELECT
    language_code,
    count(DISTINCT job_name) AS calls,
    count(item_no) AS words,
    mean(confidence) AS avg_confidence
FROM (SELECT job_name, doc ->> '$.results.language_code' AS language_code FROM calls)
LEFT JOIN (SELECT * FROM ${items} WHERE item_type = 'pronunciation') USING (job_name)
GROUP BY ALL
