WITH calls AS (
    SELECT job_name, doc
    FROM ${latest_calls}
)
SELECT *
FROM ${segment_texts}
