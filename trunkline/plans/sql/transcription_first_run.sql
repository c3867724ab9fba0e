WITH calls AS (
    SELECT job_name, doc, completion_time AS transcription_timestamp
    FROM ${loadable_jobs}
)
SELECT *
FROM ${call_statistics}
