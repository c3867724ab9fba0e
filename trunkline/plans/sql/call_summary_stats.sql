WITH calls AS (
    SELECT job_name, transcription_timestamp, doc
    FROM ${ledger}
)
SELECT *
FROM ${call_statistics}
