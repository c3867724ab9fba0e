WITH calls AS (
    SELECT job_name, transcription_timestamp::DATE AS call_date, doc
    FROM ${ledger}
    WHERE transcription_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY ingestion_timestamp DESC) = 1
)
SELECT
    call_date,
    count(DISTINCT job_name) AS calls,
    count(s) AS utterances,
    coalesce(sum(e - s), 0)::DOUBLE / 60 AS audio_minutes
FROM calls
LEFT JOIN (SELECT job_name, s, e FROM ${segments} WHERE e >= s) USING (job_name)
GROUP BY ALL
