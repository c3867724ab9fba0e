SELECT
    file_key,
    CASE
        WHEN count(job_name) = 0 THEN 'pending'
        WHEN last_modified IS NULL THEN 'gone'
        WHEN last_modified > max(ingestion_timestamp) THEN 'changed'
        ELSE 'transcribed'
    END AS file_state,
    count(DISTINCT job_name) AS jobs,
    last_modified,
    max(ingestion_timestamp) AS last_ingested
FROM ${audio_files}
FULL JOIN raw_transcriptions USING (file_key)
WHERE file_key IS NOT NULL
GROUP BY file_key, last_modified
