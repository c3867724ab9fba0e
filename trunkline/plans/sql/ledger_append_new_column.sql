SELECT
    job_name,
    file_key,
    transcription_timestamp,
    ingestion_timestamp,
    NULL::VARCHAR AS language_code
FROM raw_transcriptions
UNION ALL
SELECT
    regexp_replace(file_key, '\.json$', ''),
    NULL,
    last_modified,
    TIMESTAMP '2024-11-01',
    doc ->> '$.results.language_code'
FROM ${stored_documents}
WHERE bucket = 'results.example' AND ends_with(file_key, '.json') AND doc IS NOT NULL
