SELECT
    job_name,
    file_key,
    transcript_text,
    transcription_timestamp,
    ingestion_timestamp,
    CASE json_type(doc, '$.results.speaker_labels.segments')
        WHEN 'ARRAY' THEN json_array_length(doc, '$.results.speaker_labels.segments')
    END::INT AS segment_count,
    CASE
        WHEN min(ingestion_timestamp) OVER (PARTITION BY job_name) >= '2024-10-01' THEN 'inserted'
        WHEN ingestion_timestamp >= '2024-10-01' THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM ${ledger}
WHERE transcription_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY ingestion_timestamp DESC) = 1
