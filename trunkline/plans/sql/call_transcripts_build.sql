SELECT
    job_name,
    file_key,
    file_name,
    transcript_text,
    from_json(
        doc -> '$.results.speaker_labels.segments', '[{
           "speaker_label": "VARCHAR", "start_time": "VARCHAR", "end_time": "VARCHAR",
           "items": [{"speaker_label": "VARCHAR", "start_time": "VARCHAR", "end_time": "VARCHAR"}]}]'
    ) AS speaker_segments,
    transcription_timestamp,
    ingestion_timestamp,
    TIMESTAMP '2024-11-01' AS processed_timestamp
FROM ${ledger}
WHERE transcription_timestamp IS NOT NULL
