WITH calls AS (
    SELECT job_name, file_name, transcript_text, transcription_timestamp, doc
    FROM ${ledger}
)
SELECT
    job_name,
    file_name,
    speaker_label,
    s::DOUBLE AS start_time_seconds,
    e::DOUBLE AS end_time_seconds,
    e::DOUBLE - s::DOUBLE AS duration_seconds,
    transcript_text,
    transcription_timestamp
FROM ${segments}
WHERE transcription_timestamp IS NOT NULL
