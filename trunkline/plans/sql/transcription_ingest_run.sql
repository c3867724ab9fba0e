SELECT
    job_name,
    file_key,
    file_name,
    first_transcript AS transcript_text,
    completion_time AS transcription_timestamp
FROM ${loadable_jobs}
WHERE file_key IN (SELECT file_key FROM ${pending_files})
