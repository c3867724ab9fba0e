-- Completed jobs for audio files whose document is usable.
SELECT
    j.job_name,
    j.file_key,
    f.file_name,
    j.submit_time,
    j.completion_time,
    d.first_transcript,
    d.doc
FROM ${job_outcomes} j
JOIN ${audio_files} f USING (file_key)
JOIN ${stored_documents} d ON d.uri = j.transcript_uri
WHERE j.outcome = 'COMPLETED' AND d.parse_status = 'ok'
