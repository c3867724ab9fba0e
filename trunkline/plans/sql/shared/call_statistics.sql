-- The closing statistics over the enclosing query's `calls`.
SELECT
    count(DISTINCT job_name) AS total_calls,
    count(DISTINCT speaker_label) AS total_speakers,
    round(avg(e - s), 2) AS avg_utterance_duration_sec,
    round(sum(e - s)::DOUBLE / 60, 2) AS total_audio_minutes,
    max(transcription_timestamp) AS last_processed
FROM ${segments}
WHERE transcription_timestamp IS NOT NULL
