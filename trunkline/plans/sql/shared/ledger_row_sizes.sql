-- How many rows each ledger row gives the call table and the utterance table.
SELECT
    job_name,
    file_key,
    ingestion_timestamp,
    (transcription_timestamp IS NOT NULL)::INT AS calls,
    calls * coalesce(json_array_length(doc -> '$.results.speaker_labels.segments'), 0)::INT AS utterances
FROM ${ledger}
