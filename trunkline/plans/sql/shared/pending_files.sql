-- The recordings that the ledger lacks.
SELECT *
FROM ${audio_files} AS f
WHERE NOT EXISTS (SELECT 1 FROM raw_transcriptions r WHERE r.file_key = f.file_key)
