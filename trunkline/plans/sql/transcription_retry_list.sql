SELECT
    file_key,
    count(*) AS attempts,
    max(submit_time) AS last_submit_time,
    last(outcome ORDER BY submit_time, event_id) AS last_outcome,
    count(*) < 3 AS retry
FROM ${attempts} a
WHERE file_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_transcriptions r WHERE r.file_key = a.file_key)
GROUP BY file_key
HAVING NOT bool_or(outcome = 'COMPLETED')
