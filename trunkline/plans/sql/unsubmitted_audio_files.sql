SELECT *
FROM ${pending_files} AS f
WHERE NOT EXISTS (
    SELECT 1
    FROM job_events e
    WHERE e.file_key = f.file_key AND event_type = 'submit' AND status = 'SUBMITTED'
)
