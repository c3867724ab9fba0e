SELECT
    job_name,
    CASE
        WHEN bool_or(event_type = 'delete' AND status = 'DELETED') THEN 'deleted'
        WHEN bool_or(event_type = 'delete') THEN 'delete_failed'
        ELSE 'to_delete'
    END AS cleanup_state,
    count(DISTINCT event_id) FILTER (event_type = 'delete' AND status <> 'DELETED') AS failed_deletes,
    job_name IN (SELECT job_name FROM raw_transcriptions) AS in_ledger
FROM job_events
GROUP BY job_name
HAVING bool_or(event_type = 'poll' AND status = 'COMPLETED')
