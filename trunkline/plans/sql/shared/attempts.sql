-- Every submission with the poll that decides it.
SELECT
    s.job_name,
    s.file_key,
    s.event_time AS submit_time,
    CASE WHEN s.status <> 'SUBMITTED' THEN 'REFUSED' ELSE coalesce(p.status, 'TIMEOUT') END AS outcome,
    p.event_time AS decided_at,
    p.transcript_uri,
    p.completion_time,
    CASE WHEN s.status <> 'SUBMITTED' THEN s.error ELSE p.failure_reason END AS failure_reason,
    s.event_id
FROM job_events s
LEFT JOIN job_events p
    ON p.job_name = s.job_name
    AND s.status = 'SUBMITTED'
    AND p.event_type = 'poll'
    AND p.status IN ('COMPLETED', 'FAILED')
    AND p.event_time >= s.event_time
    AND p.event_time < s.event_time + INTERVAL 30 MINUTE
WHERE s.event_type = 'submit'
QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY p.event_time, p.event_id) = 1
