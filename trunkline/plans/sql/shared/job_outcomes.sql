-- The first attempt of each job.
SELECT * EXCLUDE (event_id)
FROM ${attempts}
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY submit_time, event_id) = 1
