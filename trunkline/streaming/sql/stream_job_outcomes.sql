SELECT job_name, file_key, submit_time, outcome, decided_at, transcript_uri
FROM ${job_outcomes}
