SELECT *
FROM ${job_outcomes}
