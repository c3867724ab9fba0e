SELECT
    submit_time::DATE AS submit_date,
    count(*) AS jobs,
    count(*) FILTER (outcome = 'REFUSED') AS refused,
    count(*) FILTER (outcome = 'COMPLETED') AS completed,
    count(*) FILTER (outcome = 'FAILED') AS failed,
    count(*) FILTER (outcome = 'TIMEOUT') AS timed_out,
    mean(
        epoch_us(decided_at) - epoch_us(submit_time)
    ) FILTER (outcome = 'COMPLETED') / 1e6 AS avg_wait_seconds,
    max(
        epoch_us(decided_at) - epoch_us(submit_time)
    ) FILTER (outcome = 'COMPLETED') / 1e6 AS max_wait_seconds,
    completed < 0.8 * jobs AS alert
FROM ${job_outcomes}
GROUP BY submit_date
