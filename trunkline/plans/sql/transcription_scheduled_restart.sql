WITH fresh AS (
    SELECT job_name, file_key, if(submit_time < '2024-10-20', 1, 2) AS run
    FROM ${loadable_jobs}
    WHERE file_key IN (SELECT file_key FROM ${pending_files})
    QUALIFY run = min(run) OVER (PARTITION BY file_key)
)
SELECT job_name, count(*) AS ledger_rows, min(run) AS first_run
FROM (SELECT job_name, 0 AS run FROM raw_transcriptions UNION ALL SELECT job_name, run FROM fresh)
GROUP BY ALL
