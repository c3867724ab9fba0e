-- The most recently ingested ledger row of each job.
SELECT *
FROM ${ledger}
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY ingestion_timestamp DESC) = 1
