WITH jobs AS (
    SELECT
        job_name,
        count(sizes.file_key) > 0 AND count(listed.file_key) = 0 AS erased,
        count(*) AS copies,
        sum(calls) AS calls,
        sum(utterances) AS utterances
    FROM ${ledger_row_sizes} AS sizes
    LEFT JOIN bucket_objects AS listed ON listed.file_key = sizes.file_key AND bucket = 'audio.example'
    GROUP BY job_name
)
SELECT
    job_name,
    erased,
    if(erased, 0, copies)::BIGINT AS ledger_rows,
    if(erased, 0, calls)::BIGINT AS call_rows,
    if(erased, 0, utterances)::BIGINT AS utterance_rows
FROM jobs
