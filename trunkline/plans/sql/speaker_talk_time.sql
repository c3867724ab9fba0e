WITH calls AS (
    SELECT job_name, doc
    FROM ${latest_calls}
)
SELECT
    job_name,
    speaker_label,
    count(*) AS segments,
    sum(e - s)::DOUBLE AS talk_seconds,
    max(e - s)::DOUBLE AS longest_seconds,
    sum(e - s)::DOUBLE / nullif(sum(sum(e - s)) OVER (PARTITION BY job_name), 0)::DOUBLE AS talk_share
FROM ${segments}
WHERE e >= s
GROUP BY job_name, speaker_label
