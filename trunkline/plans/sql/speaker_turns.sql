WITH calls AS (
    SELECT job_name, doc
    FROM ${latest_calls}
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY job_name ORDER BY s, e, segment_no) AS n,
        row_number() OVER (PARTITION BY job_name, speaker_label ORDER BY s, e, segment_no) AS n_of_speaker
    FROM ${segments}
    WHERE e >= s
)
SELECT
    job_name,
    (row_number() OVER turns)::INT AS turn_no,
    speaker_label,
    count(*) AS segments,
    min(s)::DOUBLE AS start_seconds,
    max(e)::DOUBLE AS end_seconds,
    coalesce(min(s) < lag(max(e)) OVER turns, false) AS interrupts
FROM numbered
GROUP BY job_name, speaker_label, n - n_of_speaker
WINDOW turns AS (PARTITION BY job_name ORDER BY min(n))
