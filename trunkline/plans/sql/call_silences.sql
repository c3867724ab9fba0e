WITH calls AS (
    SELECT job_name, doc
    FROM ${latest_calls}
),
sound AS (
    SELECT *
    FROM ${segments}
    WHERE e >= s
),
gaps AS (
    SELECT
        job_name,
        s,
        speaker_label,
        (
            SELECT max(b.e)
            FROM sound b
            WHERE b.job_name = g.job_name AND (b.s, b.e, b.segment_no) < (g.s, g.e, g.segment_no)
        ) AS quiet
    FROM sound g
)
SELECT
    job_name,
    (row_number() OVER (PARTITION BY job_name ORDER BY s))::INT AS silence_no,
    quiet::DOUBLE AS start_seconds,
    s::DOUBLE AS end_seconds,
    (s - quiet)::DOUBLE AS duration_seconds,
    speaker_label AS next_speaker
FROM gaps
WHERE s - quiet >= 2
