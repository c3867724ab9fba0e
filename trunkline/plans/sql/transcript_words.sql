WITH calls AS (
    SELECT job_name, doc
    FROM ${latest_calls}
),
claims AS (
    SELECT
        job_name,
        span.start_time,
        span.end_time,
        first(speaker_label ORDER BY segment_no) AS speaker_label
    FROM (SELECT job_name, segment_no, speaker_label, unnest(items) AS span FROM ${segments})
    GROUP BY ALL
)
SELECT
    job_name,
    item_no,
    item_type,
    content,
    confidence::DOUBLE AS confidence,
    s::DOUBLE AS start_seconds,
    e::DOUBLE AS end_seconds,
    speaker_label
FROM ${items}
LEFT JOIN claims USING (job_name, start_time, end_time)
