WITH latest AS ${latest_calls},
calls AS (
    SELECT job_name, doc
    FROM latest
),
segments AS ${segments}
SELECT job_name, check_name, count(*) AS faults
FROM (
    SELECT job_name, 'no_file' AS check_name
    FROM latest
    WHERE file_key IS NULL
    UNION ALL
    SELECT job_name, 'no_timestamp'
    FROM latest
    WHERE transcription_timestamp IS NULL
    UNION ALL
    SELECT job_name, 'no_text'
    FROM latest
    WHERE coalesce(transcript_text, '') = ''
    UNION ALL
    SELECT job_name, 'invalid_json'
    FROM latest
    WHERE doc IS NULL
    UNION ALL
    SELECT job_name, 'no_segments'
    FROM latest
    WHERE doc IS NOT NULL AND job_name NOT IN (SELECT job_name FROM segments)
    UNION ALL
    SELECT job_name, 'low_confidence'
    FROM ${items}
    WHERE item_type = 'pronunciation'
    GROUP BY job_name
    HAVING sum(confidence - 0.8) < 0
    UNION ALL
    SELECT job_name, 'bad_time'
    FROM segments
    WHERE s IS NULL OR e IS NULL
    UNION ALL
    SELECT job_name, 'ends_before_start'
    FROM segments
    WHERE e < s
    UNION ALL
    SELECT job_name, 'no_speaker'
    FROM segments
    WHERE speaker_label IS NULL
)
GROUP BY ALL
