-- Every object with its address, its body as `doc` if valid, and its parse status.
SELECT
    *,
    CASE
        WHEN body IS NULL THEN 'unreadable'
        WHEN doc IS NULL THEN 'not_json_object'
        WHEN (doc -> '$.results.transcripts')::VARCHAR = '[]' THEN 'no_transcript'
        ELSE 'ok'
    END AS parse_status,
    coalesce(doc ->> '$.results.transcripts[0].transcript', '') AS first_transcript
FROM (
    SELECT
        *,
        's3://' || bucket || '/' || file_key AS uri,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON AS doc
    FROM bucket_objects
)
