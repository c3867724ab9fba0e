-- The ledger with `doc`, its document if that is a valid JSON object.
SELECT
    *,
    CASE
        WHEN json_valid(transcript_json) AND regexp_matches(transcript_json, '^\s*\{') THEN transcript_json
    END::JSON AS doc
FROM raw_transcriptions
