SELECT
    file_key,
    parse_status,
    CASE parse_status WHEN 'ok' THEN first_transcript END AS transcript_text,
    CASE parse_status
        WHEN 'ok' THEN coalesce(json_array_length(doc, '$.results.items'), 0)
    END::INT AS item_count,
    CASE parse_status
        WHEN 'ok' THEN coalesce(json_array_length(doc, '$.results.speaker_labels.segments'), 0)
    END::INT AS segment_count
FROM ${stored_documents}
WHERE bucket = 'results.example'
