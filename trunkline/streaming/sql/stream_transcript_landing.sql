SELECT DISTINCT
    job_name,
    transcript_uri,
    first_transcript AS transcript_text,
    last_modified AS document_time
FROM job_events
JOIN ${stored_documents} ON uri = transcript_uri
WHERE event_type = 'poll' AND status = 'COMPLETED' AND parse_status = 'ok'
