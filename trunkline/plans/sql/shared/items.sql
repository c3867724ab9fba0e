-- Every item of the enclosing query's `calls`; s, e and confidence are numbers if usable.
SELECT
    job_name,
    item_no,
    entry.type AS item_type,
    entry.start_time,
    entry.end_time,
    entry.alternatives[1].content AS content,
    CASE
        WHEN regexp_full_match(entry.alternatives[1].confidence, '[0-9]+(\.[0-9]+)?')
            THEN entry.alternatives[1].confidence
    END::DECIMAL(30, 12) AS confidence,
    CASE
        WHEN regexp_full_match(entry.start_time, '[0-9]+(\.[0-9]+)?') THEN entry.start_time
    END::DECIMAL(30, 12) AS s,
    CASE
        WHEN regexp_full_match(entry.end_time, '[0-9]+(\.[0-9]+)?') THEN entry.end_time
    END::DECIMAL(30, 12) AS e
FROM (
    SELECT
        job_name,
        unnest(entries) AS entry,
        generate_subscripts(entries, 1)::INT AS item_no
    FROM (SELECT job_name, from_json(doc -> '$.results.items', '[{
            "type": "VARCHAR", "start_time": "VARCHAR", "end_time": "VARCHAR",
            "alternatives": [{"confidence": "VARCHAR", "content": "VARCHAR"}]}]') AS entries FROM calls)
)
