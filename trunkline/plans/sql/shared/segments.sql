-- Every segment of the enclosing query's `calls`; s and e are its times if usable.
SELECT
    * EXCLUDE (entry),
    entry.speaker_label,
    entry.items,
    CASE
        WHEN regexp_full_match(entry.start_time, '[0-9]+(\.[0-9]+)?') THEN entry.start_time
    END::DECIMAL(30, 12) AS s,
    CASE
        WHEN regexp_full_match(entry.end_time, '[0-9]+(\.[0-9]+)?') THEN entry.end_time
    END::DECIMAL(30, 12) AS e
FROM (
    SELECT
        * EXCLUDE (entries),
        unnest(entries) AS entry,
        generate_subscripts(entries, 1)::INT AS segment_no
    FROM (SELECT * EXCLUDE (doc), from_json(doc -> '$.results.speaker_labels.segments', '[{
            "speaker_label": "VARCHAR", "start_time": "VARCHAR", "end_time": "VARCHAR",
            "items": [{"start_time": "VARCHAR", "end_time": "VARCHAR"}]}]') AS entries FROM calls)
)
