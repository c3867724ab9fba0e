-- The words within each sound segment of the enclosing query's `calls`.
SELECT
    g.job_name,
    g.segment_no,
    g.speaker_label,
    g.s::DOUBLE AS start_seconds,
    g.e::DOUBLE AS end_seconds,
    count(w.content)::INT AS word_count,
    coalesce(string_agg(w.content, ' ' ORDER BY w.s, w.item_no), '') AS utterance_text
FROM ${segments} g
LEFT JOIN ${items} w
    ON w.job_name = g.job_name
    AND w.item_type = 'pronunciation'
    AND w.s >= g.s
    AND w.e <= g.e
WHERE g.e >= g.s
GROUP BY ALL
