WITH sizes AS (
    SELECT
        unnest(['call_transcripts', 'speaker_utterances']) AS name,
        unnest([calls, utterances]) AS size,
        ingestion_timestamp < TIMESTAMP '2024-10-01' AS is_early
    FROM ${ledger_row_sizes}
),
observed AS (
    SELECT
        stage,
        table_name,
        (
            SELECT coalesce(sum(size), 0)::BIGINT
            FROM sizes
            WHERE name = table_name AND (stage = 'replaced' OR stage = 'published' AND is_early)
        ) AS stored_rows
    FROM unnest(['published', 'replaced', 'dropped']) AS stages(stage),
        unnest(['call_transcripts', 'speaker_utterances']) AS names(table_name)
)
SELECT stage, table_name, stage != 'dropped' AS in_catalog, if(in_catalog, stored_rows, NULL) AS row_count, stored_rows
FROM observed
