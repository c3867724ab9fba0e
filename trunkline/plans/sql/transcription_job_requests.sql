SELECT
    file_key,
    file_name,
    job_name,
    count(*) OVER (PARTITION BY job_name) > 1 AS name_clash,
    's3://audio.example/' || file_key AS media_uri,
    replace(regexp_extract(file_key, '[^.]*$'), 'm4a', 'mp4') AS media_format,
    'en-US' AS language_code,
    'results.example' AS output_bucket,
    true AS show_speaker_labels,
    10 AS max_speaker_labels
FROM (
    SELECT
        *,
        'transcribe_' || regexp_replace(file_name, '[. ]', '_', 'g') || '_1730419200' AS job_name
    FROM ${pending_files}
)
