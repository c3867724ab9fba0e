-- The recordings under the default prefix.
SELECT
    file_key,
    regexp_extract(file_key, '[^/]*$') AS file_name,
    size_bytes,
    last_modified
FROM bucket_objects
WHERE bucket = 'audio.example'
    AND starts_with(file_key, 'call-recordings/')
    AND regexp_matches(file_key, '\.(mp3|mp4|wav|flac|m4a|ogg|webm)$')
