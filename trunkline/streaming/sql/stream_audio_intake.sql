SELECT *, replace(regexp_extract(file_key, '[^.]*$'), 'm4a', 'mp4') AS media_format
FROM ${pending_files}
