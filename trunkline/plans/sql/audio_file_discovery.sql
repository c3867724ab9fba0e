SELECT *
FROM ${audio_files}
