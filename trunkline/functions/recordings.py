"""Column expressions for the file names, media formats and URIs of recordings in the object store."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    lower,
    substring_index,
    translate,
    try_element_at,
)

# Supported audio file extensions, mapped to the speech service's media format names.
MEDIA_FORMATS = {
    "mp3": "mp3",
    "mp4": "mp4",
    "wav": "wav",
    "flac": "flac",
    "m4a": "mp4",
    "ogg": "ogg",
    "webm": "webm",
}
DEFAULT_MEDIA_FORMAT = "mp3"


def is_audio(file_key: Column) -> Column:
    """Return whether an object key has an audio extension. The match is case- and whitespace-sensitive."""
    return reduce(
        or_, (file_key.endswith(f".{extension}") for extension in MEDIA_FORMATS)
    )


def file_name(file_key: Column) -> Column:
    """Return the part of an object key after the last slash."""
    return substring_index(file_key, "/", -1)


def media_format(file_key: Column) -> Column:
    """Look up the media format by file extension, ignoring case. Unknown extensions use the default."""
    format_map = create_map(
        *(lit(value) for pair in MEDIA_FORMATS.items() for value in pair)
    )
    extension = lower(substring_index(file_key, ".", -1))
    return coalesce(try_element_at(format_map, extension), lit(DEFAULT_MEDIA_FORMAT))


def object_uri(bucket: Column, file_key: Column) -> Column:
    """Build an object's S3 URI, without URL encoding."""
    return concat(lit("s3://"), bucket, lit("/"), file_key)


def job_name(name: Column, run_epoch_seconds: int) -> Column:
    """Build a transcription job name from the file name and the run time in epoch seconds."""
    return concat(
        lit("transcribe_"), translate(name, ". ", "__"), lit(f"_{run_epoch_seconds}")
    )
