"""Discover recordings in an object store listing and determine which need transcription."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, lit, md5, when

from trunkline.functions import recordings
from trunkline.functions.measures import zero_if_null
from trunkline.functions.times import epoch_seconds
from trunkline.operators.lookup import lookup_join


@dataclass(frozen=True)
class AudioLocation:
    """Object store bucket and key prefix of the recordings."""

    bucket: str = "audio.example"
    prefix: str = "call-recordings/"


@dataclass(frozen=True)
class RequestSettings:
    """Settings included in every speech service request."""

    language_code: str = "en-US"
    output_bucket: str = "results.example"
    show_speaker_labels: bool = True
    max_speaker_labels: int = 10


@dataclass(frozen=True)
class ServiceSettings(RequestSettings):
    """Request settings plus options that are sent to the service but omitted from request reports."""

    channel_identification: bool = False
    show_alternatives: bool = False


DEFAULT_LOCATION = AudioLocation()
DEFAULT_SETTINGS = RequestSettings()


def filter_audio_files(objects: DataFrame, location: AudioLocation) -> DataFrame:
    """Return the key, name, size and modification time of each audio file in ``location``. Supports streaming."""
    key = col("file_key")
    in_location = (col("bucket") == location.bucket) & key.startswith(location.prefix)
    return objects.filter(in_location & recordings.is_audio(key)).select(
        key, recordings.file_name(key).alias("file_name"), "size_bytes", "last_modified"
    )


def find_unlogged_files(files: DataFrame, log: DataFrame) -> DataFrame:
    """Return the files, one row each, that are missing from ``log`` (e.g. the ledger). Supports streaming."""
    return files.join(log.select("file_key").distinct(), "file_key", "left_anti")


def build_job_requests(
    files: DataFrame,
    location: AudioLocation,
    run_time: datetime,
    settings: RequestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build a speech-to-text request for each file.

    Job names are derived from file names, so files in different folders can collide; ``name_clash`` flags them.
    """
    key = col("file_key")
    jobs = files.withColumn(
        "job_name", recordings.job_name(col("file_name"), epoch_seconds(run_time))
    )
    collisions = (
        jobs.groupBy("job_name").agg((count("*") > 1).alias("clash")).filter("clash")
    )
    return lookup_join(
        jobs, collisions, "job_name", "left", spread_by="file_key"
    ).select(
        key,
        "file_name",
        "job_name",
        col("clash").isNotNull().alias("name_clash"),
        recordings.object_uri(lit(location.bucket), key).alias("media_uri"),
        recordings.media_format(key).alias("media_format"),
        *(lit(value).alias(name) for name, value in vars(settings).items()),
    )


def with_distinct_job_names(requests: DataFrame) -> DataFrame:
    """Make colliding job names unique by appending a hash of the file key, which is stable across reruns."""
    suffix = when(col("name_clash"), md5("file_key"))
    return requests.withColumn("job_name", concat_ws("_", "job_name", suffix))


def find_orphaned_jobs(ledger: DataFrame, objects: DataFrame, bucket: str) -> DataFrame:
    """Return each ``job_name`` whose ledger rows reference files, none of which are still in the bucket."""
    job_files = (
        ledger.filter(col("file_key").isNotNull())
        .select("job_name", "file_key")
        .distinct()
    )
    bucket_files = objects.filter(col("bucket") == bucket).select(
        "file_key", lit(True).alias("listed")
    )
    joined = lookup_join(
        job_files,
        bucket_files,
        "file_key",
        "left",
        spread_by="job_name",
        skewed_like=ledger,
    )
    return (
        joined.groupBy("job_name")
        .agg(count("listed").alias("listed"))
        .filter("listed = 0")
        .select("job_name")
    )


def reconcile(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each recording as pending, transcribed, changed since ingestion, or gone from the object store."""
    ledger_stats = (
        ledger.filter(col("file_key").isNotNull())
        .groupBy("file_key")
        .agg(
            count_distinct("job_name").alias("jobs"),
            F.max("ingestion_timestamp").alias("last_ingested"),
        )
    )
    last_modified = col("last_modified")
    last_ingested = col("last_ingested")
    state = (
        when(last_ingested.isNull(), "pending")
        .when(last_modified.isNull(), "gone")
        .when(last_modified > last_ingested, "changed")
        .otherwise("transcribed")
    )
    return files.join(ledger_stats, "file_key", "full").select(
        "file_key",
        state.alias("file_state"),
        zero_if_null("jobs").alias("jobs"),
        last_modified,
        last_ingested,
    )
