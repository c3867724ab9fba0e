"""Jobs that analyse, validate and anonymise calls. A call is a transcription job's last ingested ledger row."""

from pyspark.sql import DataFrame, SparkSession

from trunkline.functions.cues import DEFAULT_CUES, Cues
from trunkline.operators.calls import conversation, privacy, quality, words
from trunkline.operators.calls.transcripts import get_latest_calls
from trunkline.schemas import LEDGER_TABLE
from trunkline.session import cached
from trunkline.sources.inputs import read_table
from trunkline.sources.tables import save_table


def transcript_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's words and punctuation marks, with timing, confidence and speaker."""
    return words.build_word_table(read_table(spark, data_dir, LEDGER_TABLE))


def calls_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise call volume and recognition confidence by language."""
    return words.summarise_by_language(read_table(spark, data_dir, LEDGER_TABLE))


def custom_vocabulary_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    least_calls: int = 3,
    below_confidence: float = 0.7
) -> DataFrame:
    """Find recurring words with low recognition confidence as candidates for a custom vocabulary."""
    return words.find_vocabulary_candidates(
        read_table(spark, data_dir, LEDGER_TABLE), least_calls, below_confidence
    )


def utterance_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the text of each speaker segment from the timestamped words."""
    return conversation.extract_segment_texts(read_table(spark, data_dir, LEDGER_TABLE))


def speaker_talk_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each speaker's talk time and share of the total talk time per call."""
    return conversation.compute_talk_time(_read_call_segments(spark, data_dir))


def call_silences(
    spark: SparkSession, data_dir: str, *, least_seconds: float = 2.0
) -> DataFrame:
    """Find the intervals of silence in each call."""
    return conversation.find_silences(
        _read_call_segments(spark, data_dir), least_seconds
    )


def speaker_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each call's segments into speaker turns and flag interruptions."""
    return conversation.merge_speaker_turns(_read_call_segments(spark, data_dir))


def transcript_quality_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    least_confidence: float = 0.8,
    output: str | None = None
) -> DataFrame:
    """Quarantine calls that fail any quality check and return the failed checks for each."""
    failing_df = quality.find_failing_calls(
        read_table(spark, data_dir, LEDGER_TABLE), least_confidence
    )
    return quality.explode_failed_checks(
        save_table(failing_df, "quarantined_calls", output)
    )


def transcript_pii_masking(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a shareable table of transcripts with e-mail addresses, card numbers and phone numbers masked."""
    return save_table(
        privacy.mask_contact_details(_read_latest_transcripts(spark, data_dir)),
        "masked_transcripts",
        output,
    )


def transcript_name_redaction(
    spark: SparkSession,
    data_dir: str,
    *,
    cues: Cues = DEFAULT_CUES,
    output: str | None = None
) -> DataFrame:
    """Write the transcripts with spoken personal names and street addresses redacted."""
    return _redact_and_store(
        _read_latest_transcripts(spark, data_dir), cues, "redacted_transcripts", output
    )


def transcript_anonymisation(
    spark: SparkSession,
    data_dir: str,
    *,
    cues: Cues = DEFAULT_CUES,
    output: str | None = None
) -> DataFrame:
    """Write the transcripts with contact details masked and names and addresses redacted."""
    masked_df = privacy.mask_contact_details(_read_latest_transcripts(spark, data_dir))
    transcripts_df = masked_df.withColumnRenamed("masked_text", "transcript_text")
    return _redact_and_store(transcripts_df, cues, "anonymised_transcripts", output)


def _redact_and_store(
    df: DataFrame, cues: Cues, name: str, output: str | None
) -> DataFrame:
    # Pattern matching costs far more than the shuffle, so partitions must not be coalesced by compressed size.
    repartitioned_df = df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "job_name"
    )
    # Three downstream steps read this result. Cache it rather than write it, as it contains plaintext names.
    with cached(
        privacy.redact_with_cues(repartitioned_df, cues)
    ) as partially_redacted_df:
        return save_table(
            privacy.redact_learned_names(partially_redacted_df, cues), name, output
        )


def _read_call_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversation.extract_call_segments(read_table(spark, data_dir, LEDGER_TABLE))


def _read_latest_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_calls(
        read_table(spark, data_dir, LEDGER_TABLE), "transcript_text"
    )
