"""Redact personally identifiable information (PII) from transcripts before they are shared."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
    zip_with,
)

from trunkline.functions import patterns
from trunkline.functions.arrays import evaluate_once, length
from trunkline.functions.cues import DEFAULT_CUES, Cues
from trunkline.functions.measures import zero_if_null
from trunkline.operators.lookup import lookup_join

_NAME_TAG = "[NAME]"


def mask_contact_details(calls: DataFrame) -> DataFrame:
    """Replace ``transcript_text`` with ``masked_text`` and count the masked emails, card numbers and phone numbers.

    Order matters: an email address may contain digits, and part of a card number can match the phone pattern.
    """
    masked = calls.withColumnRenamed("transcript_text", "masked_text")
    for count_col, pattern, tag in (
        ("emails", patterns.EMAIL, "[EMAIL]"),
        ("cards", patterns.CARD, "[CARD]"),
        ("phones", patterns.PHONE, "[PHONE]"),
    ):
        masked = _replace_and_count(masked, "masked_text", pattern, tag, count_col)
    return masked


def redact_with_cues(calls: DataFrame, cues: Cues = DEFAULT_CUES) -> DataFrame:
    """Redact street addresses, and names identified by a cue phrase such as "my name is".

    Returns ``redacted_text``, the ``addresses`` count, and the ``sure_names`` and ``likely_names`` arrays.
    """
    df = calls.withColumnRenamed("transcript_text", "redacted_text")
    df = _replace_and_count(
        df,
        "redacted_text",
        patterns.build_address_pattern(cues),
        "[ADDRESS]",
        "addresses",
    )
    for names_col, name_patterns in (
        ("sure_names", patterns.build_unambiguous_name_patterns(cues)),
        ("likely_names", patterns.build_ambiguous_name_patterns(cues)),
    ):
        df = df.withColumn(names_col, array().cast("array<string>"))
        for pattern in name_patterns:
            matches = col("found")
            text = col("redacted_text")
            replaced = regexp_replace(text, pattern, f"$1{_NAME_TAG}")
            redacted = when(length(matches) > 0, replaced).otherwise(text)
            df = df.withColumn("found", regexp_extract_all(text, lit(pattern), 2))
            df = df.withColumns(
                {names_col: concat(names_col, matches), "redacted_text": redacted}
            )
    return df.drop("found")


def redact_learned_names(calls: DataFrame, cues: Cues = DEFAULT_CUES) -> DataFrame:
    """Redact names that appear without a cue, in any language, from the output of ``redact_with_cues``.

    Each word of a name found by a cue is redacted throughout that call. Capitalised words in ``sure_names`` are
    also redacted in all other calls, which covers languages with no known cues. Matches only accumulate, so
    adding calls can never expose a name.
    """
    text = col("redacted_text")

    def extract_words(phrase: Column) -> Column:
        return regexp_extract_all(phrase, lit(patterns.WORD), 0)

    def extract_name_words(names: Column) -> Column:
        words = array_distinct(extract_words(array_join(names, " ")))
        return F.filter(words, lambda word: ~lower(word).isin(*cues.common_words))

    capitalised = F.filter(
        array_distinct(extract_words(text)), lambda word: word.rlike(r"^\p{Lu}")
    )
    candidate_words = calls.select("job_name", explode(capitalised).alias("word"))
    known_names = calls.select(
        explode(extract_name_words(col("sure_names"))).alias("word")
    ).distinct()
    # The collected list is bounded by the length of the call's text.
    learned_names = (
        lookup_join(
            candidate_words, known_names, "word", "left_semi", spread_by="job_name"
        )
        .groupBy("job_name")
        .agg(collect_list("word").alias("learned"))
    )

    cued_names = concat("sure_names", "likely_names")
    words_to_redact = concat(
        extract_name_words(cued_names), coalesce("learned", array())
    )
    redacted = _redact_caseless_names(
        evaluate_once(words_to_redact, lambda words: _redact_words(text, words)),
        cued_names,
    )
    return (
        calls.join(learned_names, "job_name", "left")
        .withColumn("final", redacted)
        .select(
            "job_name",
            col("final").alias("redacted_text"),
            (
                length(cued_names)
                + _count_name_tags(col("final"))
                - _count_name_tags(text)
            ).alias("names"),
            *calls.drop(
                "job_name", "redacted_text", "sure_names", "likely_names"
            ).columns,
        )
    )


def _redact_words(text: Column, words_to_redact: Column) -> Column:
    """Redact the given words. The text is tokenized with a fixed pattern to avoid compiling a regex per row."""

    def redact_token(separator: Column, word: Column) -> Column:
        return concat_ws(
            "",
            separator,
            when(array_contains(words_to_redact, word), _NAME_TAG).otherwise(word),
        )

    tokens = zip_with(
        split(text, patterns.WORD),
        regexp_extract_all(text, lit(patterns.WORD), 0),
        redact_token,
    )
    return when(length(words_to_redact) > 0, array_join(tokens, "")).otherwise(text)


def _redact_caseless_names(text: Column, names: Column) -> Column:
    """Redact names in caseless scripts by substring match, since they may have no word boundaries."""
    caseless_names = F.filter(
        array_distinct(coalesce(names, array())), lambda name: name.rlike(r"^\p{Lo}.")
    )
    return aggregate(
        caseless_names, text, lambda acc, name: replace(acc, name, lit(_NAME_TAG))
    )


def _count_name_tags(text: Column) -> Column:
    return zero_if_null(regexp_count(text, lit(re.escape(_NAME_TAG))))


def _replace_and_count(
    df: DataFrame, text_col: str, pattern: str, tag: str, count_col: str
) -> DataFrame:
    """Count matches and replace them with ``tag``. Counting first means texts with no match are scanned only once."""
    replaced = when(
        col(count_col) > 0, regexp_replace(text_col, pattern, tag)
    ).otherwise(col(text_col))
    return df.withColumn(
        count_col, zero_if_null(regexp_count(text_col, lit(pattern)))
    ).withColumn(text_col, replaced)
