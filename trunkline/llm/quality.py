"""Quality filters with cutoffs calibrated on labelled documents to bound the false rejection rate.

Two fixed base rules remove texts that are very short or highly repetitive. The other rules are tightened together
over a grid of strictness levels (``rungs``). For each stratum, rule set and level, an exact binomial test checks
whether the false rejection rate is within the limit. A stricter level rejects everything that a looser one does,
so the tests for one rule set form a fixed sequence and need no multiple-testing correction among themselves; a
Bonferroni correction covers the strata and rule sets. The guarantee therefore holds simultaneously for all passing
candidates, and the one that misclassifies the fewest labelled documents is selected.

This module uses only the DataFrame API. Texts are scanned once and evaluated without being shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    avg,
    col,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    row_number,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from trunkline.functions.arrays import evaluate_once
from trunkline.llm.columns import WORD_PATTERN, index_range, remove_white_space, words
from trunkline.llm.corpus import DOCUMENT_KEY, select_keyed_rows, select_keyed_texts
from trunkline.llm.distributions import binomial_cdf, binomial_upper_bound
from trunkline.operators.lookup import lookup_join
from trunkline.sources.workspace import materialize

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class Rule:
    """A threshold rule on the ratio of two signals, with a cutoff that ranges from ``lax`` to ``strict``."""

    name: str
    signal: str
    per: str
    lax: float
    strict: float

    def cutoff(self, strictness: Column) -> Column:
        return self.lax + (self.strict - self.lax) * strictness

    def rejects(self, cutoff: Column) -> Column:
        ratio = col(self.signal) / greatest(col(self.per), lit(1))
        return ratio > cutoff if self.strict < self.lax else ratio < cutoff


RULES = (
    Rule("symbols", "n_symbols", per="n_words", lax=1.0, strict=0.05),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", lax=0.95, strict=0.4),
    Rule("repeated_words", "n_repeat_words", per="n_words", lax=0.5, strict=0.35),
    Rule("capitals", "n_capitals", per="word_chars", lax=0.9, strict=0.3),
    Rule("long_words", "word_chars", per="n_words", lax=30.0, strict=10.0),
    Rule("short_words", "word_chars", per="n_words", lax=1.2, strict=3.0),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Settings for quality filtering and cutoff calibration.

    With probability ``confidence``, no stratum's false rejection rate exceeds ``max_false_rejection``. The
    guarantee covers documents that pass the base rules. Strata with fewer than ``min_good_labels`` good labels
    are too small to calibrate individually; they are pooled, and the guarantee holds for their union.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_good_labels: int = 150
    min_words: int = 50
    max_repeat_percent: int = 50
    rules: tuple[Rule, ...] = RULES
    rungs: int = 20


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Return the key, ``stratum``, signals, ``base_failed``, ``broken_rules`` and ``kept`` for each input row.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Nulls and other values count as unlabelled,
    and conflicting labels resolve to good. Null text is treated as empty and fails the base rules; texts are
    never truncated. Null is a valid stratum. A stratum with no labels, or with no cutoff that passes calibration,
    uses only the base rules. Duplicate rows and rows with a null ``doc_id`` are evaluated normally, but
    duplicates count only once in calibration. Other columns are ignored, and empty input gives empty output.
    """
    signals_df = materialize(compute_quality_signals(docs, stratum, policy))
    cutoffs = materialize(calibrate_cutoffs(signals_df, labels, policy))
    cutoffs_by_key = _with_stratum_key(cutoffs).select("key", "cutoffs")
    joined = lookup_join(
        _with_stratum_key(signals_df), cutoffs_by_key, "key", "left", spread_by="doc_id"
    )
    violations = array(
        *(
            when(rule.rejects(col("cutoffs")[rule.name]), rule.name)
            for rule in policy.rules
        )
    )
    return joined.select(
        *signals_df.columns, array_compact(violations).alias("broken_rules")
    ).withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    results = evaluate_quality(docs, labels, stratum, policy)
    rejected = materialize(
        results.filter(~col("kept")).select(
            struct(*DOCUMENT_KEY, "stratum").alias("key")
        )
    )
    row_stratum = col("row")[stratum].cast("string").alias("stratum")
    keyed_rows = select_keyed_rows(docs).select(
        struct(*DOCUMENT_KEY, row_stratum).alias("key"), "row"
    )
    return keyed_rows.join(rejected, "key", "left_anti").select("row.*")


def compute_quality_signals(
    docs: DataFrame, stratum: str = "lang", policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each row's key, ``stratum``, ``base_failed`` flag and the counts used by the rules.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in repeated trigrams).
    """
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = select_keyed_texts(
        docs, col(stratum).cast("string").alias("stratum")
    ).withColumns(
        {
            "of_words": evaluate_once(
                words(text), lambda arr: array(size(arr), _count_repeated_words(arr))
            ),
            "of_lines": evaluate_once(
                lines, lambda arr: array(size(arr), size(array_distinct(arr)))
            ),
        }
    )
    signals = {
        "n_words": col("of_words")[0],
        "word_chars": length(remove_white_space(text)),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": col("of_lines")[0] - col("of_lines")[1],
        "n_repeat_words": col("of_words")[1],
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": col("of_lines")[0],
    }
    too_short = col("n_words") < policy.min_words
    repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * col(
        "n_words"
    )
    columns = (signal.cast("bigint").alias(name) for name, signal in signals.items())
    return counts.select(*DOCUMENT_KEY, "stratum", *columns).withColumn(
        "base_failed", too_short | repetitive
    )


def calibrate_cutoffs(
    signals_df: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Calibrate cutoffs per ``stratum`` from the labels and the output of ``compute_quality_signals``.

    Strata with no passing candidate are omitted. ``cutoffs`` has one field per rule, null if the rule is disabled.
    The supporting statistics are ``good_labels``, ``good_rejected``, ``bad_kept`` and ``false_rejection_bound``,
    the Bonferroni-corrected Clopper-Pearson bound.
    """
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    holdout = (
        signals_df.filter(~col("base_failed")).join(doc_labels, "doc_id").distinct()
    )
    levels_passed = array(
        *(_count_levels_passed(rule, policy) for rule in policy.rules)
    )
    label_counts = materialize(
        _with_stratum_key(holdout)
        .groupBy("key", "good", levels_passed.alias("passed"))
        .count()
    )

    has_min_labels = (
        F.sum(col("count") * col("good").cast("int")) >= policy.min_good_labels
    )
    groups = label_counts.groupBy("key").agg(
        when(has_min_labels, col("key")).otherwise("pooled").alias("group")
    )
    num_tests = max(1, groups.select("group").distinct().count()) * len(
        _rule_sets(policy)
    )
    alpha = lit((1 - policy.confidence) / num_tests)

    candidates = _evaluate_candidates(label_counts.join(groups, "key"), policy)
    observed = col("good_rejected"), col("good_labels")
    passing = candidates.filter(
        binomial_cdf(*observed, lit(policy.max_false_rejection)) <= alpha
    )
    cutoffs = (
        when(
            col("left_out") != rule_idx, rule.cutoff(_strictness(col("rung"), policy))
        ).alias(rule.name)
        for rule_idx, rule in enumerate(policy.rules)
    )
    best = _select_best_candidates(passing).withColumn(
        "false_rejection_bound", binomial_upper_bound(*observed, alpha)
    )
    return groups.join(best, "group").select(
        from_json("key", "array<string>")[0].alias("stratum"),
        (col("group") == "pooled").alias("pooled"),
        struct(*cutoffs).alias("cutoffs"),
        "good_labels",
        "good_rejected",
        "bad_kept",
        "false_rejection_bound",
    )


def _with_stratum_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key for the stratum."""
    return df.withColumn("key", to_json(array("stratum")))


def _strictness(level: Column, policy: QualityPolicy) -> Column:
    return level / max(1, policy.rungs - 1)


def _count_levels_passed(rule: Rule, policy: QualityPolicy) -> Column:
    levels = index_range(lit(policy.rungs))
    return size(
        F.filter(
            levels, lambda level: ~rule.rejects(rule.cutoff(_strictness(level, policy)))
        )
    )


def _rule_sets(policy: QualityPolicy) -> dict[int, list[int]]:
    """Return the full and leave-one-out rule sets, so a rule unsuited to a stratum does not limit the others."""
    rule_indices = range(len(policy.rules))
    return {
        excluded: [i for i in rule_indices if i != excluded]
        for excluded in (-1, *rule_indices)
    }


def _evaluate_candidates(label_counts: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Count the classification errors for each stratum group, rule set and strictness level."""
    rule_sets = (
        struct(
            lit(excluded).alias("left_out"),
            array_min(
                array(lit(policy.rungs), *(col("passed")[i] for i in included))
            ).alias("reached"),
        )
        for excluded, included in _rule_sets(policy).items()
    )
    is_good = col("good")
    is_rejected = col("rung") >= col("reached")

    def count_labels(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        label_counts.select("group", "good", "count", inline(array(*rule_sets)))
        .withColumn("rung", explode(index_range(lit(policy.rungs))))
        .groupBy("group", "left_out", "rung")
        .agg(
            count_labels(is_good).alias("good_labels"),
            count_labels(is_good & is_rejected).alias("good_rejected"),
            count_labels(~is_good & ~is_rejected).alias("bad_kept"),
        )
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select the candidate with the fewest errors in each group.

    Among tied levels, prefer the middle one, which gives the widest margin for unlabelled documents.
    """
    num_errors = col("good_rejected") + col("bad_kept")
    mean_level = avg("rung").over(Window.partitionBy("group", "left_out", num_errors))
    rank_window = Window.partitionBy("group").orderBy(
        num_errors, "left_out", "off_middle", "rung"
    )
    with_distance = candidates.repartition("group").withColumn(
        "off_middle", F.abs(col("rung") - mean_level)
    )
    return with_distance.withColumn("place", row_number().over(rank_window)).filter(
        "place = 1"
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting integers is much cheaper than sorting strings, so trigrams are first sorted by a hash with their
    position packed into its low bits. Only those that share a hash are then compared by content.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [tokens[start], tokens[start + 1], tokens[start + 2]]

    hashes = transform(
        index_range(size(tokens) - 2),
        lambda start: xxhash64(*trigram_at(start)).bitwiseAND(~_POSITION_MASK) + start,
    )
    candidates = transform(
        _filter_duplicate_entries(
            hashes, lambda entry: entry.bitwiseAND(~_POSITION_MASK)
        ),
        lambda entry: entry.bitwiseAND(_POSITION_MASK).cast("int"),
    )
    trigrams = transform(
        candidates,
        lambda start: struct(
            concat_ws(" ", *trigram_at(start)).alias("words"), start.alias("start")
        ),
    )
    starts = _filter_duplicate_entries(trigrams, lambda entry: entry["words"])["start"]
    return size(
        array_distinct(
            flatten(transform(starts, lambda start: array(start, start + 1, start + 2)))
        )
    )


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by their key first."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: (key(entry) == key(get(ordered, i - 1)))
            | (key(entry) == key(get(ordered, i + 1))),
        )

    return evaluate_once(sort_array(entries), keep_adjacent_duplicates)
