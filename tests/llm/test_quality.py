"""Tests for quality signals against brute force and for the cutoffs' false rejection rate guarantee."""

import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    only_in_the_jvm,
    make_duplicate_rows,
)
from tests.support import read_input_rows, rows_of, collect_sorted_tuples
from trunkline.llm import queries
from trunkline.llm.distributions import binomial_cdf, binomial_upper_bound
from trunkline.llm.quality import calibrate_cutoffs, evaluate_quality
from trunkline.sources.workspace import materialize

SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_binomial_cdf_and_upper_bound_match_exact_values(spark):
    def exact_cdf(successes, trials, p):
        return float(
            sum(
                math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
                for k in range(successes + 1)
            )
        )

    cases = [
        (0, 0),
        (0, 1),
        (3, 20),
        (21, 21),
        (0, 150),
        (12, 400),
        (380, 400),
        (70, 2000),
    ]
    count_cols = col("k"), col("n")
    result_df = spark.createDataFrame(cases, "k bigint, n bigint").select(
        *count_cols,
        binomial_cdf(*count_cols, lit(0.05)),
        binomial_upper_bound(*count_cols, lit(0.01)),
    )
    for successes, trials, probability, bound in collect_sorted_tuples(result_df):
        assert probability == pytest.approx(
            exact_cdf(successes, trials, Fraction(1, 20)), rel=1e-9
        )
        assert exact_cdf(successes, trials, Fraction(bound)) == pytest.approx(
            0.01 if successes < trials else 1, rel=1e-6
        )


def test_sample_signals_match_brute_force_and_verdicts_match_labels(
    spark, sample, sample_rows
):
    with only_in_the_jvm():
        verdicts_df = materialize(queries.quality_verdicts(spark, sample))
    expected = sorted(
        (row["doc_id"], *brute_force.compute_quality_signals(row["text"]))
        for row in sample_rows
    )
    assert collect_sorted_tuples(verdicts_df, "doc_id", *SIGNAL_COLUMNS) == expected
    assert verdicts_df.filter("base_failed AND kept").isEmpty()

    kept_by_id = dict(
        collect_sorted_tuples(verdicts_df.filter("NOT base_failed"), "doc_id", "kept")
    )
    labels = [
        label
        for label in read_input_rows(sample, "labels")
        if label["doc_id"] in kept_by_id
    ]
    assert sum(
        kept_by_id[label["doc_id"]] == label["quality"] for label in labels
    ) >= 0.99 * len(labels)


def test_edge_case_rows_fall_back_to_base_rules_without_valid_labels(spark):
    rows = make_edge_case_rows() + make_duplicate_rows()
    labels = [
        {"doc_id": None, "quality": 0},
        {"doc_id": 1},
        {"doc_id": 2, "quality": 0},
        {"doc_id": 2, "quality": 1},
    ]
    verdicts_df = evaluate_quality(
        create_corpus_df(spark, rows), create_corpus_df(spark, labels, "labels")
    )
    expected = [
        (
            row["doc_id"],
            *(signals := brute_force.compute_quality_signals(row["text"])),
            not signals[-1],
        )
        for row in rows
    ]
    assert sorted(
        collect_sorted_tuples(verdicts_df, "doc_id", *SIGNAL_COLUMNS, "kept"), key=repr
    ) == sorted(expected, key=repr)


def test_per_stratum_cutoffs_satisfy_false_rejection_bound(spark):
    # (stratum, label, document count, symbols per 100 words, characters per 100 words)
    doc_groups = [
        ("prose", 1, 400, 0, 500),
        ("prose", 0, 50, 40, 500),
        ("code", 1, 400, 40, 500),
        ("code", 0, 50, 90, 500),
        ("overlap", 1, 384, 0, 500),
        ("overlap", 1, 16, 40, 500),
        ("overlap", 0, 300, 40, 500),
        (None, 1, 400, 0, 9000),
        (None, 0, 50, 40, 9000),
        ("rare", 1, 20, 0, 500),
        ("rare", 0, 20, 90, 500),
    ]
    rows = [
        (stratum, label, symbols, chars)
        for stratum, label, count, symbols, chars in doc_groups
        for _ in range(count)
    ]
    schema = "doc_id bigint, stratum string, quality int, n_symbols int, word_chars int"
    constants = {
        "n_words": 100,
        "n_lines": 1,
        "n_dup_lines": 0,
        "n_repeat_words": 0,
        "n_capitals": 0,
    }
    signals_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    ).withColumns(
        {
            name: lit(value)
            for name, value in (constants | {"base_failed": False}).items()
        }
    )
    by_stratum = {
        row["stratum"]: row
        for row in rows_of(calibrate_cutoffs(signals_df.drop("quality"), signals_df))
    }

    assert by_stratum.keys() == {"prose", "code", "overlap", None}
    assert all(
        row["false_rejection_bound"] <= 0.05 and row["good_rejected"] == 0
        for row in by_stratum.values()
    )
    assert (
        by_stratum["prose"]["cutoffs"]["symbols"]
        < 0.4
        < by_stratum["code"]["cutoffs"]["symbols"]
        < 0.9
    )
    # A false rejection rate of 16/400 is within the limit, but its upper confidence bound is not.
    assert by_stratum["overlap"]["bad_kept"] == 300
    assert (
        by_stratum[None]["cutoffs"]["long_words"],
        by_stratum[None]["bad_kept"],
    ) == (None, 0)
    assert by_stratum["prose"]["false_rejection_bound"] == pytest.approx(
        1 - (0.05 / (5 * 7)) ** (1 / 400)
    )


def test_empty_input(spark):
    assert (
        collect_sorted_tuples(
            evaluate_quality(
                create_corpus_df(spark, []), create_corpus_df(spark, [], "labels")
            )
        )
        == []
    )
