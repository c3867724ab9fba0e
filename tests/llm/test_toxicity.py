"""Tests for the toxicity model's performance on held-out labels and the invariance of its scores."""

import zlib
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    create_corpus_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    make_duplicate_rows,
)
from tests.support import read_input_rows, rows_of, collect_sorted_tuples
from trunkline.llm import queries
from trunkline.llm.corpus import bounded_sample
from trunkline.llm.ftrl import FtrlProximal
from trunkline.llm.ngrams import sigmoid
from trunkline.llm.toxicity import score_toxicity, train_toxicity

# Synthetic documents: "grue" and the skip-gram "you ... snark" are toxic, but "you" or "snark" alone is not.
ENDINGS = [
    ("a grue", 1),
    ("you {} snark", 1),
    ("snark {} you", 0),
    ("you {}", 0),
    ("{} snark", 0),
    ("{}", 0),
]
TEXTS = [
    f"{generate_text(n // 6, 30)} {ENDINGS[n % 6][0].format(generate_text(n, 1))}"
    for n in range(900)
]
LABELS = [{"doc_id": n, "toxic": ENDINGS[n % 6][1]} for n in range(900)]


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(
        create_corpus_df(spark, make_document_rows(TEXTS)),
        create_corpus_df(spark, LABELS, "labels"),
    )


def test_held_out_metrics_meet_thresholds(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    scored_by_id = {
        row["doc_id"]: row for row in rows_of(queries.toxicity_scores(spark, data_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored_by_id.items()
    )
    assert all(
        row["predicted"] == (row["score"] >= 0.5) for row in scored_by_id.values()
    )

    labelled_rows = [
        label | scored_by_id[label["doc_id"]]
        for label in read_input_rows(data_dir, "labels")
    ]
    clean_scores, toxic_scores = (
        np.array(
            [r["score"] for r in labelled_rows if r["held_out"] and r["toxic"] == k]
        )
        for k in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.97
    assert (toxic_scores >= 0.5).mean() >= 0.85
    assert (clean_scores >= 0.5).mean() <= 0.005


def test_detects_toxic_unigrams_and_skip_grams_at_any_position(spark, model):
    long_text = generate_text(1000, 100_000)
    texts = [
        "What a GRUE!",
        "you utter snark",
        "snark, said you",
        f"{long_text} a grue",
        long_text,
    ]
    scored_df = score_toxicity(
        create_corpus_df(spark, make_document_rows(texts)), model
    )
    assert [
        predicted
        for _, predicted in collect_sorted_tuples(scored_df, "doc_id", "predicted")
    ] == [1, 1, 0, 1, 0]
    assert len(model.weights) < 50


def test_row_order_and_invalid_labels_do_not_affect_weights(spark, model):
    labels = [
        *LABELS,
        *LABELS[:50],
        {"doc_id": 0, "toxic": 0},
        {"doc_id": 2},
        {"doc_id": 3, "toxic": 7},
        {"toxic": 1},
    ]
    docs_df = create_corpus_df(
        spark, make_document_rows(TEXTS, lang="other", source="other")[::-1]
    ).repartition(3)
    retrained_model = train_toxicity(docs_df, create_corpus_df(spark, labels, "labels"))
    assert (retrained_model.weights.tolist(), retrained_model.bias) == (
        model.weights.tolist(),
        model.bias,
    )


def test_scores_all_edge_case_rows(spark, model):
    rows = make_edge_case_rows() + make_duplicate_rows()
    scores = collect_sorted_tuples(
        score_toxicity(create_corpus_df(spark, rows), model), "doc_id", "score"
    )
    assert len(scores) == len(rows)
    assert all(0 <= score < 0.5 for _, score in scores)
    assert (
        dict(scores)[rows[0]["doc_id"]]
        == dict(scores)[rows[1]["doc_id"]]
        == sigmoid(model.bias)
    )


@pytest.mark.parametrize(
    "labels", [[], [{"doc_id": 2**63 - 1, "toxic": 1}], [{"doc_id": 3, "toxic": 0}]]
)
def test_predicts_non_toxic_with_insufficient_labels(spark, labels):
    docs_df = create_corpus_df(spark, make_edge_case_rows())
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, create_corpus_df(spark, labels, "labels"))
    )
    assert set(collect_sorted_tuples(scored_df, "predicted")) == {(0,)}


def test_empty_input(spark):
    docs_df = create_corpus_df(spark, [])
    assert (
        collect_sorted_tuples(
            score_toxicity(
                docs_df, train_toxicity(docs_df, create_corpus_df(spark, [], "labels"))
            )
        )
        == []
    )


def test_ftrl_keeps_uninformative_feature_weights_at_zero():
    learner = FtrlProximal(200, alpha=0.5, beta=1, l1=3, l2=0)
    rng = Random(0)
    for step in range(1000):
        learner.learn(
            np.array([step % 2, rng.randrange(2, 200)]), np.ones(2), label=step % 2
        )
    weights = learner.weights()
    assert weights[0] < -3 < 3 < weights[1]
    assert not weights[2:].any()


def test_bounded_sample_respects_row_and_size_limits(spark):
    sizes_df = spark.range(1000).selectExpr("id", "if(id = 0, 10000, 10) AS size")
    assert bounded_sample(sizes_df, "id", max_rows=30, max_size=10_000).count() == 30
    assert bounded_sample(sizes_df, "id", max_rows=2000, max_size=500).count() == 50
