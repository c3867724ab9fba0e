"""Tests for the ML models: holdout metrics, data leakage, persistence and insufficient training data."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    read_input_rows,
    make_ledger_rows,
    rows_of,
    read_output_table,
    collect_sorted_tuples,
)
from trunkline.operators.calls import sentiment
from trunkline.operators.churn import model
from trunkline.plans import models
from trunkline.schemas import CUSTOMER_TABLES


def area_under_roc(scores):
    is_churned = scores.churned == 1
    ranks = scores.churn_probability.rank()[is_churned]
    return (ranks.mean() - (is_churned.sum() + 1) / 2) / (~is_churned).sum()


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.74)])
def test_churn_model_meets_holdout_auc_threshold(
    spark, test_data, output, scale, least_area
):
    result_df = models.churn_model_train_score(
        spark, str(test_data / scale), output=output
    )
    scores = pd.DataFrame(rows_of(result_df))
    test_scores = scores[scores.is_test]
    train_scores = scores[~scores.is_test]

    assert list(scores.is_test) == [
        customer_id[-1] in "05" for customer_id in scores.customer_id
    ]
    assert area_under_roc(test_scores) >= least_area
    assert train_scores.churn_probability.mean() == pytest.approx(
        train_scores.churned.mean(), abs=0.01
    )
    report = read_output_table(result_df, output, "churn_model_report").first()
    assert report.test_rows == len(test_scores)
    assert report.area_under_roc == pytest.approx(
        area_under_roc(test_scores), abs=0.002
    )

    reloaded_model = models.load_model(spark, output, "churn_model")
    assert_same_rows(
        rows_of(
            model.score(
                reloaded_model,
                read_output_table(result_df, output, "churn_model_inputs"),
            )
        ),
        rows_of(result_df),
    )


def test_saved_models_reproduce_original_predictions(spark, awkward, output):
    scored_df = models.churn_model_train_score(spark, awkward, output=output)
    original = dict(
        collect_sorted_tuples(scored_df, "customer_id", "churn_probability")
    )
    rescored = dict(
        collect_sorted_tuples(models.churn_model_score(spark, awkward, models=output))
    )
    assert rescored.keys() == {
        row["customer_id"] for row in read_input_rows(awkward, "customers")
    }
    assert all(
        rescored[customer_id] == pytest.approx(original[customer_id])
        for customer_id in original.keys() & rescored.keys()
    )

    labelled_df = models.call_sentiment_model(spark, awkward, output=output)
    relabelled_df = models.call_sentiment_label(spark, awkward, models=output)
    assert collect_sorted_tuples(relabelled_df) == collect_sorted_tuples(
        labelled_df, "job_name", "predicted_sentiment"
    )


def test_churn_scores_ignore_holdout_labels_future_activity_and_duplicates(
    spark, awkward, data
):
    tables = {name: read_input_rows(awkward, name) for name in CUSTOMER_TABLES}
    for label in tables["churn_labels"]:
        label.update(churn_date=None, churn_reason="changed")
        if label["customer_id"].endswith(("0", "5")):
            label["churned"] = int(label["churned"] != 1)
    future_ticket = {
        "customer_id": "CUST000011",
        "created_date": date(2024, 5, 1),
        "escalated": True,
        "satisfaction_score": 1,
    }
    tables["support_tickets"] += [
        future_ticket | {"ticket_id": f"later {n}"} for n in range(5)
    ]
    tables["billing_payments"] *= 2

    def train_and_score(data_dir):
        return dict(
            collect_sorted_tuples(
                models.churn_model_train_score(spark, data_dir),
                "customer_id",
                "churn_probability",
            )
        )

    baseline_scores = train_and_score(awkward)
    assert len(baseline_scores) == len(tables["churn_labels"])
    assert all(0 <= probability <= 1 for probability in baseline_scores.values())
    assert train_and_score(data.fill(**tables)) == pytest.approx(
        baseline_scores, abs=1e-9
    )


@pytest.mark.parametrize(
    ("labels", "chance"),
    [
        ({}, None),
        ({"C5": 1}, 0.5),
        ({"C1": 0, "C5": 1}, 0),
        ({"C1": 1, "C2": 1}, 1),
        ({"C1": 1, "C2": 0}, 0.5),
    ],
)
def test_churn_model_handles_insufficient_training_data(spark, data, labels, chance):
    data_dir = data.fill(
        churn_labels=[
            {"customer_id": customer_id, "account_id": "A", "churned": churned}
            for customer_id, churned in labels.items()
        ]
    )
    scores = collect_sorted_tuples(
        models.churn_model_train_score(spark, data_dir), "churn_probability"
    )
    assert scores == [(pytest.approx(chance),)] * len(labels)


@pytest.mark.parametrize("source", ["sample", "awkward", "empty"])
def test_scorecard_refit_converges_to_zero_gradient(
    spark, test_data, awkward, data, source
):
    data_dir = {
        "sample": str(test_data / "sf0.1"),
        "awkward": awkward,
        "empty": data.path,
    }[source]
    scorecard_rows = rows_of(models.scorecard_refit(spark, data_dir))
    churn_labels = {
        row["customer_id"]: row["churned"] == 1
        for row in read_input_rows(data_dir, "churn_labels")
    }
    weights = np.log([row["odds_ratio"] for row in scorecard_rows])
    gradient, counts = weights.copy(), np.zeros(8)
    for account in (
        row
        for row in read_input_rows(data_dir, "accounts")
        if row["customer_id"] in churn_labels
    ):
        contract = account["contract_type"]
        tenure = (
            np.nan if account["tenure_months"] is None else account["tenure_months"]
        )
        features = np.array(
            [
                1,
                contract == "Month-to-Month",
                contract == "One Year",
                tenure < 6,
                6 <= tenure <= 11,
                tenure > 36,
                (account["monthly_charge"] or 0) > 100,
                account["autopay_enabled"] is False,
            ]
        )
        gradient += features * (
            1 / (1 + np.exp(-features @ weights)) - churn_labels[account["customer_id"]]
        )
        counts += features

    assert [row["term"] for row in scorecard_rows] == [
        "base",
        "month_to_month",
        "one_year",
        "tenure_under_6",
        "tenure_6_to_11",
        "tenure_over_36",
        "charge_over_100",
        "no_autopay",
    ]
    assert [row["customers"] for row in scorecard_rows] == list(counts)
    assert np.abs(gradient).max() < 1e-8


@pytest.mark.parametrize("source", ["sf0.01", "sf0.1", "awkward"])
def test_usage_segmentation_converges_to_compact_clusters(
    spark, test_data, awkward, output, source
):
    data_dir = awkward if source == "awkward" else str(test_data / source)
    result_df = models.customer_usage_segments(spark, data_dir, output=output)
    assignments = pd.DataFrame(rows_of(result_df)).set_index("customer_id").sort_index()

    usage = (
        pd.DataFrame(read_input_rows(data_dir, "usage_data"))
        .drop_duplicates()
        .set_index("customer_id")
    )
    features = usage[["voice_minutes", "sms_count", "data_usage_gb"]].astype(float)
    means = features.where(features >= 0).groupby("customer_id").mean().fillna(0)
    np.testing.assert_allclose(assignments.iloc[:, :3], means)

    log_means = np.log1p(means)
    points = (log_means - log_means.mean()) / log_means.std(ddof=0)
    centroids = points.groupby(assignments.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == assignments.segment).mean() >= 0.98
    if source != "awkward":
        assert (
            squared_distances[np.arange(len(assignments)), assignments.segment].sum()
            <= 0.2 * (points**2).to_numpy().sum()
        )
    segment_sizes = collect_sorted_tuples(
        read_output_table(result_df, output, "usage_segment_centres"),
        "segment",
        "customers",
    )
    assert dict(segment_sizes) == assignments.segment.value_counts().to_dict()


def test_usage_segmentation_converges_with_dense_cluster_and_inactive_customers(
    spark, data
):
    features = (
        np.random.default_rng(0)
        .lognormal(np.log([900, 300, 40]), 0.05, (3000, 3))
        .round()
        .astype(int)
    )
    features[:1000] = 0
    usage = [
        {
            "usage_id": str(n),
            "customer_id": str(n),
            "voice_minutes": voice,
            "sms_count": sms,
            "data_usage_gb": gb,
        }
        for n, (voice, sms, gb) in enumerate(features.tolist())
    ]
    assignments = pd.DataFrame(
        rows_of(models.customer_usage_segments(spark, data.fill(usage_data=usage)))
    )
    log_means = np.log1p(assignments.iloc[:, 1:4])
    points = (log_means - log_means.mean()) / log_means.std(ddof=0)
    squared_distances = (
        (
            points.to_numpy()[:, None]
            - points.groupby(assignments.segment).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments.segment).mean() >= 0.98


@pytest.mark.parametrize(
    "minutes",
    [
        [],
        [7],
        [7, 7],
        [1, 2, 2],
        [0] * 300 + [1000, 1001, 1002, 2**31 - 1],
        [0] * 300 + list(range(5000, 5005)),
    ],
)
def test_segment_count_equals_distinct_points_capped_at_five(spark, data, minutes):
    usage = [
        {
            "usage_id": str(n),
            "customer_id": str(n),
            "usage_month": "",
            "voice_minutes": value,
            "data_usage_gb": Decimal("0.10"),
        }
        for n, value in enumerate(minutes)
    ]
    segments_df = models.customer_usage_segments(spark, data.fill(usage_data=usage))
    assignments = set(
        collect_sorted_tuples(segments_df, "avg_voice_minutes", "segment")
    )
    assert len(assignments) == len(set(minutes))
    assert {segment for _, segment in assignments} == set(
        range(min(5, len(assignments)))
    )


def test_sentiment_model_meets_holdout_accuracy_threshold(spark, test_data, output):
    result_df = models.call_sentiment_model(
        spark, str(test_data / "sf0.1"), output=output
    )
    test_rows = [
        row
        for row in rows_of(result_df)
        if row["is_test"] and row["sentiment_label"] in sentiment.SENTIMENTS
    ]
    accuracy = np.mean(
        [row["predicted_sentiment"] == row["sentiment_label"] for row in test_rows]
    )
    assert len(test_rows) >= 200
    assert accuracy >= 0.7
    assert collect_sorted_tuples(
        read_output_table(result_df, output, "sentiment_model_report"),
        "test_rows",
        "accuracy",
    ) == [(len(test_rows), pytest.approx(accuracy))]

    # Score an unseen synthetic call with the saved model.
    unseen_df = spark.sql(
        "SELECT 'Awful, I am fed up and want to cancel.' AS transcript_text"
    )
    reloaded_model = models.load_model(spark, output, "sentiment_model")
    assert (
        sentiment.predict(reloaded_model, unseen_df).first().predicted_sentiment
        == "negative"
    )


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [
        (
            ["negative", "positive", "negative", None],
            ["positive", "positive", "negative", "negative"],
        ),
        (
            ["neutral", "positive", "negative", "Positive"],
            ["positive", "positive", "negative", "negative"],
        ),
        (["negative", "neutral", None, None], ["neutral"] * 4),
        (["negative", None, "", "Positive"], [None] * 4),
    ],
)
def test_sentiment_model_fits_only_on_labelled_training_calls(
    spark, data, labels, predicted
):
    # Synthetic calls. The first is in the test set, and the last two have no text.
    texts = ["lovely", "lovely", "awful", "awful 7", "", None]
    data_dir = data.fill(
        raw_transcriptions=make_ledger_rows(
            transcript_text=texts, sentiment_label=[*labels, "neutral", "neutral"]
        )
    )
    assert [
        row[-1]
        for row in collect_sorted_tuples(models.call_sentiment_model(spark, data_dir))
    ] == predicted
