"""Machine learning jobs for churn, scorecard weights, usage segments and call sentiment."""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trunkline.operators.calls import sentiment
from trunkline.operators.churn import model, rates, refit, segments
from trunkline.operators.churn.activity import ACTIVITY_TABLES, Activity
from trunkline.operators.churn.rates import CHURN_PERIOD_START
from trunkline.schemas import LEDGER_TABLE
from trunkline.session import cached
from trunkline.sources.inputs import read_table, read_tables
from trunkline.sources.tables import Table, save_table, make_unique_label
from trunkline.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def load_model(spark: SparkSession, folder: str, name: str) -> PipelineModel | None:
    """Load the ``churn_model`` or ``sentiment_model`` from the latest completed training run under ``folder``."""
    model_path = Table(spark, f"{folder}/{name}_report").read().first()["model_path"]
    return model_path and PipelineModel.load(model_path)


def churn_model_train_score(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CHURN_PERIOD_START,
    output: str | None = None,
) -> DataFrame:
    """Train and save a churn model, report its holdout metrics and save each customer's score."""
    folder = resolve_output_folder(spark, output)
    labels, customers, accounts, *activity_dfs = read_tables(
        spark, data_dir, "churn_labels", "customers", "accounts", *ACTIVITY_TABLES
    )
    inputs = model.build_model_inputs(
        labels, customers, accounts, Activity.before(*activity_dfs, cutoff)
    )
    inputs = save_table(inputs, "churn_model_inputs", folder)
    fitted_model = model.train(inputs)
    scores = save_table(model.score(fitted_model, inputs), "churn_scores", folder)
    _save_model(fitted_model, model.held_out_quality(scores), folder, "churn_model")
    return scores


def churn_model_score(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str,
    cutoff: date = CHURN_PERIOD_START,
) -> DataFrame:
    """Score every customer, labelled or not, with the churn model saved under ``models``."""
    customers, accounts, *activity_dfs = read_tables(
        spark, data_dir, "customers", "accounts", *ACTIVITY_TABLES
    )
    placeholder_labels = customers.select(
        "customer_id", lit(None).cast("int").alias("churned")
    )
    inputs = model.build_model_inputs(
        placeholder_labels, customers, accounts, Activity.before(*activity_dfs, cutoff)
    )
    return model.score(load_model(spark, models, "churn_model"), inputs).drop(
        "churned", "is_test"
    )


def scorecard_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate each scorecard rule's weight from observed churn, expressed as an odds ratio."""
    return refit.refit_weights(
        rates.join_labels(*read_tables(spark, data_dir, "accounts", "churn_labels"))
    )


def customer_usage_segments(
    spark: SparkSession, data_dir: str, *, count: int = 5, output: str | None = None
) -> DataFrame:
    """Cluster customers by voice, message and data usage, and save each segment's centroid and size."""
    folder = resolve_output_folder(spark, output)
    with cached(
        segments.build_usage_profiles(read_table(spark, data_dir, "usage_data"))
    ) as profiles:
        segmented_df = save_table(
            segments.with_segments(profiles, count), "usage_segments", folder
        )
    save_table(
        segments.compute_segment_centres(segmented_df), "usage_segment_centres", folder
    )
    return segmented_df


def call_sentiment_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train and save a sentiment model, report its holdout accuracy and label every call."""
    folder = resolve_output_folder(spark, output)
    with cached(
        sentiment.calls_with_text(read_table(spark, data_dir, LEDGER_TABLE))
    ) as calls:
        fitted_model = sentiment.train(calls)
        labelled_df = sentiment.predict(fitted_model, calls).drop("transcript_text")
        predictions = save_table(labelled_df, "call_sentiment", folder)
    _save_model(
        fitted_model, sentiment.evaluate_holdout(predictions), folder, "sentiment_model"
    )
    return predictions


def call_sentiment_label(
    spark: SparkSession, data_dir: str, *, models: str
) -> DataFrame:
    """Label every call with the sentiment model saved under ``models``."""
    calls = sentiment.calls_with_text(read_table(spark, data_dir, LEDGER_TABLE))
    labelled_df = sentiment.predict(load_model(spark, models, "sentiment_model"), calls)
    return labelled_df.select("job_name", "predicted_sentiment")


def _save_model(
    fitted_model: PipelineModel | None, quality: DataFrame, folder: str, name: str
) -> None:
    """Save the model as a new version. The report is written last and marks that version as current."""
    model_path = fitted_model and f"{folder}/{name}/{make_unique_label('version')}"
    if fitted_model:
        fitted_model.save(model_path)
    report = save_table(
        quality.withColumn("model_path", lit(model_path).cast("string")),
        f"{name}_report",
        folder,
    )
    log.info("%s: %s", name, report.first().asDict())
