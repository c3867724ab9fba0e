"""Logistic regression model that predicts churn from account details and prior activity."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, expr, lit, when

from trunkline.functions.customers import has_churned
from trunkline.functions.identifiers import is_held_out
from trunkline.functions.measures import zero_if_null, ratio
from trunkline.functions.scorecard import CHURN_SCORECARD
from trunkline.operators.churn.activity import Activity, with_activity_features

_NON_FEATURE_COLUMNS = ("customer_id", "churned", "is_test")
_REG_PARAM = 0.01


def build_model_inputs(
    labels: DataFrame, customers: DataFrame, accounts: DataFrame, activity: Activity
) -> DataFrame:
    """Return one row per label with ``customer_id``, ``churned``, ``is_test`` and non-null numeric features.

    Features depend only on the customer's own data, so there is no leakage from the test set.
    """
    rule_flags = (
        bool_or(expr(rule.condition)).alias(rule.name) for rule in CHURN_SCORECARD.rules
    )
    enriched = (
        with_activity_features(labels.select("customer_id", "churned"), activity)
        .join(customers.select("customer_id", "credit_score"), "customer_id", "left")
        .join(accounts.groupBy("customer_id").agg(*rule_flags), "customer_id", "left")
    )
    features = (
        zero_if_null(value.cast("double")).alias(name)
        for name, value in _feature_expressions().items()
    )
    is_test = is_held_out(col("customer_id")).alias("is_test")
    return enriched.select("customer_id", "churned", is_test, *features)


def train(inputs: DataFrame) -> PipelineModel | None:
    """Fit the model on the training set. Return ``None`` if the training set is empty."""
    train_df = inputs.filter(~col("is_test")).withColumn(
        "label", has_churned().cast("double")
    )
    if train_df.isEmpty():
        return None
    assembler = VectorAssembler(
        inputCols=inputs.drop(*_NON_FEATURE_COLUMNS).columns, outputCol="features"
    )
    return Pipeline(
        stages=[assembler, LogisticRegression(regParam=_REG_PARAM, tol=1e-5)]
    ).fit(train_df)


def score(model: PipelineModel | None, inputs: DataFrame) -> DataFrame:
    """Replace the feature columns with ``churn_probability``, which defaults to 0.5 if ``model`` is ``None``."""
    if model is None:
        return inputs.select(*_NON_FEATURE_COLUMNS, lit(0.5).alias("churn_probability"))
    probability = vector_to_array(col("probability"))[1]
    return model.transform(inputs).select(
        *_NON_FEATURE_COLUMNS, probability.alias("churn_probability")
    )


def held_out_quality(scores: DataFrame) -> DataFrame:
    """Return one row of test set metrics: row count, area under the ROC curve and Brier score."""
    test_df = scores.filter("is_test").withColumn("label", has_churned().cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(
        test_df
    )
    return test_df.agg(
        count("*").alias("test_rows"),
        when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        avg((col("churn_probability") - col("label")) ** 2).alias("brier_score"),
    )


def _feature_expressions() -> dict[str, Column]:
    """Return the feature expressions, keyed by name.

    Counts and measurements are clipped so that outliers from fleet customers and faulty meters don't
    dominate the fit. Each feature is 0 for a baseline customer, and missing values are also imputed as 0.
    """

    def clip(value: Column, low: float, high: float) -> Column:
        return when(value < low, low).when(value > high, high).otherwise(value)

    credit_score = col("credit_score")
    count_cols = (
        "tickets",
        "unresolved_tickets",
        "escalated_tickets",
        "failed_payments",
        "late_payments",
    )
    return {
        **{rule.name: col(rule.name) for rule in CHURN_SCORECARD.rules},
        **{name: clip(col(name), 0, 6) for name in count_cols},
        "satisfaction": col("avg_satisfaction") - 4,
        "usage_trend": clip(ratio("recent_data_usage_gb", "avg_data_usage_gb"), 0, 2)
        - 1,
        "call_drop_rate": clip(col("avg_call_drop_rate"), 0, 10),
        "latency": clip(col("avg_latency_ms"), 0, 200) / 100,
        "unmeasured": col("avg_call_drop_rate").isNull(),
        "credit": when(credit_score.between(300, 850), (credit_score - 650) / 100),
    }
