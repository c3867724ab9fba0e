"""Caller sentiment classification, trained on manually labelled transcripts.

The model is naive Bayes over hashed term frequencies. It needs no vocabulary, works in any language and
trains in one pass over the calls.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, collect_set, count, count_if, lit

from trunkline.functions.identifiers import is_held_out
from trunkline.functions.measures import ratio
from trunkline.operators.calls.transcripts import get_latest_calls

SENTIMENTS = ("negative", "neutral", "positive")

# Match a word or a single Han character, since Han script is written without spaces.
_TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{M}&&[^\p{IsHan}]]+"


def calls_with_text(ledger: DataFrame) -> DataFrame:
    """Return calls with a non-empty transcript, along with their ``sentiment_label`` and ``is_test`` flag."""
    calls = get_latest_calls(ledger, "transcript_text", "sentiment_label").filter(
        col("transcript_text") != ""
    )
    is_test = is_held_out(col("job_name")).alias("is_test")
    return calls.select("job_name", is_test, "sentiment_label", "transcript_text")


def train(calls: DataFrame) -> PipelineModel | None:
    """Fit the model on labelled calls in the training set. Return ``None`` if there are none."""
    train_df = calls.filter(~col("is_test") & col("sentiment_label").isin(*SENTIMENTS))
    class_labels = sorted(train_df.agg(collect_set("sentiment_label")).first()[0])
    if not class_labels:
        return None
    stages = [
        RegexTokenizer(
            inputCol="transcript_text",
            outputCol="tokens",
            pattern=_TOKEN_PATTERN,
            gaps=False,
        ),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=2**16),
        NaiveBayes(),
        IndexToString(
            inputCol="prediction", outputCol="predicted_sentiment", labels=class_labels
        ),
    ]
    label_index = array_position(lit(class_labels), col("sentiment_label")) - 1
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", label_index.cast("double"))
    )


def predict(model: PipelineModel | None, calls: DataFrame) -> DataFrame:
    """Add ``predicted_sentiment`` based on ``transcript_text``. It is null if ``model`` is ``None``."""
    if model is None:
        return calls.withColumn("predicted_sentiment", lit(None).cast("string"))
    return model.transform(calls).select(*calls.columns, "predicted_sentiment")


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled test calls and the model's accuracy on them."""
    test_df = predictions.filter(
        col("is_test") & col("sentiment_label").isin(*SENTIMENTS)
    )
    correct_count = count_if(col("predicted_sentiment") == col("sentiment_label"))
    return test_df.agg(
        count("*").alias("test_rows"),
        ratio(correct_count, count("*")).alias("accuracy"),
    )
