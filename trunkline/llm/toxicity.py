"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

A single task fits the model with FTRL-proximal on a bounded sample of the labelled documents. L1 regularization
keeps the weights sparse. They are broadcast, so scoring is a single pass over all texts without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from trunkline.llm.buffers import slice_batches
from trunkline.llm.corpus import bounded_sample, select_keyed_texts, map_with_model
from trunkline.llm.ftrl import FtrlProximal
from trunkline.llm.ngrams import (
    HASH_BITS,
    PAIR,
    SKIP_ONE,
    SKIP_TWO,
    WORD,
    Vocabulary,
    distinct_pairs,
    hash_ngrams,
    sigmoid,
)

NGRAM_SHAPES = (WORD, PAIR, SKIP_ONE, SKIP_TWO)
# Fallback when there are too few examples to learn a bias. Negative, so texts default to non-toxic.
_DEFAULT_BIAS = -1.0


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Training settings. The sample is limited to ``max_examples`` whole documents and ``max_bytes`` in total.

    These limits also bound the model size: there is at most one weight per n-gram that occurs in at least
    ``min_documents`` sampled documents. ``gram_value`` scales two-word features relative to unigrams.
    """

    max_examples: int = 50_000
    max_bytes: int = 48 * 2**20
    min_documents: int = 3
    gram_value: float = 0.2
    smoothing: float = 5.0
    epochs: int = 4
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over sorted ``features``. Log-odds are ``bias`` plus the weights of the features present."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Fit a model to ``labels.toxic``. The result is deterministic regardless of partitioning.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to toxic. Documents with a null or
    duplicate id are excluded. With no training examples, the model scores every text below 0.5.
    """
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = select_keyed_texts(docs).select("doc_id", "text")
    sizes = texts.select("doc_id", octet_length("text").alias("size")).join(
        valid_labels, "doc_id"
    )
    sampled = valid_labels.join(
        bounded_sample(sizes, "doc_id", training.max_examples, training.max_bytes),
        "doc_id",
    )
    examples = (
        texts.join(broadcast(sampled), "doc_id")
        .repartition(1)
        .sortWithinPartitions("doc_id")
    )
    fitted = examples.mapInArrow(
        partial(_fit, training),
        "features array<bigint>, weights array<double>, bias double",
    )
    features, weights, bias = fitted.first() or ([], [], _DEFAULT_BIAS)
    return ToxicityModel(np.array(features, np.int64), np.array(weights), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if the score is at least 0.5) for each row.

    The score depends only on the text, which is never truncated. Null or empty texts are scored from the bias
    alone. Rows with a duplicate or null ``doc_id`` are scored normally. Other columns are ignored, and empty
    input produces empty output.
    """
    scored = map_with_model(
        select_keyed_texts(docs).select("doc_id", "text"),
        model,
        _score_batches,
        "doc_id bigint, score double",
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _score_batches(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(model.features)
    for batch in slice_batches(batches, "text"):
        text_indices, feature_indices = vocabulary.present(
            *hash_ngrams(batch["text"], NGRAM_SHAPES)
        )
        logits = model.bias + np.bincount(
            text_indices, model.weights[feature_indices], minlength=len(batch)
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": sigmoid(logits)})


def _fit(
    training: ToxicityTrainingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    examples, labels = [], []
    for batch in slice_batches(batches, "text"):
        text_indices, features = distinct_pairs(
            *hash_ngrams(batch["text"], NGRAM_SHAPES)
        )
        examples += np.split(
            features.astype(np.int32),
            np.searchsorted(text_indices, np.arange(1, len(batch))),
        )
        labels += batch["toxic"].to_pylist()
    if not labels:
        return

    features = _find_frequent_features(np.concatenate(examples), training.min_documents)
    for i, example in enumerate(examples):
        lower, upper = (
            np.searchsorted(features, example, side) for side in ("left", "right")
        )
        examples[i] = np.append(lower[upper > lower], len(features)).astype(np.int32)
    scales = _compute_feature_scales(features, examples, labels, training)

    learner = FtrlProximal(
        len(scales), training.alpha, training.beta, training.l1, training.l2
    )
    for epoch in range(training.epochs):
        for i in np.random.default_rng(epoch).permutation(len(labels)):
            learner.learn(examples[i], scales[examples[i]], labels[i])
    weights = learner.weights() * scales
    nonzero = np.flatnonzero(weights[:-1])
    bias = weights[-1] or _DEFAULT_BIAS
    yield pa.record_batch(
        {
            "features": [features[nonzero].astype(np.int64)],
            "weights": [weights[nonzero]],
            "bias": [bias],
        }
    )


def _find_frequent_features(features: np.ndarray, min_count: int) -> np.ndarray:
    features.sort()
    shifted = features[min_count - 1 :]
    frequent = shifted[shifted == features[: len(shifted)]]
    return frequent[np.diff(frequent, prepend=np.int32(-1)) > 0]


def _compute_feature_scales(
    features: np.ndarray,
    examples: list[np.ndarray],
    labels: list[int],
    training: ToxicityTrainingSettings,
) -> np.ndarray:
    """Return the scale of each feature, followed by 1 for the bias term.

    Toxic documents consist mostly of neutral words. Scaling each feature by its absolute log-count ratio (Wang and
    Manning, 2012) prevents the many uninformative features from outweighing the few informative ones.
    """
    counts = np.zeros((2, len(features) + 1))
    for feature_indices, label in zip(examples, labels, strict=True):
        counts[label, feature_indices] += 1
    prior = (counts[:, -1:] + 1) / (len(labels) + 2)
    log_clean, log_toxic = np.log(counts[:, :-1] / prior + training.smoothing)
    return np.append(
        np.abs(log_toxic - log_clean)
        * np.where(features >> HASH_BITS, training.gram_value, 1),
        1,
    )
