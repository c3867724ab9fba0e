"""Detect licences with a trained paragraph classifier.

A multinomial logistic regression over sparse word n-grams classifies each paragraph as a licence family, *unknown*
(some other licence) or *none*. It is trained on the families' names and notices inserted into real corpus text.
Held-out examples calibrate its probabilities and the confidence threshold for assigning a family. Each finding
must then be confirmed by matching against that family's templates.

A paragraph may declare several licences, so each family is also scored independently on every sentence that
declares a licence, with mentions of other licences masked.

The model is a few thousand rows of weights. It is broadcast, and the scan runs in a single pass without a shuffle.
"""

import random
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from trunkline.llm.adam import Adam
from trunkline.llm.buffers import slice_batches
from trunkline.llm.corpus import bounded_sample, select_keyed_texts, map_with_model
from trunkline.llm.licence_texts import (
    FAMILIES,
    HARD_NEGATIVES,
    OTHER_LICENCES,
    STATEMENT_TEMPLATES,
    VERSIONS,
    LicenceFamily,
)
from trunkline.llm.ngrams import PAIR, TRIPLE, WORD, Vocabulary, hash_ngrams

UNKNOWN, NONE = "unknown", "none"
_NGRAM_SHAPES = (WORD, PAIR, TRIPLE)
_MIN_EXCERPT_NGRAMS = 15
_PLACEHOLDER_TOKEN = "xxxx"
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+(?=[^\s\d])")
_STATEMENT_PREFIX_PATTERN = re.compile(
    "|".join(re.escape(text.partition("{}")[0]) for text in STATEMENT_TEMPLATES),
    re.IGNORECASE,
)
_LICENCE_KEYWORD_PATTERN = re.compile(
    r"licen[cs]|lizenz|copyright|rights|public domain", re.IGNORECASE
)
_FINDING_TYPE = pa.struct(
    {
        "paragraph": pa.int32(),
        "licence": pa.string(),
        "terms": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
    }
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "findings": pa.list_(_FINDING_TYPE)})


@dataclass(frozen=True)
class LicenceTrainingConfig:
    """Training settings for the licence classifier.

    Background paragraphs are sampled from at most ``max_documents`` whole documents, capped at ``max_bytes`` in
    total. ``max_false_naming`` is the target false positive rate: the approximate fraction of paragraphs outside
    every family that may be assigned one before template confirmation.
    """

    max_documents: int = 500
    max_bytes: int = 4 * 2**20
    examples_per_family: int = 300
    steps: int = 120
    l2: float = 2e-5
    max_false_naming: float = 0.005
    min_similarity: float = 0.8
    seed: int = 0


@dataclass(frozen=True)
class LicenceModel:
    """A trained classifier. ``weights`` has rows for each family, unknown and none. Its last column is the bias."""

    families: Mapping[str, LicenceFamily]
    features: np.ndarray
    weights: np.ndarray
    min_probability: float
    min_similarity: float


def train_licences(
    docs: DataFrame,
    families: Mapping[str, LicenceFamily] = FAMILIES,
    config: LicenceTrainingConfig = LicenceTrainingConfig(),
) -> LicenceModel:
    """Fit and calibrate the classifier. ``families`` must be ordered from most to least restrictive."""
    texts = select_keyed_texts(docs).select("doc_id", "text")
    sizes = texts.select("doc_id", octet_length("text").alias("size"))
    sample = texts.join(
        bounded_sample(sizes, "doc_id", config.max_documents, config.max_bytes),
        "doc_id",
    )
    paragraphs = {
        line
        for row in sample.collect()
        for line in row["text"].split("\n")
        if line.strip()
    }
    return fit_licences(
        sorted(
            line for line in paragraphs if not _LICENCE_KEYWORD_PATTERN.search(line)
        ),
        families,
        config,
    )


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return ``doc_id``, ``licence``, ``terms``, ``probability``, ``similarity`` and ``findings`` per input row.

    Each line is treated as a paragraph. ``findings`` lists every licence detected in each paragraph, most
    restrictive first and then by position, and the summary columns come from the first finding. Low-confidence or
    unconfirmed findings are labelled ``unknown`` and sorted last. If there are no findings, as with null or empty
    text, the licence is ``none`` and the other summary columns are null.

    Texts are never truncated. Duplicate rows and rows with a null ``doc_id`` are processed normally. Other
    columns are ignored, and empty input produces empty output.
    """
    scanned = map_with_model(
        select_keyed_texts(docs).select("doc_id", "text"),
        model,
        _scan_batches,
        from_arrow_schema(_SCAN_SCHEMA),
    )
    top_finding = get("findings", 0)
    detail_cols = (
        top_finding[name].alias(name) for name in ("terms", "probability", "similarity")
    )
    return scanned.select(
        "doc_id",
        coalesce(top_finding["licence"], lit(NONE)).alias("licence"),
        *detail_cols,
        "findings",
    )


def fit_licences(
    background: Sequence[str],
    families: Mapping[str, LicenceFamily] = FAMILIES,
    config: LicenceTrainingConfig = LicenceTrainingConfig(),
) -> LicenceModel:
    """Fit and calibrate the classifier using ``background`` paragraphs that contain no licence statements."""
    rng = random.Random(config.seed)
    background = [*background, *HARD_NEGATIVES]
    # Build the vocabulary without corpus text, whose words would outweigh a licence statement in a long paragraph.
    snippets, _, _ = _generate_examples(
        HARD_NEGATIVES, families, config.examples_per_family, rng
    )
    features, counts = np.unique(
        hash_ngrams(snippets, _NGRAM_SHAPES)[1], return_counts=True
    )
    vocabulary = Vocabulary(features[counts >= 3])
    _, paragraphs, labels = _generate_examples(
        background, families, config.examples_per_family, rng
    )
    rows, columns = _build_design_matrix(paragraphs, vocabulary)

    weights = np.zeros((len(families) + 2, len(vocabulary.features) + 1))
    optimiser = Adam({"weights": weights})
    for step in range(config.steps):
        errors = _predict_probabilities(weights, rows, columns)
        errors[labels, np.arange(len(labels))] -= 1
        gradient = np.array(
            [
                np.bincount(columns, class_errors[rows], weights.shape[1])
                for class_errors in errors
            ]
        ) / len(labels)
        optimiser.step(
            {"weights": gradient + config.l2 * weights},
            rate=0.4 * (1 - step / config.steps),
        )

    _, paragraphs, labels = _generate_examples(
        background, families, config.examples_per_family // 3, rng
    )
    held_out = _build_design_matrix(paragraphs, vocabulary)

    def compute_log_loss(scale: float) -> float:
        return -np.log(
            _predict_probabilities(scale * weights, *held_out)[
                labels, np.arange(len(labels))
            ]
            + 1e-12
        ).sum()

    weights *= min(np.geomspace(0.25, 4, 17), key=compute_log_loss)
    negative_scores = _predict_probabilities(weights, *held_out)[
        : len(families), labels >= len(families)
    ].max(axis=0)
    min_probability = max(
        0.5, np.quantile(negative_scores, 1 - config.max_false_naming, method="higher")
    )
    return LicenceModel(
        families,
        vocabulary.features,
        weights,
        float(min_probability),
        config.min_similarity,
    )


class _TemplateMatcher:
    """Matches paragraphs against licence names and notices using word unigrams and bigrams."""

    def __init__(self, model: LicenceModel):
        family_texts = {
            name: family.names + family.notices
            for name, family in model.families.items()
        }
        self._templates = {
            name: [self._grams(text) for text in texts]
            for name, texts in family_texts.items()
        }
        all_texts = {UNKNOWN: OTHER_LICENCES} | family_texts
        self._owners = {
            self._folded(text): name
            for name, texts in all_texts.items()
            for text in texts
        }
        negative_text = f" {self._folded(' '.join(HARD_NEGATIVES))} "
        ambiguous_names = [
            text for text in self._owners if f" {text} " in negative_text
        ]
        self._everyday = {*ambiguous_names, *map(str.capitalize, ambiguous_names)}
        longest_first = "|".join(sorted(self._owners, key=len, reverse=True))
        pattern = longest_first.replace(" ", r"[\W_]+").replace("license", "licen[cs]e")
        self._wording = re.compile(rf"(?<![^\W_])({pattern})(?![^\W_])", re.IGNORECASE)

    def named(self, paragraph: str) -> set[str]:
        """Return the families with a full template match, plus unknown if the paragraph names another licence."""
        return set(map(self._owner, self._wording.findall(paragraph))) - {None}

    def alone(self, paragraph: str, family: str) -> str:
        """Mask other licences with the paragraph's shortest mention of ``family``, or a placeholder if it has none."""
        mentions = [
            mention
            for mention in self._wording.findall(paragraph)
            if self._owner(mention) == family
        ]
        replacement = min(mentions, key=len, default=_PLACEHOLDER_TOKEN)
        return self._wording.sub(
            lambda match: match[0] if self._owner(match[0]) == family else replacement,
            paragraph,
        )

    def similarity(
        self, paragraph: str, family: str, beside: Iterable[str] = ()
    ) -> float:
        """Return the highest n-gram containment, in either direction, between the paragraph and a family template.

        A template is skipped if the paragraph contains a longer template from another family that includes it,
        or if it shares most of its n-grams with a template from a family in ``beside``.
        """
        text_grams = self._grams(paragraph)
        competing = [
            grams
            for name, group in self._templates.items()
            for grams in group
            if name != family and grams <= text_grams
        ]
        excluded = [grams for name in beside for grams in self._templates.get(name, ())]
        candidates = (
            grams
            for grams in self._templates[family]
            if not any(grams < c for c in competing)
            and not any(2 * len(grams & e) > len(grams) for e in excluded)
        )
        excerpt_size = max(len(text_grams), _MIN_EXCERPT_NGRAMS)
        return max(
            (
                len(grams & text_grams) / min(len(grams), excerpt_size)
                for grams in candidates
            ),
            default=0.0,
        )

    def _owner(self, mention: str) -> str | None:
        """Look up the family of a name or notice. Ambiguous names like "mit" and "cc by" only count in capitals."""
        return (
            None
            if mention in self._everyday
            else self._owners.get(self._folded(mention))
        )

    @staticmethod
    def _folded(text: str) -> str:
        return " ".join(
            re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
        )

    @classmethod
    def _grams(cls, text: str) -> frozenset:
        words = cls._folded(text).split()
        return frozenset([*words, *pairwise(words)])


def _scan_batches(
    model: LicenceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(model.features)
    matcher = _TemplateMatcher(model)
    licence_order = [*model.families, UNKNOWN]
    for batch in slice_batches(batches, "text"):
        lines = pc.split_pattern(batch["text"], "\n")
        paragraphs = lines.flatten()
        doc_indices = pc.list_parent_indices(lines).to_numpy()
        offsets = lines.offsets.to_numpy()
        probabilities = _predict_probabilities(
            model.weights, *_build_design_matrix(paragraphs, vocabulary)
        )
        findings = [[] for _ in range(len(batch))]
        flagged = np.flatnonzero(probabilities[-1] < 0.5)
        texts = paragraphs.take(flagged).to_pylist()
        for index, text, detected in zip(
            flagged,
            texts,
            _classify_sentences(texts, model, vocabulary, matcher),
            strict=True,
        ):
            prediction = _classify_paragraph(
                text, probabilities[:, index], model, matcher
            )
            if prediction["licence"] != UNKNOWN or detected.keys() <= {UNKNOWN}:
                detected[prediction["licence"]] = prediction
            position = {"paragraph": index - offsets[doc_indices[index]]}
            findings[doc_indices[index]].extend(
                position | finding for finding in detected.values()
            )
        for doc_findings in findings:
            doc_findings.sort(
                key=lambda finding: licence_order.index(finding["licence"])
            )
        yield pa.record_batch([batch["doc_id"], findings], schema=_SCAN_SCHEMA)


def _classify_paragraph(
    paragraph: str,
    probabilities: np.ndarray,
    model: LicenceModel,
    matcher: _TemplateMatcher,
) -> dict:
    best_index = probabilities[: len(model.families)].argmax()
    name = list(model.families)[best_index]
    similarity = matcher.similarity(paragraph, name)
    if (
        probabilities[best_index] > model.min_probability
        and similarity >= model.min_similarity
    ):
        terms = model.families[name].terms
        return {
            "licence": name,
            "terms": terms,
            "probability": probabilities[best_index],
            "similarity": similarity,
        }
    return {
        "licence": UNKNOWN,
        "terms": UNKNOWN,
        "probability": 1 - probabilities[-1],
        "similarity": similarity,
    }


def _classify_sentences(
    paragraphs: Sequence[str],
    model: LicenceModel,
    vocabulary: Vocabulary,
    matcher: _TemplateMatcher,
) -> list[dict[str, dict]]:
    """Return the highest-probability sentence-level finding per licence for each paragraph."""
    findings = [{} for _ in paragraphs]

    def score_texts(texts: list[str]) -> Iterable[np.ndarray]:
        return (
            _predict_probabilities(
                model.weights, *_build_design_matrix(pa.array(texts), vocabulary)
            ).T
            if texts
            else ()
        )

    def record_finding(
        para_index: int, name: str, probability: float, similarity: float
    ) -> None:
        if (
            name not in findings[para_index]
            or probability > findings[para_index][name]["probability"]
        ):
            licence_fields = {
                "licence": name,
                "terms": UNKNOWN if name == UNKNOWN else model.families[name].terms,
            }
            findings[para_index][name] = licence_fields | {
                "probability": probability,
                "similarity": similarity,
            }

    sentences = [
        (para_index, part)
        for para_index, text in enumerate(paragraphs)
        for part in _SENTENCE_END.split(text)
    ]
    candidates, masked_sentences = [], []
    for (para_index, sentence), scores in zip(
        sentences, score_texts([text for _, text in sentences]), strict=True
    ):
        if scores[-1] >= 0.5:
            continue
        mentioned = matcher.named(sentence)
        if UNKNOWN in mentioned or (
            not mentioned
            and scores[-2] > model.min_probability
            and _STATEMENT_PREFIX_PATTERN.search(sentence)
        ):
            record_finding(para_index, UNKNOWN, 1 - scores[-1], 0.0)
        for label, name in enumerate(model.families):
            masked = matcher.alone(sentence, name)
            similarity = matcher.similarity(
                masked, name, beside=() if name in mentioned else mentioned
            )
            if similarity >= model.min_similarity:
                candidates.append(
                    (para_index, label, name in mentioned, 1 - scores[-1], similarity)
                )
                masked_sentences.append(masked)
    for (para_index, label, is_exact, any_licence_prob, similarity), scores in zip(
        candidates, score_texts(masked_sentences), strict=True
    ):
        # Renormalise without the other families, since they may also apply. Exclude unknown too on an exact match.
        probability = scores[label] / (
            scores[label] + scores[-1] + (0 if is_exact else scores[-2])
        )
        if probability > model.min_probability:
            record_finding(
                para_index, list(model.families)[label], probability, similarity
            )
        else:
            record_finding(para_index, UNKNOWN, any_licence_prob, similarity)
    return findings


def _build_design_matrix(
    paragraphs: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero row and column indices of the binary design matrix. The last (bias) column is always set."""
    rows, columns = vocabulary.present(*hash_ngrams(paragraphs, _NGRAM_SHAPES))
    all_rows = np.arange(len(paragraphs))
    return np.append(rows, all_rows), np.append(
        columns, np.full_like(all_rows, len(vocabulary.features))
    )


def _predict_probabilities(
    weights: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    logits = np.array(
        [np.bincount(rows, class_weights[columns]) for class_weights in weights]
    )
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _generate_examples(
    background: Sequence[str],
    families: Mapping[str, LicenceFamily],
    count: int,
    rng: random.Random,
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Generate synthetic examples, returning the class-defining snippets, their full paragraphs and their labels."""

    def sample_words(max_words: int) -> str:
        words = rng.choice(background).split()
        start = rng.randrange(len(words))
        return " ".join(words[start : start + rng.randint(1, max_words)])

    def make_statement(name: str) -> str:
        return rng.choice(STATEMENT_TEMPLATES).format(name + rng.choice(VERSIONS))

    def make_family_example(family: LicenceFamily) -> str:
        if not family.notices or rng.random() < 0.6:
            return make_statement(rng.choice(family.names))
        return rng.choice(family.notices)

    def make_unknown_example() -> str:
        synthetic_name = f"{sample_words(2)} {rng.choice(('License', 'Public License', 'Community Licence'))}"
        return make_statement(rng.choice((synthetic_name, rng.choice(OTHER_LICENCES))))

    def add_context(snippet: str) -> str:
        before, after = (
            sample_words(120) if rng.random() < 0.3 else "" for _ in range(2)
        )
        return f"{before} {snippet or rng.choice(background)} {after}"

    by_class = [
        [make_family_example(family) for _ in range(count)]
        for family in families.values()
    ]
    by_class.append([make_unknown_example() for _ in range(3 * count)])
    mentions = [
        f"{sample_words(4)} {rng.choice(('license', 'licence'))} {sample_words(4)}"
        for _ in range(count)
    ]
    by_class.append(
        [*rng.choices(HARD_NEGATIVES, k=2 * count), *mentions, *[""] * (8 * count)]
    )
    snippets = [snippet for examples in by_class for snippet in examples]
    labels = np.repeat(
        np.arange(len(by_class)), [len(examples) for examples in by_class]
    )
    return pa.array(snippets), pa.array(map(add_context, snippets)), labels
