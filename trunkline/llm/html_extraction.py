"""Extract the main text of web pages with a recurrent block labeller.

Each page is parsed into a sequence of leaf blocks. Every block is encoded as a vector of tag path, hashed word
and layout features, and a bidirectional LSTM classifies it in the context of the whole sequence. This keeps
short lines inside an article while dropping long ones in the comments section.

No manual labels are needed. The labeller trains on synthetic pages that ``page_layouts`` generates from corpus
text, and on blocks with unambiguous markup from a sample of real pages. The model is broadcast, and extraction
runs in a single pass without a shuffle.
"""

import math
import random
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, octet_length

from trunkline.llm.buffers import sizes_to_offsets, tokenize_lowercase, slice_batches
from trunkline.llm.corpus import bounded_sample, map_with_model, text_or_empty
from trunkline.llm.html_blocks import Block, leaf_blocks
from trunkline.llm.lstm import BiLstm
from trunkline.llm.page_layouts import PAGE_SECTIONS, generate_labelled_page
from trunkline.operators.sizing import repartition_small_input

_WORD_BUCKETS = 64
_MIN_PAGES_PER_STEP = 5
_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "form", "nav"})
_KIND_BY_NAME = {
    name: f"~{kind}"
    for kind, (_, names) in PAGE_SECTIONS.items()
    for name in names.split()
}
_BOILERPLATE_KINDS = frozenset(_KIND_BY_NAME.values()) - {"~article"}
# Names of six or more characters also match as prefixes, as in "commentlist".
_KNOWN_NAME_PATTERN = re.compile(
    r"\.("
    + "|".join(
        name + r"\b" * (len(name) < 6)
        for name in sorted(_KIND_BY_NAME, key=len, reverse=True)
    )
    + ")"
)


@dataclass(frozen=True)
class LabellerTrainingConfig:
    """Settings for training on synthetic pages plus up to ``max_pages`` whole real pages (``max_bytes`` in total)."""

    max_pages: int = 150
    max_bytes: int = 4 * 2**20
    composed_pages: int = 2000
    width: int = 32
    epochs: int = 6
    seed: int = 0


@dataclass(frozen=True)
class BlockLabeller:
    """A trained block classifier. ``steps`` maps path features (tags and name tokens) to feature indices."""

    steps: Mapping[str, int]
    network: BiLstm

    def main_texts(self, pages: Sequence[str]) -> list[str]:
        """Return the main text of each page, batching pages with similar block counts for inference."""
        parsed = [leaf_blocks(html) for html in pages]
        texts = [""] * len(pages)
        by_size = sorted(
            (len(blocks).bit_length(), index)
            for index, blocks in enumerate(parsed)
            if blocks
        )
        for _, bucket in groupby(by_size, key=lambda entry: entry[0]):
            indices = [index for _, index in bucket]
            lengths = np.array([len(parsed[index]) for index in indices])
            is_main = (
                self.network.logits(
                    _build_feature_vectors(
                        [parsed[index] for index in indices], self.steps
                    ),
                    lengths,
                )
                > 0
            )
            for index, mask in zip(
                indices, np.split(is_main, sizes_to_offsets(lengths)[1:-1]), strict=True
            ):
                texts[index] = "\n".join(
                    block.text for block in compress(parsed[index], mask)
                )
        return texts


def train_labeller(
    pages: DataFrame, config: LabellerTrainingConfig = LabellerTrainingConfig()
) -> BlockLabeller:
    """Train a labeller on a corpus with ``page_id`` and ``html`` columns. Deterministic for the same rows."""
    sizes = pages.select("page_id", octet_length("html").alias("size"))
    sampled_ids = bounded_sample(sizes, "page_id", config.max_pages, config.max_bytes)
    sampled_pages = pages.select("page_id", "html").join(sampled_ids, "page_id")
    return fit_labeller(sorted(row["html"] for row in sampled_pages.collect()), config)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its length ``n_chars`` for each input row.

    The text contains the article's blocks in document order, one per line, with entities decoded and whitespace
    collapsed. It is empty for null or empty HTML and for pages without an article. Malformed markup is parsed on
    a best-effort basis, and pages are never truncated. Duplicate rows and rows with a null ID or URL are
    processed normally. Other columns are ignored, and empty input produces empty output.
    """
    inputs = repartition_small_input(pages).select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    extracted = map_with_model(
        inputs, labeller, _extract_batches, "page_id bigint, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def fit_labeller(
    html_pages: Sequence[str], config: LabellerTrainingConfig = LabellerTrainingConfig()
) -> BlockLabeller:
    """Fit a labeller from a sample of real HTML pages."""
    real_pages = [blocks for blocks in map(leaf_blocks, html_pages) if blocks]
    paragraphs = [
        block.text for block in chain.from_iterable(real_pages) if not block.link_chars
    ]
    rng = random.Random(config.seed)
    examples = [
        generate_labelled_page(paragraphs, rng) for _ in range(config.composed_pages)
    ]
    examples += [(blocks, _labels_from_markup(blocks)) for blocks in real_pages]
    pages, labels = zip(
        *((blocks, page_labels) for blocks, page_labels in examples if blocks),
        strict=True,
    )

    doc_freq = Counter(
        feature
        for blocks in pages
        for feature in set().union(*map(_extract_path_features, blocks))
    )
    vocabulary = {
        feature: i
        for i, feature in enumerate(
            sorted(f for f in doc_freq if doc_freq[f] >= _MIN_PAGES_PER_STEP)
        )
    }
    inputs = [
        _build_feature_vectors([blocks], vocabulary).astype(np.float16)
        for blocks in pages
    ]
    network = BiLstm.random(inputs[0].shape[1], config.width, config.seed)
    network.fit(inputs, labels, config.epochs)
    return BlockLabeller(vocabulary, network)


def _extract_batches(
    labeller: BlockLabeller, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        texts = labeller.main_texts(batch["html"].to_pylist())
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _labels_from_markup(blocks: Sequence[Block]) -> np.ndarray:
    """Derive weak labels from semantic markup.

    The label is 1 for prose directly inside a non-boilerplate article, 0 for blocks in boilerplate elements or
    outside the page's article, and -1 (unlabelled) otherwise.
    """
    has_article = any(
        block.element.tag == "h1" and "article" in block.path for block in blocks
    )

    def label_block(block: Block) -> int:
        if (
            block.path & _BOILERPLATE_TAGS
            or has_article
            and "article" not in block.path
        ):
            return 0
        is_prose = (
            block.element.tag in ("p", "h1", "h2")
            and block.element.box.tag == "article"
        )
        return (
            1
            if has_article
            and is_prose
            and not _extract_path_features(block) & _BOILERPLATE_KINDS
            else -1
        )

    return np.array([label_block(block) for block in blocks], np.int8)


def _extract_path_features(block: Block) -> frozenset[str]:
    """Return the block's path, innermost tag and section kinds. Kinds let rare names share weights with synonyms."""
    kinds = map(_KIND_BY_NAME.get, _KNOWN_NAME_PATTERN.findall(" ".join(block.path)))
    return block.path | {"<" + block.element.tag, *kinds}


def _build_feature_vectors(
    pages: Sequence[Sequence[Block]], vocabulary: Mapping[str, int]
) -> np.ndarray:
    """Build one vector per block from multi-hot path features, hashed term frequencies and layout features."""
    blocks = list(chain.from_iterable(pages))
    vectors = np.zeros((len(blocks), len(vocabulary) + _WORD_BUCKETS), np.float32)
    for vector, block in zip(vectors, blocks, strict=True):
        vector[
            [
                vocabulary[feature]
                for feature in _extract_path_features(block)
                if feature in vocabulary
            ]
        ] = 1

    words = tokenize_lowercase(
        pa.array([block.text for block in blocks], pa.large_string())
    )
    word_counts = np.diff(words.offsets)
    flat_indices = np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, word_counts) + (
        words.hashes() % _WORD_BUCKETS
    ).view(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(len(blocks), -1)
    vectors[:, len(vocabulary) :] = bucket_counts / (word_counts[:, None] + 3)
    return np.hstack(
        [
            vectors,
            np.array(
                [layout for page in pages for layout in _extract_layout_features(page)],
                np.float32,
            ),
        ]
    )


def _extract_layout_features(blocks: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    """Yield each block's length, link density, DOM distance to the previous block and headline, and context."""
    prose_chars = Counter()
    for block in blocks:
        prose_chars[block.element.box] += max(0, len(block.text) - block.link_chars)
    max_prose_chars = max(1, *prose_chars.values())
    previous = blocks[0]
    has_semantic_markup = any(block.path & {"article", "main"} for block in blocks)
    headline_depth = math.inf
    min_depth_since_headline = 0
    for block in blocks:
        min_depth_since_headline = min(min_depth_since_headline, block.shallowest)
        if block.element.tag == "h1":
            headline_depth = min_depth_since_headline = block.element.depth
        yield (
            1.0,
            min(math.log(len(block.text)), 7) / 3.5 - 1,
            min(block.link_chars / len(block.text), 1),
            block.text[-1] in ".!?。",
            min(previous.element.depth - block.shallowest, 4) / 2,
            min(block.element.depth - block.shallowest, 4) / 2,
            block.element.box is previous.element.box,
            block.element.path == previous.element.path,
            prose_chars[block.element.box] / max_prose_chars,
            headline_depth - min_depth_since_headline <= 1,
            headline_depth - min_depth_since_headline <= 2,
            has_semantic_markup and not block.path & {"article", "main"},
        )
        previous = block
