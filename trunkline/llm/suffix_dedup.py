"""Byte-level deduplication that uses suffix arrays to remove every occurrence of a long repeated substring.

The ``stretches`` module co-locates identical substrings of the minimum length in one shard. Each shard's suffixes
are sorted with the deep-shallow algorithm, and those that share a prefix of that length identify the duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trunkline.llm.buffers import (
    Texts,
    intervals_to_mask,
    find_marked_runs,
    slice_batches,
    expand_run_indices,
)
from trunkline.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from trunkline.llm.stretches import WindowSettings, gaps_between, with_matched_spans
from trunkline.llm.suffix_sort import KEY_BYTES, rank_suffixes


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 2**20,
    stretches_per_anchor: int = 1000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes for each input row.

    A byte of the UTF-8 text is removed if it is in a substring of ``min_bytes`` bytes that also occurs at another
    position, including an overlapping one in the same text. All occurrences are removed, and a span boundary may
    split a multi-byte character. ``n_spans`` counts the maximal runs of removed bytes. The last two arguments
    bound the shard size and do not affect the result.

    Null text is treated as empty, and texts are never truncated. A duplicate row counts as another occurrence of
    its text. Rows with a null ``doc_id`` are excluded from matching and keep all their bytes. Other columns are
    ignored, and empty input gives empty output.
    """
    if min_bytes < KEY_BYTES:
        raise ValueError(f"min_bytes must be at least {KEY_BYTES}")
    windows = WindowSettings(
        min_bytes, 2 * min_bytes // 5, shard_bytes, stretches_per_anchor, in_words=False
    )
    texts = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, col("text").cast("binary").alias("body")
    )
    with_spans = with_matched_spans(
        texts, windows, partial(_find_duplicates_in_shard, min_bytes)
    )
    return with_spans.mapInArrow(
        _remove_matched_spans,
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary",
    )


def _find_duplicates_in_shard(min_bytes: int, stretches: pa.Table) -> pa.Table:
    texts = Texts.of(stretches["body"])
    stretch_idx, pos = expand_run_indices(np.diff(texts.offsets) - min_bytes + 1)
    starts = texts.offsets[stretch_idx] + pos
    ranks = rank_suffixes(texts.data, starts, min_bytes)
    occurrences = np.bincount(
        ranks, weights=stretches["copies"].to_numpy()[stretch_idx]
    )
    dup_starts = starts[occurrences[ranks] > 1]

    rows, span_starts, span_stops = find_marked_runs(
        intervals_to_mask(dup_starts, dup_starts + min_bytes, len(texts.data)),
        texts.offsets,
    )
    matched = stretches.select(["digest", "first_doc"]).take(rows)
    return pa.table(
        {
            "digest": matched["digest"],
            "from_doc": matched["first_doc"],
            "start": span_starts,
            "stop": span_stops,
        }
    )


def _remove_matched_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "body"):
        bodies = batch["body"].to_pylist()
        gaps = [
            gaps_between(spans, len(body))
            for body, spans in zip(bodies, batch["spans"], strict=True)
        ]
        cleaned_bodies = [
            b"".join(body[gap] for gap in doc_gaps)
            for body, doc_gaps in zip(bodies, gaps, strict=True)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(body) for body in bodies],
                "n_removed": [
                    len(body) - len(cleaned)
                    for body, cleaned in zip(bodies, cleaned_bodies, strict=True)
                ],
                "n_spans": [len(doc_gaps) - 1 for doc_gaps in gaps],
                "kept": cleaned_bodies,
            }
        )
