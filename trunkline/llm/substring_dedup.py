"""Substring deduplication that uses FM-indexes to remove passages found in an earlier document.

The ``stretches`` module co-locates identical word windows in one shard. Each shard is indexed, and its stretches
are then queried against the index for the documents that contain them. A matched interval is reported wherever
the matching statistic against earlier documents reaches the threshold.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trunkline.llm.buffers import (
    Texts,
    sizes_to_offsets,
    intervals_to_mask,
    find_marked_runs,
    slice_batches,
    expand_run_indices,
)
from trunkline.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from trunkline.llm.fm_index import FmIndex
from trunkline.llm.stretches import WindowSettings, gaps_between, with_matched_spans


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shard_bytes: int = 2**21,
    stretches_per_anchor: int = 1000,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the space-separated ``kept`` words for each input row.

    A word is removed if it is in a window of ``min_words`` words that also occurs in a document with a smaller
    ``doc_id``, ignoring whitespace differences. Windows are matched against the original input, so the first
    occurrence is always kept, as are passages repeated only within one document. The last two arguments bound
    the shard size and do not affect the result.

    Null text is treated as empty, and texts are never truncated. Rows that share a ``doc_id`` are not matched
    against each other. Rows with a null ``doc_id`` are excluded from matching and keep all their words. Other
    columns are ignored, and empty input gives empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    windows = WindowSettings(
        min_words,
        max(1, 2 * min_words // 5),
        shard_bytes,
        stretches_per_anchor,
        in_words=True,
    )
    texts = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, col("text").cast("binary").alias("body")
    )
    with_spans = with_matched_spans(
        texts, windows, partial(_find_repeated_passages_in_shard, min_words)
    )
    return with_spans.mapInArrow(
        _remove_matched_spans,
        "doc_id bigint, n_words bigint, n_removed bigint, kept string",
    )


def _find_repeated_passages_in_shard(min_words: int, stretches: pa.Table) -> pa.Table:
    words = Texts.of(stretches["body"]).words()
    symbols = words.numbers()
    first_docs = stretches["first_doc"].to_numpy()
    index = FmIndex(symbols, words.offsets, first_docs)

    # Query each stretch once for the first document that contains it, and once more to cover any later documents.
    shared = np.flatnonzero(stretches["last_doc"].to_numpy() > first_docs)
    query_rows = np.append(np.arange(len(stretches)), shared)
    query_docs = np.append(first_docs, first_docs[shared] + 1)
    sizes = np.diff(words.offsets)[query_rows]
    query_idx, pos = expand_run_indices(sizes)
    lengths = index.matching_statistics(
        symbols[words.offsets[query_rows[query_idx]] + pos],
        sizes_to_offsets(sizes),
        query_docs,
    )

    starts = np.flatnonzero(lengths >= min_words)
    rows, span_starts, span_stops = find_marked_runs(
        intervals_to_mask(starts, starts + lengths[starts], len(lengths)),
        sizes_to_offsets(sizes),
    )
    digests = stretches["digest"].take(query_rows[rows])
    return pa.table(
        {
            "digest": digests,
            "from_doc": query_docs[rows],
            "start": span_starts,
            "stop": span_stops,
        }
    )


def _remove_matched_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "body"):
        columns = {
            "doc_id": batch["doc_id"],
            "n_words": [],
            "n_removed": [],
            "kept": [],
        }
        for body, spans in zip(batch["body"].to_pylist(), batch["spans"], strict=True):
            words = body.split()
            kept_words = list(
                chain.from_iterable(
                    words[gap] for gap in gaps_between(spans, len(words))
                )
            )
            columns["n_words"].append(len(words))
            columns["n_removed"].append(len(words) - len(kept_words))
            columns["kept"].append(b" ".join(kept_words).decode())
        yield pa.record_batch(columns)
