"""Minimizer-based sharding that co-locates identical text windows in the same small shard.

An index over a whole corpus does not fit on one machine, and comparing all pairs of shards is quadratic. Instead,
each window gets an *anchor* (its minimizer): the minimum hash of the shorter windows it contains. Identical windows
have the same anchor, and adjacent windows usually do too, so a text splits into a few overlapping segments, or
*stretches*, one per anchor.

1. Only the anchors are shuffled. A stretch with a unique anchor cannot match and is filtered out.
2. Identical stretches are deduplicated, so any number of copies costs a shard no more than two.
3. The remaining stretches are sharded by anchor, and a *matcher* indexes each shard and finds its matches.
4. A frequently quoted passage can create a hot anchor with more distinct stretches than fit in a shard. These are
   reprocessed as a separate corpus in which each window is its own anchor, so that deduplication leaves one
   stretch per anchor.

Anchors only determine the shard. Windows are always compared by content.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    inline,
    inline_outer,
    least,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from trunkline.functions.arrays import evaluate_once
from trunkline.llm.buffers import Texts, mix_bits, slice_batches, expand_run_indices
from trunkline.llm.corpus import DOCUMENT_KEY
from trunkline.operators.lookup import lookup_join
from trunkline.sources.workspace import leaves_only_its_result, materialize

_WINDOWS_PER_CHUNK = 2**16
_MATCH_SCHEMA = "digest binary, from_doc bigint, start bigint, stop bigint"

# Takes a shard of distinct stretches with ``digest``, ``body``, ``copies``, ``first_doc`` and ``last_doc``. Returns
# matched spans (``start`` to ``stop``, in bytes or words), each of which applies to every document that contains
# the stretch ``digest`` and has ``doc_id >= from_doc``.
Matcher = Callable[[pa.Table], pa.Table]


@dataclass(frozen=True)
class WindowSettings:
    """Settings for windows of ``length`` bytes or words. The sharding settings do not affect the result."""

    length: int
    anchor_length: int
    shard_bytes: int
    stretches_per_anchor: int
    in_words: bool


def with_matched_spans(
    texts: DataFrame, windows: WindowSettings, matcher: Matcher
) -> DataFrame:
    """Add the sorted, possibly overlapping matched ``spans`` (null if none) to keyed rows with a ``body``."""
    texts_with_id = texts.filter(col("doc_id").isNotNull()).select(
        *DOCUMENT_KEY, "body"
    )
    return texts.join(
        _find_matched_spans(texts_with_id, windows, matcher), DOCUMENT_KEY, "left"
    )


def gaps_between(spans: pa.ListScalar, length: int) -> list[slice]:
    """Merge sorted spans and return the gaps before, between and after them: n + 1 slices for n merged spans."""
    if not spans.is_valid:
        return [slice(0, length)]
    starts, stops = (field.to_numpy() for field in spans.values.flatten())
    max_stops = np.maximum.accumulate(stops)
    has_gap = starts[1:] > max_stops[:-1]
    gap_starts = [0, *max_stops[:-1][has_gap], max_stops[-1]]
    gap_stops = [starts[0], *starts[1:][has_gap], length]
    return list(map(slice, gap_starts, gap_stops))


@leaves_only_its_result
def _find_matched_spans(
    texts: DataFrame, windows: WindowSettings, matcher: Matcher
) -> DataFrame:
    stretches = _extract_candidate_stretches(texts, windows)
    deduplicated = stretches.groupBy("anchor", "body").agg(
        count("*").alias("copies"),
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
    )
    matches = _find_matches(
        materialize(deduplicated.withColumn("digest", _digest())), windows, matcher
    )

    occurrences = stretches.select(*DOCUMENT_KEY, "digest", "origin")
    matched = lookup_join(occurrences, matches, "digest", spread_by="doc_id").filter(
        "doc_id >= from_doc"
    )
    span = struct(
        *((col("origin") + col(bound)).alias(bound) for bound in ("start", "stop"))
    )
    return matched.groupBy(DOCUMENT_KEY).agg(
        sort_array(collect_set(span)).alias("spans")
    )


def _digest() -> Column:
    return unhex(sha2("body", 256))


@leaves_only_its_result
def _find_candidate_stretches(texts: DataFrame, windows: WindowSettings) -> DataFrame:
    """Locate the stretches in each document whose anchors occur more than once in the corpus."""
    anchors = materialize(
        texts.mapInArrow(
            partial(_extract_anchors, windows),
            "doc_id bigint, checksum bigint, anchor bigint, recurs boolean, origin int, first_byte int, bytes int",
        )
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.sum(1 + col("recurs").cast("int")).alias("occurrences")
    )
    repeated_anchors = materialize(
        anchor_counts.filter("occurrences > 1").select("anchor")
    )
    return (
        lookup_join(
            anchors, repeated_anchors, "anchor", "left_semi", spread_by="doc_id"
        )
        .groupBy(DOCUMENT_KEY)
        .agg(
            sort_array(
                collect_set(struct("origin", "anchor", "first_byte", "bytes"))
            ).alias("wanted")
        )
    )


@leaves_only_its_result
def _extract_candidate_stretches(
    texts: DataFrame, windows: WindowSettings
) -> DataFrame:
    """Return each candidate stretch with its ``body``, ``digest`` and offset in the document (``origin``)."""

    def extract_substrings(body: Column) -> Column:
        return transform(
            "wanted",
            lambda item: item.withField(
                "body", substring(body, item["first_byte"] + 1, item["bytes"])
            ),
        )

    joined = texts.join(_find_candidate_stretches(texts, windows), DOCUMENT_KEY)
    stretches = joined.select(
        *DOCUMENT_KEY, inline_outer(evaluate_once(col("body"), extract_substrings))
    )
    return stretches.select(
        *DOCUMENT_KEY, "origin", "anchor", "body", _digest().alias("digest")
    )


def _find_matches(
    different: DataFrame, windows: WindowSettings, matcher: Matcher
) -> DataFrame:
    if windows.anchor_length == windows.length:
        return _match_in_shards(different, windows, matcher)
    anchor_counts = different.groupBy("anchor").count()
    hot_anchors = materialize(
        anchor_counts.filter(col("count") > windows.stretches_per_anchor).select(
            "anchor"
        )
    )
    if hot_anchors.isEmpty():
        return _match_in_shards(different, windows, matcher)

    regular, skewed = (
        lookup_join(different, hot_anchors, "anchor", how, spread_by="digest")
        for how in ("left_anti", "left_semi")
    )
    # One row represents the first document containing a stretch, and a second represents all its other copies.
    second_doc = when(
        col("last_doc") > col("first_doc"), col("first_doc") + 1
    ).otherwise(col("first_doc"))
    doc_ids = F.slice(
        array("first_doc", second_doc), 1, least(col("copies"), lit(2)).cast("int")
    )
    texts = skewed.select(
        explode(doc_ids).alias("doc_id"),
        xxhash64("body").alias("checksum"),
        "body",
        "digest",
    )
    repartitioned = materialize(
        texts.repartition(texts.sparkSession.sparkContext.defaultParallelism, "digest")
    )
    spans = with_matched_spans(
        repartitioned, replace(windows, anchor_length=windows.length), matcher
    )
    skewed_matches = spans.select(
        "digest", col("doc_id").alias("from_doc"), inline("spans")
    )
    return _match_in_shards(regular, windows, matcher).unionByName(
        materialize(skewed_matches)
    )


def _match_in_shards(
    different: DataFrame, windows: WindowSettings, matcher: Matcher
) -> DataFrame:
    total_bytes = different.agg(F.sum(octet_length("body"))).first()[0] or 1
    shard = pmod(xxhash64("anchor"), lit(math.ceil(total_bytes / windows.shard_bytes)))
    shards = different.withColumn("shard", shard).groupBy("shard")
    return materialize(
        shards.applyInArrow(lambda stretches: matcher(stretches), _MATCH_SCHEMA)
    )


def _extract_anchors(
    windows: WindowSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "body"):
        texts = Texts.of(batch["body"])
        words = texts.words() if windows.in_words else None
        tokens, offsets = (
            (words.hashes(), words.offsets) if words else (texts.data, texts.offsets)
        )
        for chunk_start in range(
            0, len(tokens) - windows.length + 1, _WINDOWS_PER_CHUNK
        ):
            chunk = tokens[
                chunk_start : chunk_start + _WINDOWS_PER_CHUNK + windows.length - 1
            ]
            text_idx, anchors, recurs, starts, stops = _split_into_stretches(
                chunk, offsets - chunk_start, windows
            )
            starts = starts + chunk_start
            stops = stops + chunk_start
            byte_starts, byte_stops = (
                (words.starts[starts], words.stops[stops - 1])
                if words
                else (starts, stops)
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(text_idx) for name in DOCUMENT_KEY},
                    "anchor": anchors.view(np.int64),
                    "recurs": recurs,
                    "origin": (starts - offsets[text_idx]).astype(np.int32),
                    "first_byte": (byte_starts - texts.offsets[text_idx]).astype(
                        np.int32
                    ),
                    "bytes": (byte_stops - byte_starts).astype(np.int32),
                }
            )


def _split_into_stretches(
    tokens: np.ndarray, offsets: np.ndarray, windows: WindowSettings
) -> tuple[np.ndarray, ...]:
    """Return each stretch's text index, anchor, whether the anchor recurs in it, and start and stop offsets."""
    length = windows.length
    hashes = _sliding_window_reduce(
        tokens.astype(np.uint64),
        windows.anchor_length,
        lambda left, right: mix_bits(left) + right,
    )
    hashes = mix_bits(hashes)
    anchors = _sliding_window_reduce(
        hashes, length - windows.anchor_length + 1, np.minimum
    )

    same_anchor = anchors[1:] == anchors[:-1]
    boundaries = np.concatenate(
        [np.flatnonzero(~same_anchor) + 1, offsets, offsets - length + 1]
    )
    boundaries = np.unique(boundaries.clip(0, len(anchors)))
    run_idx, part_idx = expand_run_indices((np.diff(boundaries) + length - 1) // length)
    starts = boundaries[run_idx] + part_idx * length
    last_windows = np.minimum(boundaries[run_idx + 1], starts + length) - 1
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + length <= offsets[text_idx + 1]
    text_idx = text_idx[in_bounds]
    starts = starts[in_bounds]
    last_windows = last_windows[in_bounds]

    # In periodic text, the anchor can slide out of the window while the next window has another occurrence of it.
    repeat_positions = np.flatnonzero(
        same_anchor & (hashes[: len(same_anchor)] == anchors[:-1])
    )
    recurs = np.searchsorted(repeat_positions, last_windows) > np.searchsorted(
        repeat_positions, starts
    )
    return text_idx, anchors[starts], recurs, starts, last_windows + length


def _sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining smaller, possibly overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values
