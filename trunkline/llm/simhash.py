"""Near-duplicate detection using BK-trees of SimHash fingerprints.

Fingerprints within Hamming distance r agree on at least one of any r + 1 disjoint sets of bits. Applying this
recursively assigns the distinct fingerprints to overlapping buckets of bounded size, such that every matching pair
shares a bucket. Each bucket is indexed as a BK-tree, and the trees are stored in shards. Each shard is then sent to
the tasks that hold its queries: by broadcast if the whole index fits the session's broadcast threshold, and otherwise
by a shuffle join, so that no executor needs more than a bounded part of the index.

Fingerprints are deduplicated before the search, and each task emits a spanning forest of its matches instead of
all pairs.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    shiftleft,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

from trunkline.functions.arrays import evaluate_once
from trunkline.llm.bk_tree import BkForest
from trunkline.llm.columns import index_range, words
from trunkline.llm.components import connected_components, build_spanning_stars
from trunkline.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    select_documents_by_key,
)
from trunkline.operators.lookup import lookup_join
from trunkline.operators.rows import union_all
from trunkline.operators.sizing import fits_broadcast
from trunkline.sources.workspace import leaves_only_its_result, materialize

_FOREST_FIELDS = [field.name for field in fields(BkForest)]
_HASHES_PER_CHUNK = 2**16 - 1


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate detection.

    ``shingle_words`` and ``radius`` define a match. The other settings bound the work per task and do not
    affect the result.
    """

    shingle_words: int = 3
    radius: int = 3
    tree_size: int = 1024
    shard_size: int = 8192
    blocks_per_shard: int = 2


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the key, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents match if their fingerprints are within Hamming distance ``radius``, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null, empty and blank texts have fingerprint 0 and are matched
    normally; texts are never truncated. Duplicate rows are preserved, different texts that share a ``doc_id`` may
    be treated as connected, and rows with a null ``doc_id`` are dropped. Other columns are ignored, and empty
    input gives empty output.
    """
    return cluster_fingerprints(
        materialize(fingerprints(docs, settings.shingle_words)), settings
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each component, with all its original columns."""
    canonical = find_near_duplicates(docs, settings).filter("doc_id = component_id")
    return select_documents_by_key(
        docs,
        materialize(
            canonical.groupBy("doc_id").agg(F.min("checksum").alias("checksum"))
        ),
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's key and SimHash ``fingerprint``, the strict bitwise majority of its shingle hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle yields one shingle of all its words.
    """

    def hash_shingles(tokens: Column) -> Column:
        num_shingles = greatest(
            size(tokens) - shingle_words + 1, least(size(tokens), lit(1))
        )
        return transform(
            index_range(num_shingles),
            lambda start: xxhash64(
                concat_ws(" ", *(get(tokens, start + i) for i in range(shingle_words)))
            ),
        )

    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    hashed = texts.select(
        *DOCUMENT_KEY, evaluate_once(words(lowercased), hash_shingles).alias("hashes")
    )
    return hashed.mapInArrow(
        _compute_fingerprints, "doc_id bigint, checksum bigint, fingerprint bigint"
    )


def cluster_fingerprints(
    prints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame with ``doc_id`` and ``fingerprint`` columns."""
    joined = lookup_join(
        prints,
        _find_fingerprint_components(prints, settings),
        "fingerprint",
        spread_by="doc_id",
    )
    return joined.select(*prints.columns, "component_id")


@leaves_only_its_result
def _find_fingerprint_components(
    prints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    distinct_fingerprints = materialize(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        _links(_assign_buckets(distinct_fingerprints, settings), settings)
    )
    return distinct_fingerprints.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = batch["hashes"].offsets.to_numpy()
        hash_bytes = batch["hashes"].values.to_numpy().view(np.uint8).reshape(-1, 8)
        bit_counts = np.zeros((len(batch), 64), np.int64)
        for row, stop in enumerate(offsets[1:]):
            for start in range(offsets[row], stop, _HASHES_PER_CHUNK):
                bits = np.unpackbits(
                    hash_bytes[start : min(stop, start + _HASHES_PER_CHUNK)]
                ).reshape(-1, 64)
                bit_counts[row] += bits.sum(axis=0, dtype=np.uint16)
        majority = np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(
            np.int64
        )
        yield batch.select(DOCUMENT_KEY).append_column(
            "fingerprint", pa.array(majority)
        )


def _assign_buckets(df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign distinct fingerprints to overlapping buckets so that every matching pair shares a ``bucket``.

    An oversized bucket is split on the bits that vary among its members, so dense clusters of near duplicates
    split as reliably as unrelated fingerprints. A bucket with at most ``radius`` varying bits has at most
    ``2 ** radius`` members and is not split.
    """
    all_bits = lit(-1).cast("bigint")
    (initial_masks,) = (
        df.sparkSession.range(1)
        .select(_disjoint_masks(all_bits, settings.radius + 1))
        .first()
    )
    pending = df.withColumns({"bucket": all_bits, "masks": lit(initial_masks)})
    finished = []
    while True:
        child_bucket = xxhash64(
            "bucket", "mask", col("fingerprint").bitwiseAND(col("mask"))
        )
        exploded = pending.withColumn("mask", explode("masks"))
        entries = materialize(
            exploded.select("fingerprint", "node", child_bucket.alias("bucket"))
        )

        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = entries.groupBy("bucket").agg(
            count("*").alias("members"), varying_bits.alias("varying")
        )
        needs_split = (col("members") > settings.tree_size) & (
            bit_count("varying") > settings.radius
        )
        masks = _disjoint_masks(col("varying"), settings.radius + 1)
        oversized = materialize(
            bucket_stats.filter(needs_split).select("bucket", masks.alias("masks"))
        )
        if oversized.isEmpty():
            return union_all([*finished, entries])

        with_masks = lookup_join(
            entries, oversized, "bucket", "left", spread_by="fingerprint"
        )
        finished.append(
            materialize(with_masks.filter(col("masks").isNull()).drop("masks"))
        )
        pending = with_masks.filter(col("masks").isNotNull())


def _disjoint_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits round-robin across ``num_masks`` disjoint masks."""
    single_bits = array(
        *(shiftleft(lit(1).cast("bigint"), position) for position in range(64))
    )
    set_bits = F.filter(single_bits, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(mask_idx: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_idx)
        return aggregate(
            mask_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(index_range(lit(num_masks)), build_mask)


def _links(entries: DataFrame, settings: SimHashSettings) -> DataFrame:
    num_shards = max(1, math.ceil(entries.count() / settings.shard_size))
    entries = entries.withColumn("shard", pmod(xxhash64("bucket"), lit(num_shards)))
    forest_schema = ", ".join(
        ["shard bigint", *(f"{name} array<bigint>" for name in _FOREST_FIELDS)]
    )
    forests = materialize(
        entries.groupBy("shard").applyInArrow(_build_shard, forest_schema)
    )

    block = pmod(xxhash64("fingerprint"), lit(settings.blocks_per_shard))
    queries = collect_list(struct("bucket", "fingerprint", "node"))
    blocks = entries.groupBy("shard", block.alias("block")).agg(
        queries.alias("queries")
    )
    joined = blocks.join(
        broadcast(forests) if fits_broadcast(forests) else forests, "shard"
    )
    return joined.mapInArrow(
        partial(_search_shards, settings.radius), "left bigint, right bigint"
    )


def _build_shard(entries: pa.Table) -> pa.Table:
    ordered = entries.sort_by("node")
    forest = BkForest.build(
        *(ordered[name].to_numpy() for name in ("bucket", "fingerprint", "node"))
    )
    return pa.table(
        {
            "shard": entries["shard"][:1],
            **{name: [getattr(forest, name)] for name in _FOREST_FIELDS},
        }
    )


def _search_shards(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            forest = BkForest(
                *(batch[name][row].values.to_numpy() for name in _FOREST_FIELDS)
            )
            buckets, query_fingerprints, nodes = (
                field.to_numpy() for field in batch["queries"][row].values.flatten()
            )
            left = right = np.zeros(0, np.int64)
            for query_indices, matches in forest.search(
                buckets, query_fingerprints, radius
            ):
                left, right = build_spanning_stars(
                    np.append(left, nodes[query_indices]), np.append(right, matches)
                )
            yield pa.record_batch({"left": left, "right": right})
