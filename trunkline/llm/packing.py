"""Pack documents into fixed-capacity token sequences using bulk-synchronous best-fit bin packing.

Each superstep places at most one item into each gap (the free space in a sequence), in parallel:

1. Empty sequences are opened according to a lower bound on what the pending pieces need.
2. Gaps and items are range-sorted together by descending size, and a distributed running sum counts the gaps
   that are still free at each row.
3. An item takes its *successor*: the nearest preceding free gap, which is the smallest it fits in. Items competing
   for the same gap are ordered by rank, and each later one gets the next gap. As in bracket matching, an item
   and its gap are adjacent among the rows with the same count, so a small window pairs them.
4. Gap sizes are updated, the state is materialized, and the next superstep begins.

Pieces much smaller than the gaps are grouped into bundles, which are unbundled if they remain unmatched. The
number of supersteps therefore scales with the logarithm of the capacity, not with the pieces per sequence. Packing
uses only the lengths; token ids are shuffled once, at the end.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    inline,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trunkline.llm.buffers import slice_batches
from trunkline.llm.corpus import select_keyed_texts
from trunkline.llm.tokens import Encoder
from trunkline.operators.ordered import ROWS_PER_BLOCK, Ordering, with_running_sum
from trunkline.operators.rows import empty_dataframe, union_all
from trunkline.sources.workspace import leaves_only_its_result, materialize

_TEXT_BYTES_PER_BATCH = 2**22
# Approximate bundle size as a fraction of the typical gap. Smaller bundles pack tighter but take more supersteps.
_BUNDLE_SHARE = 0.3
_GAP, _ITEM, _PLACED = 0, 1, 2
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
        "ids": pa.binary(),
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_bytes: int | None = 4,
) -> DataFrame:
    """Return one row per packed piece, with the ``tokenize_into_pieces`` columns, ``sequence_id`` and ``offset``.

    A null or empty text yields only ``end_id``, and long texts are not truncated. Every row is packed,
    including documents repeated by a mix and rows with a null ``doc_id``. Ties between pieces of equal
    length are broken by ``doc_id``. Other columns are ignored, and empty input gives empty output.
    """
    tokenized = tokenize_into_pieces(docs, tokenizer_file, capacity, end_id, id_bytes)
    pieces = materialize(tokenized.withColumn("row", monotonically_increasing_id()))
    placements = best_fit(pieces.select("row", "doc_id", "piece", "length"), capacity)
    return pieces.join(placements.select("row", "sequence_id", "offset"), "row").drop(
        "row"
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_bytes: int | None = 4,
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``.

    Token ids are little-endian and take ``id_bytes`` each; ``ids`` is omitted if ``id_bytes`` is None. The
    checksum is always computed over their four-byte encoding.

    ``end_id`` is appended to each document. Only documents that exceed the capacity are split; the first piece may
    be shorter and the rest are full. The tokenizer is broadcast, so executors do not need access to its file.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    tokenize = partial(_tokenize_and_chunk, definition, capacity, end_id, id_bytes)
    pieces = (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(tokenize, from_arrow_schema(_PIECE_SCHEMA))
    )
    return pieces if id_bytes else pieces.drop("ids")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with its ``ids`` and piece ``offsets``."""
    sorted_parts = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        col("parts")["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), col("parts")["offset"].alias("offsets")
    )


@leaves_only_its_result
def best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece using best-fit bin packing.

    ``pieces`` must be materialized and have ``doc_id``, ``piece`` and a ``length`` of at most ``capacity``.

    A piece's ``rank`` is the inclusive running sum of lengths, with pieces sorted longest first. It
    identifies the piece, breaks ties and groups adjacent pieces into bundles. A sequence's id is the rank of
    its first piece.
    """
    with_sort_key = pieces.withColumn("spare", capacity - col("length"))
    ordering = Ordering.of(with_sort_key, ["spare", "doc_id", "piece"])
    ranked = materialize(
        with_running_sum(with_sort_key, ordering, col("length"), "rank").drop("spare")
    )

    state = ranked.where(col("length") < capacity).select(
        lit(_ITEM).alias("kind"), col("length").alias("size"), "rank"
    )
    placements = [
        empty_dataframe(
            pieces.sparkSession, "rank bigint, sequence_id bigint, offset bigint"
        )
    ]
    while (census := _Census.of(state, capacity)).items.any():
        step_result = materialize(_superstep(state, census, capacity))
        placements.append(
            step_result.where(col("kind") == _PLACED).select(
                "rank", "sequence_id", "offset"
            )
        )
        state = step_result.where(col("kind") != _PLACED).select("kind", "size", "rank")

    full_piece_defaults = {
        "sequence_id": coalesce("sequence_id", "rank"),
        "offset": coalesce("offset", lit(0)),
    }
    return (
        ranked.join(union_all(placements), "rank", "left")
        .withColumns(full_piece_defaults)
        .drop("rank")
    )


@dataclass(frozen=True)
class _Census:
    """Histograms of gap sizes and pending piece sizes, each with one bin per size up to the capacity."""

    gaps: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> "_Census":
        counts = np.zeros((2, capacity + 1), np.int64)
        for kind, size, count in state.groupBy("kind", "size").count().collect():
            counts[kind, size] = count
        return cls(counts[_GAP], counts[_ITEM])

    @property
    def rows(self) -> int:
        return int(self.items.sum() + self.gaps[self.shortest :].sum())

    @property
    def shortest(self) -> int:
        return int(np.flatnonzero(self.items)[0])

    def sequences_needed(self) -> int:
        """Return a lower bound on the number of new sequences needed.

        For each size, pieces at least that long need enough total space, and enough slots, in gaps at least as large.
        """
        sizes = np.arange(len(self.items))
        capacity = sizes[-1]
        space_bound = -(
            -_reverse_cumsum((self.items - self.gaps) * sizes)[1:].max() // capacity
        )
        items = _reverse_cumsum(self.items)
        gaps = _reverse_cumsum(self.gaps)
        slot_bound = max(
            -((gaps[size::size].sum() - items[size]) // (capacity // size))
            for size in np.flatnonzero(self.items)
        )
        return int(max(0, space_bound, slot_bound))

    def bundle_size(self, num_new_sequences: int) -> int:
        """Return the target bundle size in tokens, or 1 if every piece can get its own gap."""
        gaps = np.append(self.gaps[:-1], num_new_sequences)
        if (_reverse_cumsum(gaps - self.items) >= 0).all():
            return 1
        gaps[: self.shortest] = 0
        cumulative_space = np.cumsum(gaps * np.arange(len(gaps)))
        return max(
            1,
            int(
                _BUNDLE_SHARE
                * np.searchsorted(cumulative_space, cumulative_space[-1] / 2)
            ),
        )


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts[::-1])[::-1]


def _superstep(state: DataFrame, census: _Census, capacity: int) -> DataFrame:
    """Run one round of matching items to gaps. Return the updated gaps, pending pieces and placed pieces."""
    num_new_sequences = census.sequences_needed()
    new_gaps = state.sparkSession.range(num_new_sequences).select(
        lit(_GAP).alias("kind"),
        lit(capacity).cast("bigint").alias("size"),
        col("id").alias("rank"),
    )
    usable_gaps = state.where((col("kind") == _GAP) & (col("size") >= census.shortest))
    tasks = max(
        state.sparkSession.sparkContext.defaultParallelism,
        math.ceil(census.rows / ROWS_PER_BLOCK),
    )
    items = _bundle_pieces(
        state.where(col("kind") == _ITEM), census.bundle_size(num_new_sequences), tasks
    )
    events = materialize(
        union_all([items, usable_gaps, new_gaps]).withColumn(
            "spare", capacity - col("size")
        )
    )

    is_gap = col("kind") == _GAP
    sort_keys = ["spare", "kind", "rank"]
    with_free_count = with_running_sum(
        events, Ordering.of(events, sort_keys), when(is_gap, 1).otherwise(-1), "free"
    )
    # Within a level, gaps and items alternate, with at most one gap and one item per size.
    by_level = _repartition_round_robin(
        with_free_count.withColumn("level", col("free") + col("kind")), "level", tasks
    )
    window = Window.partitionBy("task", "level").orderBy(sort_keys)
    event = struct("size", "rank")
    matched = by_level.withColumn(
        "partner",
        when(is_gap, lead(event).over(window)).otherwise(lag(event).over(window)),
    )
    return matched.select(inline(_next_state_rows(capacity))).where(
        col("size").between(1, capacity - 1)
    )


def _bundle_pieces(pending: DataFrame, bundle_size: int, tasks: int) -> DataFrame:
    """Group pieces into items with ``members``: one item per long piece, and short pieces bundled by adjacent rank."""
    member = struct("rank", "size")
    is_short = 2 * col("size") <= bundle_size
    long_pieces = pending.where(~is_short).withColumn("members", array(member))
    short_pieces = pending.where(is_short).withColumn(
        "bundle", floor(col("rank") / bundle_size)
    )
    by_bundle = _repartition_round_robin(short_pieces, "bundle", tasks).groupBy(
        "task", "bundle", "kind"
    )
    bundles = by_bundle.agg(
        F.sum("size").alias("size"),
        F.min("rank").alias("rank"),
        sort_array(collect_list(member)).alias("members"),
    )
    return long_pieces.unionByName(bundles.drop("task", "bundle"))


def _repartition_round_robin(df: DataFrame, group_id_col: str, tasks: int) -> DataFrame:
    """Partition small groups round-robin by id, so a superstep's task and file counts scale with its row count."""
    return df.withColumn(
        "task", pmod(col(group_id_col), lit(tasks)).cast("int")
    ).repartitionById(tasks, "task")


def _next_state_rows(capacity: int) -> Column:
    """Build the next-state rows for a gap or item from its ``partner``, which is null if unmatched."""
    size = col("size")
    members = col("members")
    partner = col("partner")
    null = lit(None).cast("bigint")

    def build_row(
        kind: int,
        size: Column,
        rank: Column,
        sequence_id: Column = null,
        offset: Column = null,
    ) -> Column:
        fields = {
            "kind": lit(kind),
            "size": size,
            "rank": rank,
            "sequence_id": sequence_id,
            "offset": offset,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def place_member(member: Column, index: Column) -> Column:
        preceding_sizes = F.slice(members, 1, index)["size"]
        offset = aggregate(
            preceding_sizes,
            capacity - partner["size"],
            lambda acc, length: acc + length,
        )
        sequence_id = when(partner["size"] == capacity, col("rank")).otherwise(
            partner["rank"]
        )
        return build_row(_PLACED, member["size"], member["rank"], sequence_id, offset)

    gap_id = when(size == capacity, partner["rank"]).otherwise(col("rank"))
    return (
        when(
            col("kind") == _GAP,
            array(build_row(_GAP, size - coalesce(partner["size"], lit(0)), gap_id)),
        )
        .when(
            partner.isNull(),
            transform(
                members, lambda member: build_row(_ITEM, member["size"], member["rank"])
            ),
        )
        .otherwise(transform(members, place_member))
    )


def _tokenize_and_chunk(
    definition: Broadcast,
    capacity: int,
    end_id: int,
    id_bytes: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        encoder = encoder or Encoder(definition.value)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        output_ids = ids.astype(f"<u{id_bytes or 4}")
        if not np.array_equal(output_ids, ids):
            raise ValueError(f"the id {ids.max()} does not fit in {id_bytes} bytes")
        doc_bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
        pieces = []
        for doc_id, (doc_start, doc_end) in zip(
            batch["doc_id"].to_pylist(), doc_bounds, strict=True
        ):
            for piece, (start, end) in enumerate(
                pairwise([doc_start, *reversed(range(doc_end, doc_start, -capacity))])
            ):
                payload = output_ids[start:end].tobytes() if id_bytes else None
                pieces.append(
                    (
                        doc_id,
                        piece,
                        start - doc_start,
                        end - start,
                        zlib.crc32(ids[start:end]),
                        payload,
                    )
                )
        yield pa.record_batch(
            list(map(list, zip(*pieces, strict=True))), schema=_PIECE_SCHEMA
        )
