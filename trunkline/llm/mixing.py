"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

1. Each source gets a target word count based on its weight, capped by a maximum number of epochs.
2. Its documents are concatenated in random order, once per epoch, until the target is reached. This *stream*
   is split into blocks, and the block count is the source's quota. If there are more sources than a tree node
   should hold, adjacent sources form a *group* with a single quota, and their streams are concatenated.
3. A binary tree over the output shards splits the quotas. Each node samples its left child's share without
   replacement, so the quotas stay exact, shards get equal block counts, and their composition has the same
   distribution as under a global shuffle of the blocks.
4. A leaf holds a range of each quota's draws. A permutation maps these ranges to disjoint sets of blocks.
5. Each shard shuffles its own documents.

No step sorts a whole source or the whole mix. All randomness comes from seeded hashes, so reruns and task
retries are deterministic. Only the DataFrame API is used.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    floor,
    inline,
    inline_outer,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from trunkline.llm.columns import index_range, words
from trunkline.llm.corpus import DOCUMENT_KEY, select_keyed_rows, select_keyed_texts
from trunkline.llm.distributions import sample_multivariate_hypergeometric
from trunkline.operators.lookup import lookup_join
from trunkline.operators.ordered import Ordering, with_row_number
from trunkline.sources.workspace import materialize

MIN_SHARDS = 32
_DOCUMENTS_PER_RANGE = 1_000_000
_LEVELS_PER_STAGE = 6
# A prime larger than any quota is coprime to it, so multiplying by it modulo the quota is a permutation.
_LARGE_PRIME = 1_609_587_929_392_839_161
_DOCUMENT_COLUMNS = [*DOCUMENT_KEY, "source_id"]


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings for a mix.

    ``weights`` maps sources to weights; unlisted sources get weight 0. A sequence of weights is assigned
    cyclically to the sources in code point order, nulls last. The total word budget is ``total_share`` times
    the corpus word count, and each source is capped at ``max_epochs`` times its own word count.

    The last document in a source's stream is truncated to meet the target exactly. With ``whole_documents``
    it is included in full if at least half of it fits, and dropped otherwise.

    ``quotas_per_node`` bounds the cost of one split. It does not affect which documents are sampled.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (5, 2, 1)
    total_share: float = 1.5
    max_epochs: int = 2
    whole_documents: bool = False
    block_words: int = 2048
    shard_blocks: int = 16_384
    seed: int = 0
    quotas_per_node: int = 256


@dataclass(frozen=True)
class MixPlan:
    """The sampled documents of a mix and their shard assignments.

    ``documents`` has each document's key, ``source``, ``source_id``, ``size``, ``source_size`` and ``target``.
    ``draws`` has one row per sampled occurrence of a document: its key, ``source_id``, ``epoch``, the number
    of leading words ``taken``, its ``block``, its ``shard`` and its ``position`` within the shard.
    """

    documents: DataFrame
    draws: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return ``documents`` with each one's total words ``taken``, including repeats, and its ``shards``."""
        usage_df = self.draws.groupBy(_DOCUMENT_COLUMNS).agg(
            F.sum("taken").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        return self.documents.join(usage_df, _DOCUMENT_COLUMNS, "left").withColumns(
            {"taken": coalesce("taken", lit(0)), "shards": coalesce("shards", array())}
        )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Sample documents for the mix and assign them to shards. Texts are read once and never shuffled.

    A null, empty or blank text has size 0 and is never sampled; long texts are counted in full. A null source is
    treated like any other. Rows are deduplicated on ``doc_id``, text and source, and rows with a null
    ``doc_id`` are dropped. Other columns are ignored, and empty input gives an empty mix. Any number of
    sources is supported, up to one per document.
    """
    texts = select_keyed_texts(docs, "source").filter(col("doc_id").isNotNull())
    word_count = F.size(words(col("text"))).cast("bigint")
    doc_sizes = materialize(
        texts.select(*DOCUMENT_KEY, "source", word_count.alias("size")).distinct()
    )
    sources = materialize(source_targets(doc_sizes, config))
    # Wrap the source in a struct to make the join null-safe.
    join_key = struct("source")
    source_lookup = sources.withColumn("name", join_key).drop("source")
    documents = lookup_join(
        doc_sizes.withColumn("name", join_key),
        source_lookup,
        "name",
        spread_by="doc_id",
    )

    num_blocks, num_documents = (
        total or 0 for total in sources.agg(F.sum("quota"), F.sum("documents")).first()
    )
    num_shards = max(MIN_SHARDS, math.ceil(num_blocks / config.shard_blocks))
    groups = sources.groupBy("group").agg(F.sum("quota").alias("quota"))
    shard_map = _assign_blocks_to_shards(
        split_quotas(groups, num_blocks, num_shards, config.seed), config.seed
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("shard", "lot"), *_DOCUMENT_COLUMNS, "epoch"
    )
    # Force a sort-merge join: the optimizer underestimates the size of the exploded leaves and would broadcast them.
    draws = _sample_source_documents(documents, num_documents, config).join(
        shard_map.hint("merge"), ["group", "block"]
    )
    position = row_number().over(shard_window) - 1
    return MixPlan(
        documents.select(*_DOCUMENT_COLUMNS, "source", "size", "source_size", "target"),
        draws.select(
            *_DOCUMENT_COLUMNS,
            "source",
            "epoch",
            "taken",
            "block",
            "shard",
            position.alias("position"),
        ),
        num_shards,
    )


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(whole_documents=True)
) -> DataFrame:
    """Return one row per sampled occurrence of a document, with one randomly ordered partition per shard."""
    if not config.whole_documents:
        raise ValueError(
            "rows can only be mixed whole; use plan_mix for a mix that is exact to the word"
        )
    plan = plan_mix(docs, config)
    draws = materialize(
        plan.draws.select(
            struct(*DOCUMENT_KEY, "source").alias("key"), "shard", "position"
        )
    )
    join_key = struct(*DOCUMENT_KEY, col("row")["source"].alias("source"))
    unique_docs = (
        select_keyed_rows(docs)
        .select(join_key.alias("key"), "row")
        .dropDuplicates(["key"])
    )
    sharded_docs = unique_docs.join(draws, "key").repartitionById(plan.shards, "shard")
    return sharded_docs.sortWithinPartitions("position").select("row.*")


def source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``source`` with its ``source_id``, ``documents``, ``source_size``, ``target`` and block ``quota``.

    ``first_block`` is the offset of the source's stream within the stream of its ``group``.
    """
    by_source = doc_sizes.groupBy(col("source").isNull().alias("unnamed"), "source")
    totals = materialize(
        by_source.agg(F.sum("size").alias("source_size"), count("*").alias("documents"))
    )
    numbered = with_row_number(
        totals, Ordering.of(totals, ["unnamed", "source"]), "number"
    )
    with_ids = numbered.select(
        "source", "source_size", "documents", (col("number") - 1).alias("source_id")
    )
    sources = materialize(with_ids.withColumn("weight", _source_weight(config.weights)))

    uncapped_target = _solve_words_per_weight(sources, config) * col("weight")
    sources_per_group = max(1, math.ceil(sources.count() / config.quotas_per_node))
    block_offset = F.sum("quota").over(
        Window.partitionBy("group").orderBy("source_id")
    ) - col("quota")
    return (
        sources.withColumn(
            "target", least(_source_word_limit(config).cast("double"), uncapped_target)
        )
        .withColumn("quota", ceil(F.round("target") / config.block_words))
        .withColumn("group", floor(col("source_id") / sources_per_group))
        .withColumn("first_block", block_offset)
    )


def split_quotas(
    groups: DataFrame, num_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Distribute each ``group``'s ``quota`` of draws across the shards. The quotas must sum to ``num_blocks``.

    Each output row assigns ``count`` consecutive draws of a ``group``, starting at ``first``, to a ``shard``.
    """
    zero = lit(0).cast("bigint")
    root_share = struct(
        "group", "quota", zero.alias("first"), col("quota").alias("count")
    )
    nodes = groups.agg(
        zero.alias("low"),
        (zero + num_shards).alias("high"),
        sort_array(collect_list(root_share)).alias("shares"),
    )
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = _repartition_nodes(materialize(nodes), 2**level)
        nodes = _split_nodes(nodes, num_blocks, num_shards, seed)
    leaves = _repartition_nodes(materialize(nodes), num_shards)
    return leaves.select(col("low").cast("int").alias("shard"), inline("shares"))


def _source_word_limit(config: MixConfig) -> Column:
    return config.max_epochs * col("source_size")


def _solve_words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Solve for the words per unit weight at which the capped targets use as much of the word budget as possible.

    Each iteration redistributes the budget left by capped sources. This is Newton's method on a concave
    function, so it converges quickly. Weights are summed as decimals to make the sum independent of row order.
    """
    words_per_weight, weight = 0.0, col("weight")
    while True:
        is_capped = _source_word_limit(config) <= words_per_weight * weight
        remaining_words = config.total_share * F.sum("source_size") - F.sum(
            when(is_capped, _source_word_limit(config)).otherwise(0)
        )
        remaining_weight = F.sum(when(~is_capped, weight.cast("decimal(38,18)"))).cast(
            "double"
        )
        (next_estimate,) = sources.agg(
            try_divide(remaining_words, remaining_weight)
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _split_nodes(
    nodes: DataFrame, num_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Bisect each node's shard range and split its shares with one multivariate hypergeometric sample."""
    low, high = col("low"), col("high")
    mid = shiftright(low + high + 1, 1)

    def count_blocks_before(shard: Column) -> Column:
        return shard * (num_blocks // num_shards) + least(
            shard, lit(num_blocks % num_shards)
        )

    def build_child(child_low: Column, child_high: Column, shares: Column) -> Column:
        nonempty_shares = F.filter(shares, lambda share: share["count"] > 0)
        return struct(
            child_low.alias("low"),
            child_high.alias("high"),
            nonempty_shares.alias("shares"),
        )

    def get_remainder(share: Column, drawn: Column) -> Column:
        return share.withField("first", share["first"] + drawn).withField(
            "count", share["count"] - drawn
        )

    sample = sample_multivariate_hypergeometric(
        col("shares")["count"],
        count_blocks_before(mid) - count_blocks_before(low),
        xxhash64(lit(seed), low, high),
    )
    left = zip_with(
        "shares", "drawn", lambda share, drawn: share.withField("count", drawn)
    )
    children = array(
        build_child(low, mid, left),
        build_child(mid, high, zip_with("shares", "drawn", get_remainder)),
    )
    sampled_nodes = nodes.select("*", explode_outer(array(sample)).alias("drawn"))
    return sampled_nodes.select(inline_outer(children)).filter(F.size("shares") > 0)


def _repartition_nodes(nodes: DataFrame, num_nodes: int) -> DataFrame:
    return nodes.repartition(min(num_nodes, _get_shuffle_partitions(nodes)))


def _assign_blocks_to_shards(shares: DataFrame, seed: int) -> DataFrame:
    """Map every ``block`` of every ``group`` to a ``shard``."""
    draws = shares.withColumn("draw", explode(index_range(col("count"))))
    scaled_index = (col("first") + col("draw")).cast("decimal(18,0)") * _LARGE_PRIME
    block = pmod(scaled_index + xxhash64(lit(seed), "group"), col("quota")).cast(
        "bigint"
    )
    return draws.select("shard", "group", block.alias("block"))


def _sample_source_documents(
    documents: DataFrame, num_documents: int, config: MixConfig
) -> DataFrame:
    """Return the documents in each source's stream, with the words ``taken`` and their starting ``block``.

    Within an epoch, documents are ordered by the hash ``lot``. The hashes are uniform, so equal-width ranges split
    a source of any size into balanced buckets. Running sums are computed per bucket; only bucket totals are combined.
    """
    num_epochs = ceil(col("target") / col("source_size"))
    docs_per_range = min(
        _DOCUMENTS_PER_RANGE,
        max(1, num_documents // (4 * _get_shuffle_partitions(documents))),
    )
    num_ranges = ceil(col("documents") / docs_per_range)
    candidates = (
        documents.filter("size > 0 AND source_size > 0")
        .withColumn("epoch", explode(index_range(num_epochs.cast("int"))))
        .withColumn(
            "lot",
            shiftrightunsigned(xxhash64(lit(config.seed), "epoch", *DOCUMENT_KEY), 12),
        )
        .withColumn("range", floor(col("lot") / 2.0**52 * num_ranges))
    )
    bucket_key = ["source_id", "epoch", "range"]
    start = F.sum("words").over(
        Window.partitionBy("source_id").orderBy("epoch", "range")
    ) - col("words")
    offsets = (
        candidates.groupBy(bucket_key)
        .agg(F.sum("size").alias("words"))
        .select(*bucket_key, start.alias("start"))
    )

    size = col("size")
    remaining_words = F.round("target").cast("bigint") - col("offset")
    taken = (
        when(2 * remaining_words >= size, size)
        if config.whole_documents
        else least(size, remaining_words)
    )
    offset_in_bucket = (
        F.sum(size).over(Window.partitionBy(bucket_key).orderBy("lot", *DOCUMENT_KEY))
        - size
    )
    return (
        candidates.join(offsets, bucket_key)
        .withColumn("offset", col("start") + offset_in_bucket)
        .withColumns(
            {
                "taken": taken,
                "block": col("first_block") + floor(col("offset") / config.block_words),
            }
        )
        .filter("taken > 0")
    )


def _source_weight(weights: Sequence[float] | Mapping[str | None, float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            col("source_id") % len(weights)
        ]
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(by_source)).cast("array<string>"), lit(list(by_source.values()))
    )
    null_source_weight = when(col("source").isNull(), float(weights.get(None, 0)))
    return coalesce(
        null_source_weight, try_element_at(weight_map, col("source")), lit(0.0)
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
