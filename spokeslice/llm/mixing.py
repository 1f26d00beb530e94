"""Mix sources to target weights, with exact quotas and shards that are each an unbiased sample of the whole mix.

Each source's documents are concatenated in a seeded order and split into blocks with roughly equal word counts. A
target then maps to an exact quota of blocks: some full epochs plus a partial one. A binary tree over the shards splits
all quotas between each node's children with one multivariate hypergeometric draw. This is equivalent to shuffling and
distributing the blocks, but moves no data. Each leaf maps its disjoint ranges of tickets (indices into a source's
quota) to blocks through a permutation, and its documents are shuffled locally.

Planning uses only ids and sizes. Texts are joined in once the plan is known.
"""

import math
import random
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spokeslice.functions.numeric import sum_or_zero
from spokeslice.llm.documents import (
    KEY_TYPE,
    to_keyed_rows,
    metadata_hash,
    text_bytes,
    unpack_rows,
)
from spokeslice.llm.tasks import make_arrow_udf, flat_map, stored
from spokeslice.operators.running import with_row_index, with_running_sum
from spokeslice.operators.skew import join_summary

# NumPy's hypergeometric sampler supports populations of up to 10**9 items, so larger mixes use larger blocks.
_MAX_BLOCKS = 1 << 29
_LEVELS_PER_SHUFFLE = 8
_NODE_SCHEMA = (
    "first_shard bigint, shards bigint, urn bigint, first_ticket bigint, tickets bigint"
)


class MixPlan(NamedTuple):
    """A sampling plan: ``documents`` has one row per input row, and ``draws`` has one per sampled occurrence."""

    documents: DataFrame
    draws: DataFrame
    shards: int


def _source_join_key(source_col: str = "source") -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(source_col).alias("source")).alias("origin")


def _with_row_identity(docs: DataFrame) -> DataFrame:
    # Cast the identity to the exact type it has once stored, so joins on it need no cast and thus no extra shuffle.
    identity = struct("key", metadata_hash()).cast(
        f"struct<key: {KEY_TYPE}, metadata: bigint>"
    )
    return to_keyed_rows(docs).select(identity.alias("identity"), "row")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` over the sources in code point order, nulls last."""
    sources = with_row_index(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    return sources.select(
        "source",
        lit(list(map(float, cycle)))[col("row_index") % len(cycle)].alias("weight"),
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add a capped ``target`` per source by water-filling: raise the words per unit weight until the total is met."""
    cap = max_epochs * col("source_size").cast("double")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= level * weight)
        remaining_words = share * F.sum("source_size") - sum_or_zero(
            when(is_capped, cap)
        )
        next_level = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        # The level only increases beyond rounding error when another source has reached its cap.
        if next_level is None or next_level <= level * (1 + 1e-12):
            return sources.withColumn("target", least(cap, level * weight))
        level = next_level


def _with_word_midpoints(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``middle``, the word offset of each document's midpoint when its source is concatenated in a seeded order."""
    # Split the sort order into about sqrt(n) range buckets of about sqrt(n) documents each.
    bucket_bits = max(1, doc_sizes.count().bit_length() // 2)
    hashed = doc_sizes.withColumn("lot", xxhash64(lit(seed), "identity"))
    bucket = shiftright("lot", 64 - bucket_bits)
    end_offsets = with_running_sum(
        hashed, ["origin"], ["lot", "identity"], bucket, {"end": "size"}
    )
    return end_offsets.select(
        *doc_sizes.columns,
        (col("end") - shiftright(col("size") + 1, 1)).alias("middle"),
    )


def split_quotas(
    first_shard: int,
    num_shards: int,
    first_tickets: np.ndarray,
    tickets: np.ndarray,
    seed: int,
    levels: int,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Recursively split a node's quotas and yield its descendants ``levels`` down, stopping early at leaves.

    For a given seed, each split depends only on its own node.
    """
    if num_shards == 1 or levels == 0:
        yield first_shard, num_shards, first_tickets, tickets
        return
    left_shards = num_shards // 2
    rng = np.random.default_rng([seed, first_shard, num_shards])
    left_tickets = rng.multivariate_hypergeometric(
        tickets, int(tickets.sum()) * left_shards // num_shards
    )
    yield from split_quotas(
        first_shard, left_shards, first_tickets, left_tickets, seed, levels - 1
    )
    yield from split_quotas(
        first_shard + left_shards,
        num_shards - left_shards,
        first_tickets + left_tickets,
        tickets - left_tickets,
        seed,
        levels - 1,
    )


def _assign_shard_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign each shard a ticket range per source (``urn``). Each task expands one tree node by a few levels."""

    def expand_node(node: pa.Table) -> pa.Table:
        (first_shard, *_), (node_shards, *_), source_ids, *ranges = (
            column.to_numpy() for column in node.sort_by("urn").columns
        )
        descendants = (
            pa.table(
                [
                    np.full_like(source_ids, start),
                    np.full_like(source_ids, size),
                    source_ids,
                    first_tickets,
                    tickets,
                ],
                node.column_names,
            )
            for start, size, first_tickets, tickets in split_quotas(
                first_shard, node_shards, *ranges, seed, _LEVELS_PER_SHUFFLE
            )
        )
        return pa.concat_tables(
            child.filter(child["tickets"].to_numpy() > 0) for child in descendants
        )

    nodes = quotas.select(
        lit(0), lit(num_shards), "urn", lit(0).cast("bigint"), "quota"
    )
    nodes = nodes.toDF("first_shard", "shards", "urn", "first_ticket", "tickets")
    for _ in range(math.ceil(math.log2(num_shards) / _LEVELS_PER_SHUFFLE)):
        nodes = nodes.groupBy("first_shard").applyInArrow(expand_node, _NODE_SCHEMA)
    return nodes


def _sample_blocks(
    shard: int, urn: int, first: int, tickets: int, quota: int, blocks: int, seed: int
) -> Iterator[tuple]:
    """Map a ticket range to blocks across consecutive epochs, using a separate affine permutation for each epoch."""
    for epoch in range(first // blocks, (first + tickets - 1) // blocks + 1):
        epoch_start = epoch * blocks
        epoch_size, rng = min(blocks, quota - epoch_start), random.Random(
            f"{seed}/{urn}/{epoch}"
        )
        stride = next(
            candidate
            for candidate in count(rng.randrange(epoch_size) + 1)
            if math.gcd(candidate, epoch_size) == 1
        )
        shift = rng.randrange(epoch_size)
        for ticket in range(
            max(first, epoch_start), min(first + tickets, epoch_start + epoch_size)
        ):
            yield shard, urn, epoch, (stride * ticket + shift) % epoch_size


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    shard_words: int = 1 << 22,
    block_words: int = 1 << 12,
    seed: int = 0,
) -> MixPlan:
    """Plan how often each document is sampled, and into which shards, for a mix of ``share`` times the corpus's words.

    ``weights`` has a ``weight`` per ``source``. Targets are capped at ``max_epochs`` times the source size, and the
    excess is redistributed by weight. Documents are never split, so a source misses its target by at most half a
    document, and its documents' sample counts differ by at most one. The plan is deterministic given the rows and seed.

    Null is treated as a regular source. Sources without a positive weight are excluded. Null or blank texts have size 0
    and are never sampled. Every row counts, including duplicates and rows with a null id.
    """
    if share < 0 or seed < 0 or min(max_epochs, shard_words, block_words) < 1:
        raise ValueError(
            "the share and the seed must not be negative, and epochs, shards and blocks not be empty"
        )
    word_count = make_arrow_udf(lambda text: len(text.split()), "bigint")(
        text_bytes("row.text")
    ).alias("size")
    doc_sizes = stored(
        _with_row_identity(docs).select(
            "identity", _source_join_key("row.source"), word_count
        ),
        "sizes",
    )
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    sources = stored(
        sources.withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0))),
        "sources",
    )
    sources = _with_targets(sources, share, max_epochs).withColumn(
        "urn", xxhash64("origin")
    )
    documents = (
        _with_word_midpoints(doc_sizes, seed)
        .join(sources, "origin")
        .withColumn("number", monotonically_increasing_id())
    )
    documents = stored(documents, "laid-out")

    target_words = F.round("target").cast("bigint")
    total_words = sources.agg(F.sum(target_words)).first()[0] or 0
    num_shards = max(1, math.ceil(total_words / shard_words))
    block_words = max(block_words, math.ceil(total_words / _MAX_BLOCKS))
    blocks_per_epoch = ceil(col("source_size") / block_words)
    remainder_words = target_words % col("source_size")
    quota = floor(target_words / col("source_size")) * blocks_per_epoch + ceil(
        remainder_words / block_words
    )
    quotas = sources.filter(target_words > 0).select(
        "urn", quota.alias("quota"), blocks_per_epoch.alias("blocks")
    )
    shard_quotas = _assign_shard_quotas(quotas, num_shards, seed).join(quotas, "urn")
    sampled_blocks = flat_map(
        shard_quotas.select(
            "first_shard", "urn", "first_ticket", "tickets", "quota", "blocks"
        ),
        partial(_sample_blocks, seed=seed),
        "shard int, urn bigint, epoch int, block bigint",
    )
    position = col("epoch") * col("source_size") + col("middle")
    draws = (
        documents.filter(col("size") > 0)
        .withColumn("block", floor(col("middle") / block_words))
        .join(sampled_blocks, ["urn", "block"])
        .filter(position < target_words)
        .select(
            "number",
            "identity",
            "shard",
            "epoch",
            xxhash64(lit(seed), "urn", position).alias("lot"),
        )
    )
    return MixPlan(documents, draws, num_shards)


def sampled_word_counts(plan: MixPlan) -> DataFrame:
    """Return each input row's ``size``, its source's size and ``target``, and the words ``taken``, including repeats."""
    draw_counts = join_summary(
        plan.documents, plan.draws.groupBy("number").count(), ["number"], "left"
    )
    sampled_words = (col("size") * coalesce("count", lit(0))).alias("taken")
    return draw_counts.select(
        "identity.key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "origin.source",
    )


def apply_mix_plan(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the full row for each draw, ordered by shard and shuffled within each shard.

    Each shard gets its own partition, unless there are more shards than shuffle partitions, in which case adjacent
    shards share one. Adds ``shard`` and ``epoch``, replacing columns with those names. ``docs`` must be the rows the
    plan was built from.
    """
    rows = plan.draws.join(
        _with_row_identity(docs).dropDuplicates(["identity"]), "identity"
    )
    num_partitions = min(
        plan.shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partition_id = floor(
        col("shard").cast("bigint") * num_partitions / plan.shards
    ).cast("int")
    shuffled = rows.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shard", "lot"
    )
    return unpack_rows(shuffled, {"shard": "shard", "epoch": "epoch"})
