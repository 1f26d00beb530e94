"""Exact near-duplicate grouping using a Jaccard self-join on word shingles followed by connected components.

1. Count shingles across all documents. A document with too many unique shingles cannot match and becomes a singleton.
2. Deduplicate identical shingle sets into a single node.
3. Index each node by the signatures of its token-combination prefix.
4. Verify the members of each signature against a pivot, its most typical member. This connects a large cluster of
   near-duplicates with one edge per member rather than one per pair.
5. Verify pairs that share a signature but are still in different components, so that no edge that could change a
   group is missed.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from spokeslice.llm.documents import (
    KEY_TYPE,
    to_keyed_rows,
    to_keyed_texts,
    metadata_hash,
)
from spokeslice.llm.hashing import sorted_unique, rolling_hashes
from spokeslice.llm.repeats import is_repeated, with_repeated_hashes
from spokeslice.llm.signatures import prefix_signatures
from spokeslice.llm.tasks import flat_map, stored
from spokeslice.operators.graph import to_undirected, connected_components
from spokeslice.operators.ranking import first_per_group
from spokeslice.operators.skew import join_summary

_MEMBERS_PER_TILE = 256


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles, after ASCII lowercasing.

    A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
    """
    words = text.lower().split()
    return sorted_unique(rolling_hashes(words, min(shingle_words, len(words))))


def _build_shingle_sets(
    docs: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return each row's set ``size``, plus its ``digest`` and shared ``tokens`` if it shares enough to match."""

    def summarize_shingles(
        key: dict, text: bytes, repeats: bytes | None
    ) -> Iterator[tuple]:
        shingles = shingle_set(text, shingle_words)
        shared = shingles[is_repeated(shingles, repeats)]
        can_match = len(shared) > 0 and len(shared) >= threshold * len(shingles)
        yield key, len(shingles), *(
            (xxh3_128_digest(shingles), shared) if can_match else (None, None)
        )

    texts = to_keyed_texts(docs)
    texts_with_repeats = with_repeated_hashes(
        texts, partial(shingle_set, shingle_words=shingle_words)
    )
    return flat_map(
        texts_with_repeats,
        summarize_shingles,
        f"key {KEY_TYPE}, size int, digest binary, tokens array<bigint>",
    )


def _build_postings(
    nodes: DataFrame, threshold: Fraction, class_limits: Sequence[int]
) -> DataFrame:
    def emit_postings(
        node: int, size: int, tokens: list[int], frequencies: list[int]
    ) -> Iterator[tuple]:
        for signature, reach in prefix_signatures(
            size, tokens, frequencies, threshold, class_limits
        ):
            yield signature, node, size, reach

    occurrences = nodes.select("node", "size", explode("tokens").alias("token"))
    frequencies = occurrences.groupBy("token").count().filter(col("count") > 1)
    node_tokens = (
        join_summary(occurrences, frequencies, ["token"])
        .groupBy("node", "size")
        .agg(collect_list(struct("token", "count")).alias("shared"))
        .select("node", "size", "shared.token", "shared.count")
    )
    return flat_map(
        node_tokens, emit_postings, "signature bigint, node bigint, size int, reach int"
    )


def _passes_size_filter() -> Column:
    return (col("size") <= col("other.reach")) & (col("other.size") <= col("reach"))


def _select_candidate_pairs(joined: DataFrame) -> DataFrame:
    endpoints = least("node", "other.node").alias("source"), greatest(
        "node", "other.node"
    ).alias("target")
    return (
        joined.filter(_passes_size_filter() & (col("node") != col("other.node")))
        .select(*endpoints)
        .distinct()
    )


def _pairs_with_pivots(postings: DataFrame) -> DataFrame:
    """Pair each member with its signature's pivot, which has the fewest rare tokens and so the largest relative reach."""
    pivot = F.max(
        struct((col("reach") / col("size")).alias("typical"), "node", "size", "reach")
    )
    return _select_candidate_pairs(
        join_summary(
            postings,
            postings.groupBy("signature").agg(pivot.alias("other")),
            ["signature"],
        )
    )


def _unresolved_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return postings for signatures that could still merge components, with each signature's ``largest`` component.

    The smaller set of a pair must satisfy ``size <= reach``. The ``leads`` column flags such members as leaders.
    """
    members = postings.join(components, "node").withColumn(
        "leads", col("size") <= col("reach")
    )
    component_counts = members.groupBy("signature", "component").agg(
        count("*").alias("members"), count_if("leads").alias("leaders")
    )
    signatures = component_counts.groupBy("signature").agg(
        F.max(struct("members", "component", "leaders")).alias("largest"),
        F.sum("members").alias("members"),
        ((count("*") > 1) & (F.sum("leaders") > 0)).alias("open"),
    )
    return stored(
        join_summary(members, signatures.filter("open").drop("open"), ["signature"]),
        "contested",
    )


def _tile_join_sides(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build both sides of a salted self-join on signature, using ``tile`` as the salt.

    The first side assigns every member to one tile, reserving the first tiles for the largest component's leaders.
    The second replicates members outside that component: leaders to every tile, the rest only to the reserved tiles.
    The largest component is never replicated, so a huge cluster with few other members costs about one row per member.
    """
    in_largest = col("component") == col("largest.component")
    node_hash = xxhash64("node")
    num_leader_tiles = ceil(col("largest.leaders") / _MEMBERS_PER_TILE)
    num_other_tiles = ceil(
        (col("members") - col("largest.leaders")) / _MEMBERS_PER_TILE
    )
    tile = when(in_largest & col("leads"), pmod(node_hash, num_leader_tiles)).otherwise(
        num_leader_tiles + pmod(node_hash, num_other_tiles)
    )
    num_replicas = when(col("leads"), num_leader_tiles + num_other_tiles).otherwise(
        num_leader_tiles
    )
    replicated = members.filter(~in_largest & (num_replicas > 0)).select(
        "signature",
        explode(sequence(lit(0), num_replicas - 1)).alias("tile"),
        struct("node", "size", "reach", "component").alias("other"),
    )
    return members.withColumn("tile", tile), replicated


def _pairs_across_components(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return candidate pairs that share a signature but belong to different components."""
    salted, replicated = _tile_join_sides(_unresolved_postings(postings, components))
    return _select_candidate_pairs(
        salted.join(replicated, ["signature", "tile"]).filter(
            col("component") != col("other.component")
        )
    )


def _verified(pairs: DataFrame, nodes: DataFrame, threshold: Fraction) -> DataFrame:
    for endpoint in ("source", "target"):
        pairs = pairs.join(
            nodes.select(
                col("node").alias(endpoint),
                struct("size", "tokens").alias(f"{endpoint}_set"),
            ),
            endpoint,
        )
    numerator, denominator = threshold.as_integer_ratio()
    overlap = F.size(array_intersect("source_set.tokens", "target_set.tokens")).cast(
        "bigint"
    )
    size_sum = col("source_set.size").cast("bigint") + col("target_set.size")
    matches = pairs.filter((numerator + denominator) * overlap >= numerator * size_sum)
    return matches.select(
        "source", "target", (overlap / (size_sum - overlap)).alias("similarity")
    )


def _compute_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    groups = connected_components(
        nodes.select("node"), to_undirected(edges.withColumn("weight", lit(1)))
    )
    return stored(
        groups.select("node", col("group_id").alias("component")), "components"
    )


def _build_index(
    docs: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    class_limits: Sequence[int],
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize the shingle sets of all rows, one node per distinct matchable set, and the nodes' postings."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle has at least one word"
        )
    shingle_sets = stored(
        _build_shingle_sets(docs, threshold, shingle_words), "shingle-sets"
    )
    distinct_sets = (
        shingle_sets.filter(col("digest").isNotNull())
        .drop("key")
        .dropDuplicates(["digest"])
    )
    nodes = stored(
        distinct_sets.withColumn("node", monotonically_increasing_id()), "distinct-sets"
    )
    return (
        shingle_sets,
        nodes,
        stored(_build_postings(nodes, threshold, sorted(class_limits)), "signatures"),
    )


def _with_group_representative(shingle_sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``size`` and its group's minimum key (``first``), given a ``component`` per digest."""
    members = shingle_sets.drop("tokens").join(groups, "digest")
    representatives = members.groupBy("component").agg(F.min("key").alias("first"))
    singletons = shingle_sets.filter(col("digest").isNull()).select(
        "key", "size", col("key").alias("first")
    )
    return (
        join_summary(members, representatives, ["component"])
        .select(*singletons.columns)
        .union(singletons)
    )


def _assign_duplicate_groups(
    docs: DataFrame, threshold: float, shingle_words: int, class_limits: Sequence[int]
) -> DataFrame:
    exact_threshold = Fraction(threshold).limit_denominator()
    shingle_sets, nodes, postings = _build_index(
        docs, exact_threshold, shingle_words, class_limits
    )
    components = _compute_components(
        nodes, _verified(_pairs_with_pivots(postings), nodes, exact_threshold)
    )
    cross_edges = stored(
        _verified(
            _pairs_across_components(postings, components), nodes, exact_threshold
        ),
        "bridges",
    )
    if not cross_edges.isEmpty():
        components = _compute_components(
            nodes, cross_edges.drop("similarity").union(components)
        )
    return _with_group_representative(
        shingle_sets, nodes.select("node", "digest").join(components, "node")
    )


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    class_limits: Sequence[int] = (32, 1024),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents match if the Jaccard similarity of their ``shingle_set`` is at least ``threshold``. Shingles that
    occur in more sets than the first of ``class_limits`` are indexed in pairs, those above the second in triples, and
    so on. The limits do not affect the result. For thresholds below 0.5, triples become expensive and a single limit
    performs better.

    Null, empty or blank texts have no shingles and match nothing. Duplicate input rows each produce an output row.
    Documents with a null id are matched normally but never supply a group's id, so on their own they have a null
    ``component_id``. Other columns are ignored.
    """
    return _assign_duplicate_groups(
        docs, threshold, shingle_words, class_limits
    ).select(
        "key.doc_id",
        col("size").cast("bigint").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    class_limits: Sequence[int] = (32, 1024),
) -> DataFrame:
    """Keep the full row with the smallest id in each of the ``near_duplicate_groups``, deduplicating copies of it."""
    assignments = _assign_duplicate_groups(docs, threshold, shingle_words, class_limits)
    duplicate_keys = stored(
        assignments.filter(col("key") != col("first")).select("key").distinct(),
        "near-duplicates",
    )
    unique_rows = first_per_group(to_keyed_rows(docs), ["key"], [metadata_hash()])
    return unique_rows.join(duplicate_keys, "key", "left_anti").select("row.*")


def similarity_join(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    class_limits: Sequence[int] = (32, 1024),
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs of distinct shingle sets, for callers that need more than ``near_duplicate_groups``.

    Returns two DataFrames. The first holds the pairs as ``doc_id``, a greater ``other_id`` and their ``similarity``.
    The second maps each row's ``doc_id`` to the ``representative_id`` that identifies its set in those pairs. Nulls,
    blank texts and duplicate rows are handled as in ``near_duplicate_groups``. A cluster of n distinct near-duplicates
    has up to n * (n - 1) / 2 pairs, all of which are returned.
    """
    exact_threshold = Fraction(threshold).limit_denominator()
    shingle_sets, nodes, postings = _build_index(
        docs, exact_threshold, shingle_words, class_limits
    )
    singleton_components = nodes.select(
        "node", "digest", col("node").alias("component")
    )
    edges = _verified(
        _pairs_across_components(postings, singleton_components.drop("digest")),
        nodes,
        exact_threshold,
    )
    representative_ids = (
        shingle_sets.groupBy("digest")
        .agg(F.min("key.doc_id").alias("name"))
        .join(singleton_components, "digest")
        .select("node", "name")
    )
    for endpoint in ("source", "target"):
        edges = edges.join(
            representative_ids.toDF(endpoint, f"{endpoint}_id"), endpoint
        )
    sorted_ids = array_sort(array("source_id", "target_id"))
    membership = _with_group_representative(shingle_sets, singleton_components).select(
        "key.doc_id", "first.doc_id"
    )
    return (
        edges.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "similarity"
        ),
        membership.toDF("doc_id", "representative_id"),
    )
