"""Graph algorithms as joins and aggregations over an edge table of ``source``, ``target`` and ``weight``.

No step collects a node's neighbours, so high-degree nodes cost no more than their edges. Intermediate results are
checkpointed to shared storage, which keeps plans short and limits recomputation after an executor loss to one step.
"""

from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spokeslice.functions.numeric import sum_or_zero
from spokeslice.operators.ranking import first_per_group
from spokeslice.operators.skew import join_summary
from spokeslice.runtime.concurrency import run_concurrently
from spokeslice.runtime.intermediates import materialise

_STEPS_PER_CYCLE = 6


def to_undirected(edges: DataFrame) -> DataFrame:
    """Make the graph undirected by emitting every edge in both directions and summing the weights of the two."""
    directions = array(
        struct("source", "target"),
        struct(col("target").alias("source"), col("source").alias("target")),
    )
    return (
        edges.select(inline(directions), "weight")
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = df.join(leaders.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("leader", column)).drop("leader")


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Merge the nodes that share a leader; the edges between them become a self-loop."""
    merged = _relabel(_relabel(edges, "source", leaders), "target", leaders)
    return merged.groupBy(*edges.drop("weight").columns).agg(
        F.sum("weight").alias("weight")
    )


def _initial_labels(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", col("node").alias("label"))


def _checkpoint_merges(
    labelled: DataFrame, contracted: DataFrame, leaders: DataFrame
) -> list[DataFrame]:
    """Checkpoint the updated labels and contracted edges so that plans do not grow with each iteration."""
    tables = {"labels": _relabel(labelled, "label", leaders), "edges": contracted}
    return run_concurrently(
        leaders.sparkSession,
        *[partial(materialise, df, name) for name, df in tables.items()],
    )


def _final_groups(labelled: DataFrame) -> DataFrame:
    """Replace each node's final label with ``group_id`` (the lowest node in its group) and ``group_size``."""
    groups = labelled.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_summary(labelled, groups, ["label"]).drop("label")


def _node_priority(node: str, degree: Column, seed: int) -> Column:
    return struct(
        floor(log2(degree)).alias("order"),
        xxhash64(node, lit(seed)),
        col(node).alias("node"),
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``group_id`` (the lowest reachable node) and ``group_size`` for every ``node``. Edges must be symmetric.

    Uses randomised contraction: every node picks a leader among itself and its neighbours by highest log2 degree
    bucket, then highest hash. A star collapses in one iteration, and even a long chain takes only O(log n).
    """
    not_self_loop = col("source") != col("target")
    labelled = _initial_labels(nodes)
    edges = materialise(edges.filter(not_self_loop), "edges")
    seeds = count()
    while not edges.isEmpty():
        seed = next(seeds)
        degrees = edges.groupBy("target").agg(F.count("*").alias("degree"))
        best = greatest(
            _node_priority("source", F.count("*"), seed),
            F.max(_node_priority("target", col("degree"), seed)),
        )
        leaders = (
            join_summary(edges, degrees, ["target"]).groupBy("source").agg(best["node"])
        )
        leaders = materialise(leaders.toDF("node", "leader"), "merges")
        labelled, edges = _checkpoint_merges(
            labelled, _contract(edges, leaders).filter(not_self_loop), leaders
        )
    return _final_groups(labelled)


def _best_merge_candidates(edges: DataFrame) -> DataFrame:
    """Return each community's highest-affinity neighbour among those it is eligible to merge with."""
    internal_weight = when(col("source") == col("target"), col("weight"))
    strengths = edges.groupBy("source").agg(
        F.sum("weight").cast("double").alias("strength"),
        (2 * sum_or_zero(internal_weight) <= F.sum("weight")).alias("leaky"),
    )
    # Above 1, two communities share more weight than expected from their strengths, so merging raises modularity.
    affinity = (
        col("weight")
        / (col("strength") * col("target_strength"))
        * col("network_weight")
    )
    candidates = (
        edges.filter(col("source") != col("target"))
        .join(strengths, "source")
        .join(strengths.toDF("target", "target_strength", "target_leaky"), "target")
        .withColumn("willing", (affinity > 1) | col("leaky"))
        .filter(col("willing") | col("target_leaky"))
    )
    # Tie-breaking is symmetric, so the best edge overall is always selected by both endpoints.
    low = least("source", "target")
    high = greatest("source", "target")
    return first_per_group(
        candidates, ["source"], [desc(affinity), xxhash64(low, high), low, high]
    )


def _merges_among(favourites: DataFrame, seed: int) -> DataFrame:
    """Select merges by randomised star contraction, merging a constant fraction of eligible communities per iteration.

    Mutual best candidates form one centre, and every other community becomes a centre by coin flip. A centre accepts
    its highest-affinity satellite, plus any other whose merge raises modularity even if all satellites join.
    """

    def is_random_centre(node: str) -> Column:
        return xxhash64(node, lit(seed)) >= 0

    reversed_edges = favourites.select(
        col("target").alias("source"), col("source").alias("target")
    )
    mutual_pairs = favourites.join(reversed_edges, ["source", "target"]).select(
        "target", col("source").alias("partner")
    )
    centres = favourites.join(mutual_pairs, "target", "left").select(
        col("source").alias("target"),
        (col("partner").isNull() & is_random_centre("source")).alias("stays"),
    )
    satellites = (
        favourites.join(mutual_pairs, "target", "left")
        .join(centres, "target")
        .filter(
            col("partner").isNotNull()
            | (col("willing") & col("stays") & ~is_random_centre("source"))
        )
        .withColumn("leader", least("target", "partner"))
    )
    affinity_key = struct(col("weight") / col("strength"), "source")
    unpaired_centre_strength = F.max(
        when(col("partner").isNull(), col("target_strength"))
    )
    stars = satellites.groupBy("leader").agg(
        (F.sum("strength") + zeroifnull(unpaired_centre_strength)).alias(
            "merged_strength"
        ),
        F.max(affinity_key)["source"].alias("closest"),
    )
    expected_weight = (
        col("strength")
        * (col("merged_strength") - col("strength"))
        / col("network_weight")
    )
    should_merge = (col("source") == coalesce("partner", "closest")) | (
        col("weight") > expected_weight
    )
    return (
        satellites.join(stars, "leader")
        .filter(should_merge)
        .select(col("source").alias("node"), "leader")
    )


def communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Detect communities, returning ``group_id`` and ``group_size`` for every ``node``. Edges must be symmetric.

    Communities merge in parallel until no merge raises modularity and more than half of each one's weight is internal.
    ``nodes`` must have a ``network`` column. Modularity is computed per network, so adding one never affects another.
    """
    network_edges = edges.join(
        nodes.select(col("node").alias("source"), "network"), "source"
    )
    totals = network_edges.groupBy("network").agg(
        F.sum("weight").alias("network_weight")
    )
    edges = materialise(
        join_summary(network_edges, totals, ["network"]).drop("network"), "edges"
    )
    labelled, seeds = _initial_labels(nodes), count()
    while not (
        candidates := materialise(_best_merge_candidates(edges), "favourites")
    ).isEmpty():
        leaders = materialise(_merges_among(candidates, next(seeds)), "merges")
        labelled, edges = _checkpoint_merges(
            labelled, _contract(edges, leaders), leaders
        )
    return _final_groups(labelled)


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return damped transition probabilities as ``share``, plus a ``stays`` self-loop per node to carry its state."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = edges.join(out_weights, "source").select(
        "source",
        "target",
        (damping * col("weight") / col("outgoing")).alias("share"),
        lit(0).alias("stays"),
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    return transitions.union(nodes.select("node", "node", lit(0.0), lit(1)))


def _propagate(
    state: DataFrame, transitions: DataFrame, flow: str, next_flow: str
) -> DataFrame:
    """Propagate the ``flow`` column one hop into ``next_flow``, preserving the existing node columns."""
    passthrough = [
        F.sum(col(name) * col("stays")).alias(name)
        for name in state.drop("node").columns
    ]
    return (
        transitions.join(state.withColumnRenamed("node", "source"), "source")
        .groupBy(col("target").alias("node"))
        .agg(*passthrough, F.sum(col(flow) * col("share")).alias(next_flow))
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank, a random walk's stationary probability ``rank`` per ``node``, to a relative ``tolerance``.

    With probability ``damping`` the walk follows an edge, chosen by weight. Otherwise, and at a dangling node, it
    teleports to any node. The ranks are proportional to the solution of ``rank = 1 + inflow(rank)``, and a node's
    relative error is at most the largest residual of that equation, which gives a provable stopping criterion.

    Each cycle propagates the residual a few steps, then takes the linear combination that minimises the residual
    (reduced rank extrapolation). If that ever misses the bound guaranteed by power iteration, the remaining cycles
    fall back to power iteration.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "the damping must be at least 0 and below 1, and the tolerance above 0"
        )
    transitions = materialise(_build_transitions(edges, damping), "transitions")
    flows = [f"flow_{step}" for step in range(_STEPS_PER_CYCLE + 1)]
    residual = col(flows[0])
    deltas = [col(flow) - col(next_flow) for flow, next_flow in zip(flows, flows[1:])]
    inner_products = array(
        *[array(*[F.sum(a * b) for b in [*deltas, residual]]) for a in deltas]
    )

    nodes = transitions.filter(col("stays") == 1).select(col("source").alias("node"))
    state = nodes.withColumns({"rank": lit(0.0), flows[0]: lit(1.0)})
    extrapolate, residual_bound = True, np.inf
    while True:
        max_residual, l1_norm = state.agg(
            F.max(F.abs(residual)), F.sum(F.abs(residual))
        ).first()
        # Normalising to a sum of 1 can double the error.
        if max_residual is None or max_residual <= tolerance / (2 + tolerance):
            break
        extrapolate = extrapolate and l1_norm <= residual_bound
        residual_bound = l1_norm * damping**_STEPS_PER_CYCLE
        for flow, next_flow in zip(flows, flows[1:]):
            state = _propagate(state, transitions, flow, next_flow)
        state, coefficients = materialise(state, "ranks"), [1.0] * _STEPS_PER_CYCLE
        if extrapolate:
            normal_equations = np.array(state.agg(inner_products).first()[0])
            coefficients = np.linalg.lstsq(
                normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-12
            )[0].tolist()
        state = state.select(
            "node",
            (
                col("rank")
                + sum(coef * col(flow) for coef, flow in zip(coefficients, flows))
            ).alias("rank"),
            (
                residual
                - sum(coef * delta for coef, delta in zip(coefficients, deltas))
            ).alias(flows[0]),
        )
    return state.select(
        "node", (col("rank") / state.agg(F.sum("rank")).scalar()).alias("rank")
    )
