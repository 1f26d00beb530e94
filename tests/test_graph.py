import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from spokeslice.operators import graph
from spokeslice.plans.bikes import queries, stations
from tests.support import assert_rows, connect_duckdb, make_df, collect_rows

EDGE_SCHEMA = "source bigint, target bigint, weight bigint"


def solve_pagerank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0),
        np.ones(len(nodes)),
    )
    return dict(zip(nodes, ranks / ranks.sum()))


def test_connected_components_of_chain_star_and_isolated_node(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    leaves = range(1001, 1040)
    edges = [
        *[(a, b, 1) for a, b in pairwise(chain)],
        *[(2000, leaf, 1) for leaf in leaves],
        (3000, 3000, 1),
    ]
    nodes = make_df(
        spark, "node bigint", [(node,) for node in [*chain, *leaves, 2000, 3000]]
    )
    expected = [
        (node, min(component), len(component))
        for component in (chain, [*leaves, 2000], [3000])
        for node in component
    ]
    assert_rows(
        graph.connected_components(
            nodes, graph.to_undirected(make_df(spark, EDGE_SCHEMA, edges))
        ),
        expected,
    )


def test_pagerank_is_within_tolerance_on_chains_cycles_hubs_and_dangling_nodes(spark):
    edges = [(node, node + 1, 1) for node in range(12)]
    edges += [
        (20, 21, 1),
        (21, 20, 1),
        (22, 20, 5),
        (22, 22, 1),
        *[(leaf, 0, leaf) for leaf in range(30, 60)],
    ]
    assert dict(
        collect_rows(graph.page_rank(make_df(spark, EDGE_SCHEMA, edges)))
    ) == pytest.approx(solve_pagerank(edges), rel=1e-3)


def test_station_importance_matches_pagerank_of_deduplicated_trips(spark, data_dirs):
    edges = (
        connect_duckdb(data_dirs["awkward"])
        .sql(
            "SELECT origin_id, destination_id, count(DISTINCT trip_id) FROM bike_trips "
            "WHERE origin_id IS NOT NULL AND destination_id IS NOT NULL GROUP BY ALL"
        )
        .fetchall()
    )
    result = collect_rows(queries.station_importance(spark, data_dirs["awkward"]))
    assert {station: rank for station, *_, rank in result} == pytest.approx(
        solve_pagerank(edges), rel=1e-3
    )
    for station, departures, arrivals, _ in result:
        assert departures == sum(
            trip_count for origin, _, trip_count in edges if origin == station
        )
        assert arrivals == sum(
            trip_count for _, destination, trip_count in edges if destination == station
        )


def test_community_detection_recovers_districts_from_trips(spark):
    districts = [range(1, 6), range(11, 17), range(21, 25), range(31, 34)]
    routes = [
        route for district in districts for route in combinations(district, 2)
    ] * 3
    routes += [(5, 11), (16, 21), (24, 1), (1, 999), (2, None)]
    trips = [
        {"trip_id": n, "origin_id": a, "destination_id": b}
        for n, (a, b) in enumerate(routes)
    ]
    station_rows = [
        (station, 1, None) for district in [*districts, [50]] for station in district
    ]
    result = stations.detect_communities(
        make_df(spark, "bike_trips", trips * 2),
        make_df(spark, "bike_stations", station_rows),
    )

    expected = [(50, 1, 50, 50, 1, None)]
    for district in districts:
        internal_degree = 3 * len(district) * (len(district) - 1)
        in_main_component = district[0] < 30
        component_id, internal_share = (
            (1, internal_degree / (internal_degree + 2))
            if in_main_component
            else (31, 1.0)
        )
        expected += [
            (station, 1, component_id, district[0], len(district), internal_share)
            for station in district
        ]
    assert_rows(result, expected)


def test_communities_converge_in_logarithmic_iterations_on_chain_with_increasing_weights(
    spark, monkeypatch
):
    calls = []
    original_merges_among = graph._merges_among
    monkeypatch.setattr(
        graph,
        "_merges_among",
        lambda *args: calls.append(1) or original_merges_among(*args),
    )
    nodes = make_df(
        spark, "node bigint, network bigint", [(node, 0) for node in range(1000)]
    )
    edges = graph.to_undirected(
        make_df(spark, EDGE_SCHEMA, [(node, node + 1, node + 1) for node in range(999)])
    )
    community_ids = [
        community_id
        for _, community_id, _ in sorted(collect_rows(graph.communities(nodes, edges)))
    ]
    assert len(calls) <= 20
    assert (
        community_ids == sorted(community_ids) and 10 <= len(set(community_ids)) <= 60
    )
