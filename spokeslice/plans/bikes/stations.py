"""Graph analysis of the station network, and clustering of stations by hourly usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, when

from spokeslice.functions.columns import all_not_null
from spokeslice.functions.numeric import safe_divide, sum_or_zero
from spokeslice.functions.wallclock import is_weekend
from spokeslice.operators import graph
from spokeslice.operators.clustering import cluster_by_shares
from spokeslice.plans.bikes.trips import ROUTE_KEY, deduplicate_trips
from spokeslice.runtime.intermediates import materialise
from spokeslice.sources.extracts import write_table


def _build_trip_edges(trips: DataFrame) -> DataFrame:
    return (
        deduplicate_trips(trips.filter(all_not_null(*ROUTE_KEY)))
        .groupBy(*ROUTE_KEY)
        .count()
        .toDF("source", "target", "weight")
    )


def _nodes(stations: DataFrame) -> DataFrame:
    return stations.select(col("station_id").alias("node"))


def _build_undirected_edges(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Build undirected edges between known stations, weighted by the total trips in both directions."""
    edges = _build_trip_edges(trips)
    for endpoint in ("source", "target"):
        edges = edges.join(_nodes(stations).toDF(endpoint), endpoint, "left_semi")
    return graph.to_undirected(edges)


def compute_station_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each station's PageRank, using trip counts as edge weights."""
    edges = materialise(_build_trip_edges(trips), "ride-edges")
    stations = graph.page_rank(edges).toDF("station_id", "importance")
    for endpoint, name in (("source", "departures"), ("target", "arrivals")):
        stations = stations.join(
            edges.groupBy(endpoint).sum("weight").toDF("station_id", name),
            "station_id",
            "left",
        )
    return stations.fillna(0, ["departures", "arrivals"]).select(
        "station_id", "departures", "arrivals", "importance"
    )


def find_route_components(
    trips: DataFrame, stations: DataFrame, min_trips: int = 5
) -> DataFrame:
    """Find the connected components of known stations, using only edges with at least ``min_trips`` trips."""
    is_eligible = (col("source") != col("target")) & (col("weight") >= min_trips)
    edges = materialise(
        _build_undirected_edges(trips, stations).filter(is_eligible), "links"
    )
    return (
        graph.connected_components(_nodes(stations), edges)
        .join(edges.groupBy("source").count().toDF("node", "links"), "node", "left")
        .fillna(0, ["links"])
        .withColumnRenamed("node", "station_id")
    )


def detect_communities(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Split each connected component of known stations into communities in which most trips are internal.

    Components and communities are identified by their minimum station id. ``internal_share`` is the fraction of a
    community's departures and arrivals with both endpoints inside it: above 0.5, or null for a station without trips.
    """
    edges = materialise(_build_undirected_edges(trips, stations), "ties")
    components = graph.connected_components(_nodes(stations), edges).select(
        "node", col("group_id").alias("network")
    )
    components = materialise(components, "networks")
    communities = materialise(graph.communities(components, edges), "communities")

    assignments = communities.select("node", "group_id")
    internal_weight = when(col("group_id") == col("target_group"), col("weight"))
    internal_shares = (
        edges.join(assignments.toDF("source", "group_id"), "source")
        .join(assignments.toDF("target", "target_group"), "target")
        .groupBy("group_id")
        .agg(
            safe_divide(sum_or_zero(internal_weight), F.sum("weight")).alias(
                "internal_share"
            )
        )
    )
    return (
        communities.join(components, "node")
        .join(internal_shares, "group_id", "left")
        .join(stations, col("node") == col("station_id"))
        .select(
            "station_id",
            "scheme_id",
            col("network").alias("network_id"),
            col("group_id").alias("community_id"),
            col("group_size").alias("community_size"),
            "internal_share",
        )
    )


def run_usage_clusters(
    trips: DataFrame, output_dir: str, k: int = 3, min_departures: int = 20
) -> DataFrame:
    """Cluster stations by the hours of their weekday departures, and write each cluster's profile to ``clusters``."""
    departures = deduplicate_trips(
        trips.filter(all_not_null("origin_id") & ~is_weekend("started_at"))
    )
    hourly = departures.select(
        col("origin_id").alias("station_id"), hour("started_at").alias("hour_of_day")
    )
    assignments, clusters = cluster_by_shares(
        hourly, "station_id", "hour_of_day", lit(1), k, min_departures
    )
    write_table(clusters, output_dir, "clusters")
    return assignments.withColumnRenamed("total", "departures")
