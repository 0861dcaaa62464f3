"""Graph algorithms on zones. Trips are aggregated into route edges once, and all iterations run on the edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor, min_by, struct

from starmill.operators.communities import find_communities
from starmill.operators.graphs import (
    get_distinct_nodes,
    page_rank,
    find_connected_components,
    shortest_paths,
)
from starmill.operators.quantiles import exact_percentiles
from starmill.plans.trips import MAX_MINUTES, MIN_MINUTES, trip_duration_seconds
from starmill.plans.vocabulary import AIRPORT_ZONES
from starmill.sources.scratch import materialize

_EDGE_COLUMN_RENAMES = {"pickup_location_id": "source", "dropoff_location_id": "target"}


def build_route_edges(trips: DataFrame) -> DataFrame:
    """Build one edge per route, weighted by trip count."""
    return (
        trips.withColumnsRenamed(_EDGE_COLUMN_RENAMES)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def rank_zones(trips: DataFrame) -> DataFrame:
    """Compute each zone's PageRank, with routes weighted by trip count."""
    return page_rank(build_route_edges(trips)).withColumnRenamed("node", "locationid")


def compute_travel_times(
    trips: DataFrame, origins: Sequence[int] = AIRPORT_ZONES, min_trips: int = 3
) -> DataFrame:
    """Compute the shortest path by travel time from each origin to every reachable zone.

    Each edge is a route with at least ``min_trips`` trips of plausible duration, weighted by their median duration.
    """
    valid_trips = (
        trips.withColumnsRenamed(_EDGE_COLUMN_RENAMES)
        .withColumn("seconds", floor(trip_duration_seconds()))
        .filter(col("seconds").between(60 * MIN_MINUTES, 60 * MAX_MINUTES))
        .filter(col("source") != col("target"))
    )
    routes = exact_percentiles(
        valid_trips, ["source", "target"], "seconds", {"weight": 50}, count="trips"
    )
    paths = shortest_paths(routes.filter(col("trips") >= min_trips), list(origins))
    return paths.toDF("origin_id", "destination_id", "travel_seconds", "legs")


def find_catchments(trips: DataFrame) -> DataFrame:
    """Link each zone to its most frequent destination other than itself, and find the connected components."""
    edges = materialize(build_route_edges(trips))
    main_destinations = (
        edges.filter(col("source") != col("target"))
        .groupBy(col("source").alias("node"))
        .agg(min_by("target", struct(-col("weight"), "target")).alias("successor"))
    )
    successors = materialize(
        get_distinct_nodes(edges).join(main_destinations, "node", "left")
    )
    return successors.join(find_connected_components(successors), "node").toDF(
        "locationid", "main_destination_id", "catchment_id", "catchment_zones"
    )


def detect_zone_communities(trips: DataFrame, resolution: float = 2.0) -> DataFrame:
    """Group zones that share more trips than expected from their volume; higher resolution gives smaller groups."""
    return find_communities(build_route_edges(trips), resolution).toDF(
        "locationid", "trip_ends", "community_id"
    )
