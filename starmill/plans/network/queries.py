"""Analyse the network of zones."""

from pyspark.sql import DataFrame, SparkSession

from starmill.plans import inputs
from starmill.plans.network import zones


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the trip graph."""
    return zones.rank_zones(inputs.trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel times over observed routes from the airport zones to every reachable zone."""
    return zones.compute_travel_times(inputs.trips(spark, data_dir))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchment areas by their most frequent destination."""
    return zones.find_catchments(inputs.trips(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of zones with more trips between them than expected from their volume."""
    return zones.detect_zone_communities(inputs.trips(spark, data_dir))
