"""Named route graph queries over the fact table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ridemill.graph import flow_rank
from ridemill.graph.service_areas import find_top_destinations, assign_service_areas
from ridemill.graph.travel_times import compute_shortest_paths, build_travel_time_edges
from ridemill.sources import dataset


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by trip-weighted PageRank."""
    return flow_rank.compute_zone_pagerank(dataset.fact(spark, data_dir))


def fastest_zone_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel times between all directly or indirectly connected zones."""
    return compute_shortest_paths(
        build_travel_time_edges(dataset.fact(spark, data_dir))
    )


def zone_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas by linking each zone to its top destination."""
    return assign_service_areas(find_top_destinations(dataset.fact(spark, data_dir)))
