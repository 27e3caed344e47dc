"""Cluster pickup zones by hourly demand profile using k-means."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ridemill.operators.grouping import count_trips
from ridemill.operators.lineage import checkpoint_and_aggregate
from ridemill.sources.literals import array_literal

CLUSTERS = 4

# Smaller distances are floating-point error: the mean of identical profiles can differ from them.
DISTANCE_TOLERANCE = 1e-10


def build_hourly_profiles(fact_df: DataFrame) -> DataFrame:
    """Return each zone's `trips` and `profile`, its trip distribution over all observed hours."""
    hourly_df = count_trips(fact_df, "pu_location_id", "pickup_hour")
    trips_by_hour = F.map_from_entries(F.collect_list(F.struct("pickup_hour", "trips")))
    zones_df = hourly_df.groupBy("pu_location_id").agg(
        F.sum("trips").alias("trips"), trips_by_hour.alias("by_hour")
    )
    hours_df = (
        fact_df.select("pickup_hour")
        .distinct()
        .agg(F.sort_array(F.collect_list("pickup_hour")))
    )
    shares = F.transform(
        "hours",
        lambda hour: F.coalesce(F.col("by_hour")[hour], F.lit(0)) / F.col("trips"),
    )
    with_hours_df = zones_df.withColumn("hours", hours_df.scalar())
    return with_hours_df.select("pu_location_id", "trips", shares.alias("profile"))


def _squared_distance(centre: Column) -> Column:
    squared_diffs = F.zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def cluster_profiles(profiles_df: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Assign each zone a `cluster_id` and its `distance` from that cluster's centroid.

    Runs Lloyd's algorithm to convergence, collecting only per-cluster summaries to the driver.
    While there are too few clusters, initially or after one becomes empty, the zone with the
    largest trip-weighted distance seeds a new one. Unlike MLlib's k-means, this needs no random
    seed and returns fewer clusters only if there are fewer distinct profiles.
    """
    profile_length = F.coalesce(F.max(F.size("profile")), F.lit(1))
    zones_df, (num_hours,) = checkpoint_and_aggregate(profiles_df, profile_length)
    distances = F.transform("centres", _squared_distance)
    assignment_cols = {
        "cluster_id": F.array_position("distances", F.array_min("distances")).cast(
            "int"
        ),
        "distance": F.sqrt(F.array_min("distances")),
    }
    weighted_distance = (
        (F.col("distance") - DISTANCE_TOLERANCE) * F.sqrt("trips")
    ).alias("misfit")
    cluster_aggs = [
        F.min("pu_location_id").alias("lowest_zone"),
        F.array(*(F.avg(F.col("profile")[hour]) for hour in range(num_hours))).alias(
            "centre"
        ),
        F.max(F.struct(weighted_distance, "pu_location_id", "profile")).alias("worst"),
    ]

    def assign_clusters(centroids: list) -> DataFrame:
        with_centroids_df = zones_df.withColumn(
            "centres", array_literal(np.array(centroids))
        )
        return with_centroids_df.withColumn("distances", distances).withColumns(
            assignment_cols
        )

    def summarise_clusters(centroids: list) -> list[Row]:
        summaries = (
            assign_clusters(centroids)
            .groupBy("cluster_id")
            .agg(*cluster_aggs)
            .collect()
        )
        return sorted(summaries, key=lambda cluster: cluster.lowest_zone)

    centroids = [[0.0] * num_hours]
    while summaries := summarise_clusters(centroids):
        new_centroids = [cluster.centre for cluster in summaries]
        worst_fit_zone = max(cluster.worst for cluster in summaries)
        if len(new_centroids) < num_clusters and worst_fit_zone.misfit > 0:
            new_centroids.append(worst_fit_zone.profile)
        if len(new_centroids) == len(centroids) and np.allclose(
            new_centroids, centroids, rtol=0, atol=DISTANCE_TOLERANCE
        ):
            break
        centroids = new_centroids
    return assign_clusters(centroids).select(
        "pu_location_id", "trips", "cluster_id", "distance"
    )
