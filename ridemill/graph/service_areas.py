"""Group zones into service areas: the connected components of the top-destination graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.operators.grouping import count_trips
from ridemill.operators.lineage import (
    checkpoint,
    checkpoint_and_count,
    broadcast_if_small,
)
from ridemill.schemas import ROUTE


def find_top_destinations(fact_df: DataFrame) -> DataFrame:
    """Return each zone's most frequent destination other than itself, or null if it has none."""
    # Explode each route into both endpoints so that dropoff-only zones are included.
    endpoints_df = count_trips(fact_df, *ROUTE).withColumn(
        "location_id", F.explode(F.array(*ROUTE))
    )
    is_outbound = F.col("location_id") != F.col("do_location_id")
    top_route = F.min(F.when(is_outbound, F.struct(-F.col("trips"), "do_location_id")))
    return endpoints_df.groupBy("location_id").agg(
        top_route["do_location_id"].alias("main_destination")
    )


def assign_service_areas(edges_df: DataFrame) -> DataFrame:
    """Add each area's id (its minimum zone id) and zone count to `find_top_destinations` output.

    A zone has at most one outgoing edge, so all paths in an area lead to the same cycle or sink.
    Each pointer-jumping iteration doubles the hops to `ahead` and tracks the minimum visited id in
    `lowest`. After log2(zones) iterations every zone points into its cycle or sink, whose minimum
    id is then the grouping key for the area.
    """
    zones_df, zone_count = checkpoint_and_count(edges_df)
    paths_df = zones_df.withColumns(
        {
            "ahead": F.coalesce("main_destination", "location_id"),
            "lowest": F.col("location_id"),
        }
    )

    def join_successors(df: DataFrame) -> DataFrame:
        pointers_df = df.select("location_id", "ahead", "lowest")
        successors_df = pointers_df.toDF("ahead", "beyond", "lowest_beyond")
        return df.join(broadcast_if_small(successors_df, zone_count), "ahead")

    for _ in range(zone_count.bit_length()):
        updates = {
            "ahead": F.col("beyond"),
            "lowest": F.least("lowest", "lowest_beyond"),
        }
        paths_df = checkpoint(
            join_successors(paths_df).withColumns(updates).select(*paths_df.columns)
        )

    area_window = Window.partitionBy("lowest_beyond")
    return join_successors(paths_df).select(
        *edges_df.columns,
        F.min("location_id").over(area_window).alias("area_id"),
        F.count("*").over(area_window).cast("int").alias("area_zones"),
    )
