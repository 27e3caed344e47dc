"""All-pairs shortest travel times between zones over the graph of observed routes."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.hundredths import from_hundredths, to_hundredths
from ridemill.operators.grouping import count_trips
from ridemill.operators.lineage import (
    checkpoint_and_count,
    checkpoint_and_aggregate,
    broadcast_if_small,
)
from ridemill.operators.quantiles import histogram_quantiles
from ridemill.schemas import MAX_ZONES, ROUTE

MIN_TRIPS_PER_LEG = 3
CANDIDATE_PATHS_PER_TASK = 500_000

ZONE_PAIR_KEYS = ["from_location_id", "to_location_id"]


def build_travel_time_edges(
    fact_df: DataFrame, min_trips: int = MIN_TRIPS_PER_LEG
) -> DataFrame:
    """Return median `direct_minutes` for inter-zone routes with enough positive-duration trips."""
    duration_col = "trip_duration_minutes"
    trips_df = fact_df.filter(
        (F.col(duration_col) > 0) & (F.col("pu_location_id") != F.col("do_location_id"))
    )
    medians_df = histogram_quantiles(
        count_trips(trips_df, *ROUTE, duration_col),
        ROUTE,
        duration_col,
        {"direct_minutes": Fraction(1, 2)},
        [F.sum("trips").alias("leg_trips")],
    )
    edges_df = medians_df.filter(F.col("leg_trips") >= min_trips).drop("leg_trips")
    return edges_df.withColumnsRenamed(dict(zip(ROUTE, ZONE_PAIR_KEYS)))


def extend_improved_chains(
    paths_df: DataFrame,
    improved_count: int,
    extensions_df: DataFrame,
    extension_count: int,
) -> DataFrame:
    """Run one relaxation step: extend improved paths and keep the minimum cost per zone pair.

    The join fans a small input out into many candidates, which Spark cannot estimate, so the
    partition count is set explicitly. Partitioning by origin lets each task aggregate its
    candidates before the shuffle.
    """
    num_partitions = math.ceil(
        improved_count * math.sqrt(extension_count) / CANDIDATE_PATHS_PER_TASK
    )
    suffixes_df = extensions_df.select(*ZONE_PAIR_KEYS, "cost").toDF(
        "via", "to", "onward_cost"
    )
    candidates_df = (
        paths_df.filter("improved")
        .repartition(num_partitions, "from_location_id")
        .join(
            broadcast_if_small(suffixes_df, extension_count),
            F.col("to_location_id") == F.col("via"),
        )
        .filter(F.col("to") != F.col("from_location_id"))
        .select(
            "from_location_id",
            F.col("to").alias("to_location_id"),
            (F.col("cost") + F.col("onward_cost")).alias("offer"),
        )
    )
    current_cost = F.min("cost")
    candidate_cost = F.min("offer")
    return (
        paths_df.unionByName(candidates_df, allowMissingColumns=True)
        .groupBy(*ZONE_PAIR_KEYS)
        .agg(
            F.least(current_cost, candidate_cost).alias("cost"),
            (current_cost.isNull() | (candidate_cost < current_cost)).alias("improved"),
        )
    )


def compute_shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the shortest travel time per connected zone pair and the fewest legs that achieve it.

    Runs Bellman-Ford from all origins at once: each iteration appends an edge to the paths improved
    by the previous one, until none improves. When few paths improved, entire known paths are
    appended instead. This costs about as much as a full iteration and doubles the path length, so
    even a long linear graph converges in few iterations.
    """
    # A path has fewer than MAX_ZONES edges, so one packed cost sorts by time, then by edge count.
    cost = to_hundredths("direct_minutes") * MAX_ZONES + 1
    direct_df, edge_count = checkpoint_and_count(edges_df.withColumn("cost", cost))

    paths_df = direct_df.select(*ZONE_PAIR_KEYS, "cost", F.lit(True).alias("improved"))
    pair_count = improved_count = edge_count
    while improved_count:
        extension_args = (
            (paths_df, pair_count)
            if improved_count <= edge_count
            else (direct_df, edge_count)
        )
        paths_df, (pair_count, improved_count) = checkpoint_and_aggregate(
            extend_improved_chains(paths_df, improved_count, *extension_args),
            F.count("*"),
            F.count_if("improved"),
        )

    return paths_df.join(direct_df.drop("cost"), ZONE_PAIR_KEYS, "left").select(
        *ZONE_PAIR_KEYS,
        from_hundredths(F.expr(f"cost DIV {MAX_ZONES}")).alias("fastest_minutes"),
        (F.col("cost") % MAX_ZONES).cast("int").alias("legs"),
        "direct_minutes",
    )
