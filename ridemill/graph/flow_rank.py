"""Rank zones by PageRank on the route graph, weighted by trip count."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.operators.grouping import count_trips
from ridemill.operators.lineage import checkpoint
from ridemill.schemas import ROUTE
from ridemill.sources.literals import array_literal

DAMPING = 0.85
TOLERANCE = 1e-11
ACCELERATED_STEPS = 40


def compute_zone_traffic(routes_df: DataFrame) -> DataFrame:
    """Count pickups and dropoffs for every zone that appears in a route."""
    endpoints_df = routes_df.unpivot("trips", list(ROUTE), "end", "location_id")
    pickups, dropoffs = (
        F.sum(F.when(F.col("end") == zone_col, F.col("trips")).otherwise(0))
        for zone_col in ROUTE
    )
    return endpoints_df.groupBy("location_id").agg(
        pickups.alias("pickups"), dropoffs.alias("dropoffs")
    )


def solve_fixed_point(
    step_fn: Callable[[np.ndarray], np.ndarray],
    initial_guess: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Iterate a damped linear `step_fn` until the residual's L1 norm is below `tolerance`.

    Every iteration is a Spark job, so the first `ACCELERATED_STEPS` use Anderson acceleration:
    each guess combines all previous results to minimize the least-squares residual. This takes
    about a third as many iterations. If it does not converge, the solver falls back to plain
    fixed-point iteration, which always does.
    """
    results, residuals, guess = [], [], initial_guess
    while True:
        result = step_fn(guess)
        residual = result - guess
        if np.abs(residual).sum() < tolerance:
            return result
        guess = result
        if len(results) < ACCELERATED_STEPS:
            results.append(result)
            residuals.append(residual)
            weights = np.linalg.lstsq(
                np.diff(residuals, axis=0).T, residual, rcond=None
            )[0]
            guess = result - np.diff(results, axis=0).T @ weights


def compute_zone_pagerank(
    fact_df: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each zone's pickup count, dropoff count and PageRank score.

    With probability `damping` the random walk follows a random outgoing trip; otherwise, or if the
    zone has none, it teleports to a random zone. The routes stay distributed. Only the score vector
    is exchanged with the driver, and with 16-bit zone ids it cannot exceed 65,536 entries.
    """
    spark = fact_df.sparkSession
    routes_df = checkpoint(count_trips(fact_df, *ROUTE))
    traffic_df = compute_zone_traffic(routes_df)
    zones = traffic_df.toArrow().sort_by("location_id")
    if not len(zones):
        return traffic_df.withColumn("score", F.lit(0.0))
    zone_ids = zones["location_id"].to_numpy().astype(int)
    pickups = zones["pickups"].to_numpy()

    def update_scores(scores: np.ndarray) -> np.ndarray:
        score_per_trip = np.zeros(zone_ids[-1] - zone_ids[0] + 1)
        score_per_trip[zone_ids - zone_ids[0]] = scores / np.maximum(pickups, 1)
        origin_idx = F.col("pu_location_id").cast("int") - int(zone_ids[0])
        inflow = F.sum(F.col("trips") * array_literal(score_per_trip)[origin_idx])
        inflow_table = (
            routes_df.groupBy("do_location_id").agg(inflow.alias("inflow")).toArrow()
        )
        inflows = np.zeros(len(zone_ids))
        inflows[np.searchsorted(zone_ids, inflow_table["do_location_id"])] = (
            inflow_table["inflow"]
        )
        return damping * inflows + (1 - damping * inflows.sum()) / len(zone_ids)

    scores = solve_fixed_point(
        update_scores, np.full(len(zone_ids), 1 / len(zone_ids)), tolerance
    )
    return spark.createDataFrame(zones.append_column("score", [scores]))
