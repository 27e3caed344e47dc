"""Distributed connected components on Spark DataFrames.

Large-star and small-star steps alternate until every component is a star around its minimum node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count never
grows, and even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.operators.joins import join_lookup
from ridemill.operators.lineage import checkpoint_and_count, checkpoint_and_aggregate


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _get_min_neighbours(edges_df).toDF("low", "lowest")
    return join_lookup(edges_df, min_neighbours_df, ["low"], "left").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_changed = F.col("low") != F.col("lowest")
    return join_lookup(edges_df, _get_min_neighbours(edges_df), ["high"]).select(
        F.when(is_changed, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        is_changed.alias("moved"),
    )


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node of its component.

    Root nodes have no row of their own. Edges are undirected and may be duplicated; self-loops
    and edges with a null endpoint are ignored.
    """
    endpoints = F.greatest(*pairs_df.columns).alias("high"), F.least(
        *pairs_df.columns
    ).alias("low")
    edges_df, edge_count = checkpoint_and_count(
        pairs_df.select(*endpoints).filter("high != low").distinct()
    )
    steps = [_small_star, _large_star]
    unchanged_steps = 0
    while edge_count and unchanged_steps < len(steps):
        updated_df = (
            steps[0](edges_df).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        checkpointed_df, (changed_count,) = checkpoint_and_aggregate(
            updated_df, F.count_if("moved")
        )
        edges_df = checkpointed_df.drop("moved")
        unchanged_steps = 0 if changed_count else unchanged_steps + 1
        steps.reverse()
    return edges_df.toDF("node", "root")
