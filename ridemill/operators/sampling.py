"""Exact-size stratified sampling without a full sort of each stratum."""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.operators.lineage import (
    checkpoint_and_aggregate,
    broadcast_if_small,
    sum_variable_bytes,
)

BUCKET_BITS = 16


class Sample(NamedTuple):
    """The sampled `rows` and the population `size` of each stratum."""

    rows: DataFrame
    strata: DataFrame


def stratified_sample(
    rows: DataFrame, stratum_column: str, key: str, fraction: Fraction
) -> Sample:
    """Sample exactly `fraction` of each stratum, rounded up, regardless of order or partitioning.

    Selects the rows with the lowest hashes of their unique `key`. Row counts per hash bucket
    locate the bucket containing each stratum's cutoff, and only that bucket is ranked to find the
    cutoff hash. Both steps read two columns; full rows are read once, with a simple filter.
    """
    sort_key = F.struct(F.xxhash64(key).alias("hash"), F.col(key).alias("key"))
    bucket = F.shiftright(F.xxhash64(key), 64 - BUCKET_BITS)
    stratum_window = Window.partitionBy("of")

    def checkpoint_and_join(stratum_stats: DataFrame) -> tuple[DataFrame, DataFrame]:
        bytes_agg = sum_variable_bytes(stratum_stats)
        checkpointed, size_metrics = checkpoint_and_aggregate(
            stratum_stats, F.count("*"), bytes_agg
        )
        join_condition = F.col(stratum_column).eqNullSafe(F.col("of"))
        return checkpointed, rows.join(
            broadcast_if_small(checkpointed, *size_metrics), join_condition
        )

    sample_size = F.ceil(
        F.col("size").cast("decimal(20,0)") * fraction.numerator / fraction.denominator
    )
    preceding_count = F.sum("count").over(
        stratum_window.orderBy("last_bucket")
    ) - F.col("count")
    _, with_cutoff_bucket = checkpoint_and_join(
        rows.groupBy(F.col(stratum_column).alias("of"), bucket.alias("last_bucket"))
        .count()
        .withColumn("size", F.sum("count").over(stratum_window))
        .withColumn("still_wanted", sample_size.cast("long") - preceding_count)
        .filter(F.col("still_wanted").between(1, F.col("count")))
    )
    cutoffs, with_cutoff = checkpoint_and_join(
        with_cutoff_bucket.filter(bucket == F.col("last_bucket"))
        .select("of", "size", "still_wanted", sort_key.alias("last_lot"))
        .withColumn("place", F.row_number().over(stratum_window.orderBy("last_lot")))
        .filter(F.col("place") == F.col("still_wanted"))
    )
    sampled = with_cutoff.filter(sort_key <= F.col("last_lot")).select(*rows.columns)
    return Sample(sampled, cutoffs.select(F.col("of").alias(stratum_column), "size"))
