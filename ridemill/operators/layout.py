"""Partition layout and partition pruning helpers for trips stored by pickup date."""

import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.operators.lineage import checkpoint_and_aggregate, broadcast_if_small
from ridemill.schemas import ROUTE


def cluster_by_date_and_route(trips: DataFrame) -> DataFrame:
    """Cluster trips by pickup date and sort them by route for a partitioned write.

    Rebalancing splits large dates across tasks and coalesces small ones, producing evenly sized
    files. Sorting lets readers that filter on zones skip pages using Parquet statistics.
    """
    return trips.hint("rebalance", "pickup_date").sortWithinPartitions(
        "pickup_date", *ROUTE
    )


def pickup_days() -> Column:
    """Return an aggregate that collects the distinct pickup dates as days since the epoch.

    The result is bounded by the number of calendar dates. Epoch days are used because a bad
    timestamp can have a year outside the range Python supports.
    """
    return F.collect_set(F.unix_date("pickup_date"))


def row_count_and_days_aggs() -> tuple[Column, Column]:
    """Return the row count and `pickup_days` aggregates used to plan a merge."""
    return F.count("*"), pickup_days()


def pickup_date_predicate(days: Sequence[int]) -> Column:
    """Build a partition-pruning predicate that matches `pickup_date` to the given epoch days."""
    if not days:
        return F.lit(False)
    dates_sql = ", ".join(f"date_from_unix_date({day:d})" for day in sorted(days))
    return F.expr(f"pickup_date IN ({dates_sql})")


def filter_days_with_partitions(
    days: Sequence[int], partition_values: Iterable[str]
) -> list[int]:
    """Return the epoch days in `days` that have a matching date partition."""
    partition_days = np.array(list(partition_values), "datetime64[D]").astype(int)
    return np.intersect1d(partition_days, days).astype(int).tolist()


def repartition_by_file_size(
    trips: DataFrame, group_sizes: DataFrame, file_bytes: int
) -> DataFrame:
    """Repartition trips so a write by date puts each group in as few dedicated files as possible.

    `group_sizes` holds `pickup_date`, any other grouping columns of `trips`, and each group's
    `bytes`. A group is split only if it exceeds `file_bytes`. Within a date, each file is written
    by a different task.
    """
    group_keys = group_sizes.drop("bytes").columns
    file_count = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1))
    date_window = Window.partitionBy("pickup_date").orderBy(*group_keys)
    file_plan = group_sizes.withColumns(
        {"files": file_count, "last_file": F.sum(file_count).over(date_window)}
    )
    file_plan, (group_count, max_files_per_date, total_bytes) = (
        checkpoint_and_aggregate(
            file_plan, F.count("*"), F.max("last_file"), F.sum("bytes")
        )
    )
    parallelism = trips.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        max_files_per_date or 0, math.ceil((total_bytes or 0) / file_bytes), parallelism
    )
    partition_offset = F.pmod(F.xxhash64("pickup_date"), F.lit(num_partitions))
    file_index = F.col("last_file") - F.pmod(F.xxhash64("trip_key"), "files")
    return (
        trips.join(broadcast_if_small(file_plan, group_count), group_keys)
        .repartitionById(
            num_partitions,
            ((partition_offset + file_index) % num_partitions).cast("int"),
        )
        .select(*trips.columns)
        .sortWithinPartitions("pickup_date", *ROUTE)
    )
