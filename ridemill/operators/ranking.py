"""Ranking helpers. Callers must supply a total order so ranks are unique and deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.operators.lineage import checkpoint, prepare_lookup

Order = Sequence[Column | str]

MAX_ROWS_IN_ONE_TASK = 1_000_000


def trips_desc_order(*tiebreakers: str) -> Order:
    """Return a sort order of `trips` descending, then `tiebreakers` ascending."""
    return [F.desc("trips"), *tiebreakers]


def sort_in_single_partition(report: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a small report (one row per date, hour or zone) in a single partition.

    The rows fit in one task, which avoids the sampling job that `orderBy` would run.
    """
    return report.repartition(1).sortWithinPartitions(*order)


def ranked(rows: DataFrame, order: Order) -> DataFrame:
    """Sort a report of bounded size and number its rows in a leading `rank` column."""
    rank = F.row_number().over(Window.orderBy(*order))
    return rows.select(rank.alias("rank"), "*").orderBy(*order)


def with_exclusive_prefix_sum(
    rows: DataFrame, row_count: int, key: str, amount: Column, name: str
) -> DataFrame:
    """Add column `name` with the sum of `amount` over all rows with a lower `key`.

    `key` must be unique. Inputs above `MAX_ROWS_IN_ONE_TASK` rows are range-partitioned. Each
    partition is summed independently and offset by the total of the preceding partitions, so the
    single-task step processes only one row per partition.
    """

    def sum_preceding(value: Column, order_by: str, *partition_by: str) -> Column:
        return (
            F.sum(value).over(Window.partitionBy(*partition_by).orderBy(order_by))
            - value
        )

    if row_count <= MAX_ROWS_IN_ONE_TASK:
        return rows.withColumn(name, sum_preceding(amount, key))
    # Checkpoint because range boundaries are sampled and could change on recomputation.
    partitioned = checkpoint(
        rows.orderBy(key).withColumn("range", F.spark_partition_id())
    )
    totals = partitioned.groupBy("range").agg(F.sum(amount).alias("total"))
    offsets = prepare_lookup(
        totals.select("range", sum_preceding(F.col("total"), "range").alias(name))
    )
    prefix_sum = F.col(name) + sum_preceding(amount, key, "range")
    return partitioned.join(offsets, "range").select(
        *rows.columns, prefix_sum.alias(name)
    )


def top_n(rows: DataFrame, order: Order, count: int) -> DataFrame:
    """Return the top `count` rows with ranks. Each partition emits only its local top `count`."""
    return ranked(rows.orderBy(*order).limit(count), order)


def top_n_per_group(
    rows: DataFrame, group_column: str, order: Order, count: int
) -> DataFrame:
    """Return the top `count` rows per group with ranks. Spark limits groups before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group_column).orderBy(*order))
    other_columns = [name for name in rows.columns if name != group_column]
    return rows.select(group_column, rank.alias("rank"), *other_columns).filter(
        F.col("rank") <= count
    )
