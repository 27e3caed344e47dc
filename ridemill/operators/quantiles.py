"""Compute exact per-group quantiles without shuffling a group's raw rows to one partition."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
    other_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute each quantile q per group as the value at 1-based rank ceil(q * n).

    `histogram` has one row per group and distinct value, with its frequency in `trips`. Only those
    rows are sorted: a route with a billion trips has at most 144,001 distinct valid durations.
    Ranks are compared as integers, so rounding errors cannot affect the result.
    """
    group_window = Window.partitionBy(*keys).orderBy(value_column)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = histogram.withColumns(
        {
            "position": F.sum("trips").over(running_window),
            "group_size": F.sum("trips").over(full_window),
        }
    )

    def build_quantile_agg(q: Fraction) -> Column:
        reaches_rank = (
            F.col("position") * q.denominator >= F.col("group_size") * q.numerator
        )
        return F.min(F.when(reaches_rank, F.col(value_column)))

    quantile_aggs = [build_quantile_agg(q).alias(name) for name, q in quantiles.items()]
    return cumulative_counts.groupBy(*keys).agg(*other_aggregates, *quantile_aggs)
