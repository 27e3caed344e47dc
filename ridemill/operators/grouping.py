"""Group trips into additive base aggregates or report metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridemill.functions.measures import (
    figures_of_tallies,
    figures_of_trips,
    build_base_aggregates,
)


def tally(
    trips: DataFrame, keys: Sequence[str], names: Sequence[str] = ()
) -> DataFrame:
    """Compute the named additive aggregates per group, or all of them if `names` is empty."""
    return trips.groupBy(*keys).agg(*build_base_aggregates(*names))


def summarise(df: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Compute the named metrics per group, or as a single row if `keys` is empty.

    `df` holds either individual trips or pre-aggregated rows, identified by a `trips` column.
    Every metric is partially aggregated before the shuffle, so skewed keys add no extra cost.
    """
    build_aggregates = figures_of_tallies if "trips" in df.columns else figures_of_trips
    return df.groupBy(*keys).agg(*build_aggregates(*metrics))


def count_trips(df: DataFrame, *keys: str) -> DataFrame:
    """Return the trip count per group as `trips`."""
    return summarise(df, keys, ["trips"])
