"""Data quality checks on the fact table: duplicates, late-arriving data, gaps and outliers."""

import operator
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions import rules
from ridemill.functions.clock import hours_since_epoch, hour_start
from ridemill.functions.hundredths import from_hundredths, to_hundredths
from ridemill.operators.grouping import count_trips
from ridemill.operators.lineage import prepare_lookup
from ridemill.operators.quantiles import histogram_quantiles
from ridemill.schemas import LICENSE, RIDE_KEY, ROUTE

MINUTES = "trip_duration_minutes"


def summarise_corrected_rides(fact_df: DataFrame) -> DataFrame:
    """Return rides with multiple versions and the amounts by which they inflate tips and pay."""

    def excess_amount(col_name: str) -> Column:
        amount = F.coalesce(to_hundredths(col_name), F.lit(0))
        return from_hundredths(F.sum(amount) - F.max(amount)).alias(
            f"excess_{col_name}"
        )

    rides_df = fact_df.groupBy(*RIDE_KEY).agg(
        F.count("*").alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        excess_amount("tips"),
        excess_amount("driver_pay"),
    )
    return rides_df.filter(F.col("versions") > 1)


def compute_ingest_lag(fact_df: DataFrame) -> DataFrame:
    """Return trip counts and their cumulative share by ingestion lag in days, per licence."""
    lag_days = F.datediff(F.col("ingested_at").cast("date"), "pickup_date")
    lag_counts_df = count_trips(
        fact_df.withColumn("lag_days", lag_days), LICENSE, "lag_days"
    )
    window = Window.partitionBy(LICENSE)
    share = F.sum("trips").over(window.orderBy("lag_days")) / F.sum("trips").over(
        window
    )
    return lag_counts_df.withColumn("cumulative_share", share)


def find_feed_gaps(fact_df: DataFrame) -> DataFrame:
    """Find ranges of whole hours with no pickups between each licence's first and last pickup."""
    hour = F.col("hour")
    hours_df = fact_df.select(
        LICENSE, hours_since_epoch(F.col("pickup_datetime")).alias("hour")
    ).distinct()
    expected_hour = F.lag(hour).over(Window.partitionBy(LICENSE).orderBy(hour)) + 1
    first_missing_hour = F.col("first_silent")
    return (
        hours_df.withColumn("first_silent", expected_hour)
        .filter(first_missing_hour < hour)
        .select(
            LICENSE,
            hour_start(first_missing_hour).alias("gap_start"),
            hour_start(hour).alias("gap_end"),
            (hour - first_missing_hour).alias("missing_hours"),
        )
    )


def flagged_trips(fact_df: DataFrame) -> DataFrame:
    """Return trips flagged for duration, distance or pay. A zero tip alone is too common to list."""
    flags = {
        "over_90min": rules.is_long_trip(),
        "over_30mi": rules.is_far_trip(),
        "high_pay": rules.is_highly_paid(),
    }
    return fact_df.filter(reduce(operator.or_, flags.values())).select(
        "trip_key",
        LICENSE,
        "pickup_datetime",
        "trip_miles",
        MINUTES,
        "driver_pay",
        *(rules.is_true(flag).alias(name) for name, flag in flags.items()),
        rules.has_zero_tip().alias("zero_tip"),
    )


def find_route_duration_outliers(
    fact_df: DataFrame, min_trips: int = 5, iqr_factor: int = 3
) -> DataFrame:
    """Find trips whose duration is over `iqr_factor` IQRs below Q1 or above Q3 for their route.

    Routes with fewer than `min_trips` trips are excluded.
    """
    quartiles_df = histogram_quantiles(
        count_trips(fact_df, *ROUTE, MINUTES),
        ROUTE,
        MINUTES,
        {"q1_minutes": Fraction(1, 4), "q3_minutes": Fraction(3, 4)},
        [F.sum("trips").alias("route_trips")],
    )
    q1 = to_hundredths("q1_minutes")
    q3 = to_hundredths("q3_minutes")
    bounds_df = quartiles_df.filter(F.col("route_trips") >= min_trips).withColumns(
        {
            "shortest": q1 - iqr_factor * (q3 - q1),
            "longest": q3 + iqr_factor * (q3 - q1),
        }
    )
    duration = to_hundredths(MINUTES)
    direction = F.when(duration > F.col("longest"), "long").when(
        duration < F.col("shortest"), "short"
    )
    return (
        fact_df.join(prepare_lookup(bounds_df), list(ROUTE))
        .withColumn("direction", direction)
        .filter(F.isnotnull("direction"))
        .select("trip_key", *ROUTE, MINUTES, "q1_minutes", "q3_minutes", "direction")
    )
