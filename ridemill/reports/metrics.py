"""KPIs and daily, hourly and data quality metrics.

Unless noted otherwise, each report accepts either the fact table or the much smaller dashboard
summary, and returns the same result for both. Averages ignore null amounts, totals treat them as
zero, and dates or hours without trips are omitted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.measures import safe_divide
from ridemill.operators.filters import ALL_TRIPS, TripFilter
from ridemill.operators.grouping import summarise
from ridemill.operators.ranking import sort_in_single_partition

KPI_METRICS = (
    "trips",
    "avg_trip_miles",
    "avg_duration_min",
    "avg_driver_pay",
    "avg_tip",
    "total_driver_pay",
    "total_tips",
    "tip_rate",
    "avg_pay_per_mile",
)
DAILY_METRICS = ("trips", "avg_duration_min", "avg_driver_pay", "avg_tip")
HOURLY_METRICS = (
    "trips",
    "avg_trip_miles",
    "avg_duration_min",
    "avg_driver_pay",
    "avg_tip",
)
TOTAL_METRICS = ("trips", "total_miles", "total_tips", "total_driver_pay")
FLAG_METRICS = (
    "trips",
    "trips_over_90min",
    "trips_over_30mi",
    "zero_tip_trips",
    "high_pay_trips",
)

FLAG_SHARES = {
    "long_duration_pct": "trips_over_90min",
    "long_distance_pct": "trips_over_30mi",
    "zero_tip_pct": "zero_tip_trips",
}


def _summarise_sorted(df: DataFrame, key: str, metrics: tuple[str, ...]) -> DataFrame:
    return sort_in_single_partition(summarise(df, [key], metrics), key)


def kpis(trips: DataFrame, selection: TripFilter = ALL_TRIPS) -> DataFrame:
    """Return one row of KPIs. If no trips match, the count is 0 and all other metrics are null."""
    return summarise(selection.apply(trips), [], KPI_METRICS)


def daily_metrics(trips: DataFrame, selection: TripFilter = ALL_TRIPS) -> DataFrame:
    """Return the trip count and average duration, pay and tip by pickup date."""
    return _summarise_sorted(selection.apply(trips), "pickup_date", DAILY_METRICS)


def daily_totals(trips: DataFrame, selection: TripFilter = ALL_TRIPS) -> DataFrame:
    """Return exact totals by pickup date, for reconciling two copies of a table."""
    return _summarise_sorted(selection.apply(trips), "pickup_date", TOTAL_METRICS)


def hourly_metrics(trips: DataFrame, selection: TripFilter = ALL_TRIPS) -> DataFrame:
    """Return the trip count and average distance, duration, pay and tip by pickup hour."""
    return _summarise_sorted(selection.apply(trips), "pickup_hour", HOURLY_METRICS)


def revenue_by_hour(trips: DataFrame, selection: TripFilter = ALL_TRIPS) -> DataFrame:
    """Return the average driver pay and tip by pickup hour."""
    return _summarise_sorted(
        selection.apply(trips), "pickup_hour", ("avg_driver_pay", "avg_tip")
    )


def avg_tips_by_hour(trips: DataFrame, selection: TripFilter = ALL_TRIPS) -> DataFrame:
    """Return the average non-null tip by pickup hour."""
    hourly_df = _summarise_sorted(selection.apply(trips), "pickup_hour", ("avg_tip",))
    return hourly_df.withColumnRenamed("avg_tip", "avg_tips")


def miles_per_minute(trips: DataFrame, selection: TripFilter = ALL_TRIPS) -> DataFrame:
    """Return the average per-trip speed by pickup hour. Requires the fact table."""
    avg_speed = F.avg(safe_divide("trip_miles", "trip_duration_minutes")).alias(
        "avg_miles_per_minute"
    )
    hourly_df = (
        selection.apply(trips)
        .groupBy("pickup_hour")
        .agg(F.count("*").alias("trips"), avg_speed)
    )
    return sort_in_single_partition(hourly_df, "pickup_hour")


def quality_flags(trips: DataFrame, selection: TripFilter = ALL_TRIPS) -> DataFrame:
    """Return one row of long-duration, long-distance, zero-tip and high-pay trip counts."""
    return summarise(selection.apply(trips), [], FLAG_METRICS)


def quality_ratios(trips: DataFrame, selection: TripFilter = ALL_TRIPS) -> DataFrame:
    """Return long-duration, long-distance and zero-tip percentages; empty if no trips match."""
    percentages = [
        (100 * F.col(flag) / F.col("trips")).alias(name)
        for name, flag in FLAG_SHARES.items()
    ]
    return (
        quality_flags(trips, selection).filter(F.col("trips") > 0).select(*percentages)
    )
