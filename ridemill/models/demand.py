"""Forecast hourly pickups for every zone.

A forecast is the product of three factors: mean citywide pickups for that hour of the week, the
zone's share of citywide demand, and the zone's seasonal adjustment for that weekday or weekend
hour. The adjustment is shrunk towards 1 for zones with few trips.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.clock import HOURS_PER_DAY, hour_bucket_by_day_type
from ridemill.operators.grouping import count_trips, summarise
from ridemill.operators.lineage import checkpoint

ZONE_HOUR = ["pu_location_id", "pickup_date", "pickup_hour"]

# Smoothing prior: zone and citywide patterns get equal weight at this many expected trips per slot.
PRIOR_TRIPS = 5.0

# An hourly count is a spike if it exceeds SPIKE_FACTOR * median + SPIKE_MARGIN.
SPIKE_FACTOR = 3
SPIKE_MARGIN = 10


def _with_time_slots(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.withColumns(
        {"weekday": F.weekday("pickup_date"), "slot": hour_bucket_by_day_type()}
    )


def _replace_demand_spikes(hourly_df: DataFrame) -> DataFrame:
    """Replace spikes with the zone's hour-of-week median, as they are not expected to recur."""
    median = F.median("trips").over(
        Window.partitionBy("pu_location_id", "weekday", "pickup_hour")
    )
    is_spike = F.col("trips") > SPIKE_FACTOR * F.col("usual") + SPIKE_MARGIN
    adjusted_trips = F.when(is_spike, F.col("usual")).otherwise(F.col("trips"))
    return (
        hourly_df.withColumn("usual", median)
        .withColumn("trips", adjusted_trips)
        .drop("usual")
    )


def _citywide_hourly_means(history_df: DataFrame) -> DataFrame:
    """Return mean pickups per hour of the week. Dates with no trips are excluded as outages."""
    date_count = F.size(
        F.collect_set("pickup_date").over(Window.partitionBy("weekday"))
    )
    hourly_df = count_trips(history_df, "weekday", "pickup_date", "pickup_hour")
    return (
        hourly_df.withColumn("dates", date_count)
        .groupBy("weekday", "pickup_hour")
        .agg((F.sum("trips") / F.max("dates")).alias("city_trips"))
    )


def _zone_demand_shares(history_df: DataFrame) -> DataFrame:
    """Return each zone's smoothed share of citywide demand for every time slot with trips."""
    total_trips = summarise(history_df, [], ["trips"]).scalar()
    zones_df = count_trips(history_df, "pu_location_id").select(
        "pu_location_id",
        (F.col("trips") / total_trips).alias("zone_share"),
        F.explode(F.sequence(F.lit(0), F.lit(2 * HOURS_PER_DAY - 1))).alias("slot"),
    )
    slot_totals_df = count_trips(history_df, "slot").withColumnRenamed(
        "trips", "slot_trips"
    )
    observed = F.coalesce("trips", F.lit(0))
    expected = F.col("zone_share") * F.col("slot_trips")
    share = F.col("zone_share") * (observed + PRIOR_TRIPS) / (expected + PRIOR_TRIPS)
    return (
        zones_df.join(slot_totals_df, "slot")
        .join(
            count_trips(history_df, "pu_location_id", "slot"),
            ["pu_location_id", "slot"],
            "left",
        )
        .select("pu_location_id", "slot", share.alias("share"))
    )


def forecast_demand(train_df: DataFrame, start_day: int, days: int) -> DataFrame:
    """Return hourly `forecast_trips` per known zone for `days` days from epoch day `start_day`."""
    history_df = checkpoint(
        _replace_demand_spikes(_with_time_slots(count_trips(train_df, *ZONE_HOUR)))
    )
    start_date = F.date_from_unix_date(F.lit(start_day))
    dates = F.sequence(start_date, F.date_add(start_date, days - 1))
    hours = F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)).cast("array<short>")
    horizon_df = (
        history_df.select("pu_location_id")
        .distinct()
        .withColumn("pickup_date", F.explode(dates))
        .withColumn("pickup_hour", F.explode(hours))
    )
    forecast = F.coalesce(F.col("city_trips") * F.col("share"), F.lit(0.0))
    return (
        _with_time_slots(horizon_df)
        .join(_citywide_hourly_means(history_df), ["weekday", "pickup_hour"], "left")
        .join(_zone_demand_shares(history_df), ["pu_location_id", "slot"], "left")
        .select(*ZONE_HOUR, forecast.alias("forecast_trips"))
    )


def with_actual_demand(forecast_df: DataFrame, trips: DataFrame) -> DataFrame:
    """Join actual pickup counts to a forecast."""
    actual = F.coalesce("trips", F.lit(0)).alias("actual_trips")
    joined_df = forecast_df.join(count_trips(trips, *ZONE_HOUR), ZONE_HOUR, "left")
    return joined_df.select(*ZONE_HOUR, actual, "forecast_trips")
