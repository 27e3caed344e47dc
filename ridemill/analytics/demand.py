"""Demand over time.

Each report pre-aggregates trips by date, hour or zone. Window functions run over those counts
rather than individual trips, so their input is bounded by the number of dates and zones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.clock import DAYS_PER_WEEK
from ridemill.functions.hundredths import TOTAL_TYPE
from ridemill.operators.grouping import count_trips, summarise, tally
from ridemill.operators.ranking import ranked, top_n


def rank_weekday_hour_demand(fact: DataFrame) -> DataFrame:
    """Rank weekday-hour slots by average trips per day, excluding dates with no trips."""
    hourly = tally(fact, ["pickup_date", "pickup_hour"], ["trips", "total_minutes"])
    distinct_dates = F.size(
        F.collect_set("pickup_date").over(Window.partitionBy("iso_weekday"))
    )
    hourly = hourly.withColumn("iso_weekday", F.weekday("pickup_date") + 1)
    slots = summarise(
        hourly.withColumn("days", distinct_dates),
        ["iso_weekday", "pickup_hour", "days"],
        ["trips", "avg_duration_min"],
    ).select(
        "iso_weekday",
        "pickup_hour",
        "trips",
        (F.col("trips") / F.col("days")).alias("avg_trips_per_day"),
        "avg_duration_min",
    )
    sort_order = [F.desc("avg_trips_per_day"), "iso_weekday", "pickup_hour"]
    return ranked(slots, sort_order).select(*slots.columns, "rank")


def _fill_missing_dates(daily: DataFrame) -> DataFrame:
    """Fill date gaps with rows of zeros. The input must have one row per date."""
    date = F.col("pickup_date")
    end_date = F.coalesce(F.date_sub(F.lead(date).over(Window.orderBy(date)), 1), date)
    date_ranges = daily.withColumn("until", end_date)
    date_spine = date_ranges.withColumn("day", F.explode(F.sequence(date, "until")))
    value_cols = [
        F.when(F.col("day") == date, F.col(name)).otherwise(0).alias(name)
        for name in daily.columns
        if name != "pickup_date"
    ]
    return date_spine.select(F.col("day").alias("pickup_date"), *value_cols)


def compute_daily_demand_trend(fact: DataFrame) -> DataFrame:
    """Compute gap-filled daily trips, 7-day average, week-over-week change and cumulative pay."""
    daily = _fill_missing_dates(
        tally(fact, ["pickup_date"], ["trips", "total_driver_pay"])
    )
    date_window = Window.orderBy("pickup_date")
    prev_week = F.lag("trips", DAYS_PER_WEEK).over(date_window)
    return daily.select(
        "pickup_date",
        "trips",
        F.avg("trips")
        .over(date_window.rowsBetween(1 - DAYS_PER_WEEK, 0))
        .alias("trips_7d_avg"),
        F.try_divide(100 * (F.col("trips") - prev_week), prev_week).alias(
            "week_change_pct"
        ),
        F.sum("total_driver_pay")
        .over(date_window)
        .cast(TOTAL_TYPE)
        .alias("running_driver_pay"),
    )


def demand_spikes(fact: DataFrame, limit: int = 50, weeks: int = 4) -> DataFrame:
    """Return the zone-days furthest above the zone's same-weekday mean over the prior `weeks`.

    Days with no trips count as zero, and days with insufficient history are excluded.
    """
    lookback_days = weeks * DAYS_PER_WEEK
    baseline_window = (
        Window.partitionBy("pu_location_id", F.weekday("pickup_date"))
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline = F.coalesce(F.sum("trips").over(baseline_window), F.lit(0)) / weeks
    min_date = fact.agg(F.min("pickup_date")).scalar()
    spikes = (
        count_trips(fact, "pu_location_id", "pickup_date")
        .withColumn("usual_trips", baseline)
        .withColumn("excess_trips", F.col("trips") - F.col("usual_trips"))
        .filter(
            (F.datediff("pickup_date", min_date) >= lookback_days)
            & (F.col("excess_trips") > 0)
        )
    )
    return top_n(
        spikes, [F.desc("excess_trips"), "pickup_date", "pu_location_id"], limit
    )
