"""Zone and route analytics: demand, net vehicle flow and travel times."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.measures import figures_of_tallies
from ridemill.operators.grouping import count_trips, summarise, tally
from ridemill.operators.quantiles import histogram_quantiles
from ridemill.operators.ranking import trips_desc_order, top_n_per_group
from ridemill.schemas import MEASURES, ROUTE

ZONE_METRICS = (
    "trips",
    "avg_trip_miles",
    "avg_duration_min",
    "avg_driver_pay",
    "avg_tip",
    "tip_rate",
)


def get_top_zones_per_hour(fact: DataFrame, limit: int = 15) -> DataFrame:
    """Return each hour's busiest pickup zones with their share of that hour's total trips."""
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("pickup_hour"))
    counts = count_trips(fact, "pickup_hour", "pu_location_id").withColumn(
        "share_of_hour", share
    )
    return top_n_per_group(
        counts, "pickup_hour", trips_desc_order("pu_location_id"), limit
    )


def compute_zone_performance(fact: DataFrame) -> DataFrame:
    """Compute distance, duration, pay and tip metrics per zone and role (pickup or dropoff)."""
    trips = fact.withColumnsRenamed(
        {"pu_location_id": "pickup", "do_location_id": "dropoff"}
    )
    unpivoted = trips.unpivot(
        list(MEASURES), ["pickup", "dropoff"], "zone_role", "location_id"
    )
    return summarise(unpivoted, ["location_id", "zone_role"], ZONE_METRICS)


def compute_zone_flow_balance(fact: DataFrame) -> DataFrame:
    """Compute pickups, dropoffs and net inflow by zone and by the hour of each event."""

    def build_event(zone_col: str, hour: Column, is_pickup: bool) -> Column:
        return F.struct(
            F.col(zone_col).alias("location_id"),
            hour.cast("short").alias("hour_of_day"),
            F.lit(is_pickup).alias("is_pickup"),
        )

    pickup = build_event("pu_location_id", F.col("pickup_hour"), True)
    dropoff = build_event("do_location_id", F.hour("dropoff_datetime"), False)
    return (
        fact.select(F.inline(F.array(pickup, dropoff)))
        .groupBy("location_id", "hour_of_day")
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
    )


def compute_route_travel_times(fact: DataFrame) -> DataFrame:
    """Compute trips, mean distance and duration, and exact median and p90 duration per route."""
    duration_col = "trip_duration_minutes"
    return histogram_quantiles(
        tally(fact, [*ROUTE, duration_col], ["trips", "total_miles", "total_minutes"]),
        ROUTE,
        duration_col,
        {"median_minutes": Fraction(1, 2), "p90_minutes": Fraction(9, 10)},
        figures_of_tallies("trips", "avg_trip_miles", "avg_duration_min"),
    )
