"""Rankings of zones, routes and hours by trip count or pay, and trip-level spot checks.

Ties are broken by ascending id, so rankings are deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.operators.filters import ALL_TRIPS, TripFilter
from ridemill.operators.grouping import count_trips, summarise
from ridemill.operators.ranking import Order, trips_desc_order, ranked, top_n
from ridemill.schemas import ROUTE

# Default row limit for each ranking.
TOP_PICKUP_ZONES = 15
TOP_ROUTES = 20
TOP_ZONES = 10
LATEST_TRIPS = 25
SAMPLE_TRIPS = 20

ZONE_METRICS = ("trips", "total_driver_pay", "avg_driver_pay")
ROUTE_METRICS = ("trips", "avg_trip_miles", "avg_duration_min", "avg_driver_pay")

# All zone and route rankings can be derived from these per-route additive metrics.
ROUTE_ADDITIVE_METRICS = (
    "trips",
    "total_miles",
    "total_minutes",
    "total_driver_pay",
    "pay_count",
)


def _summarise_zone_pay(trips: DataFrame, selection: TripFilter) -> DataFrame:
    return summarise(selection.apply(trips), ["pu_location_id"], ZONE_METRICS)


def _pay_desc_order() -> Order:
    return [F.desc("total_driver_pay"), "pu_location_id"]


def top_pickup_zones(
    trips: DataFrame, selection: TripFilter = ALL_TRIPS, count: int = TOP_PICKUP_ZONES
) -> DataFrame:
    """Return the top pickup zones by trip count, with driver pay metrics."""
    return top_n(
        _summarise_zone_pay(trips, selection), trips_desc_order("pu_location_id"), count
    )


def revenue_zones(
    trips: DataFrame, selection: TripFilter = ALL_TRIPS, count: int = TOP_PICKUP_ZONES
) -> DataFrame:
    """Re-rank `top_pickup_zones` by total pay. Other zones are excluded regardless of pay."""
    return ranked(
        top_pickup_zones(trips, selection, count).drop("rank"), _pay_desc_order()
    )


def top_earning_zones(
    trips: DataFrame, selection: TripFilter = ALL_TRIPS, count: int = TOP_ZONES
) -> DataFrame:
    """Return the top pickup zones by total driver pay, across all zones."""
    return top_n(_summarise_zone_pay(trips, selection), _pay_desc_order(), count)


def top_zones_by_trips(
    trips: DataFrame, selection: TripFilter = ALL_TRIPS, count: int = TOP_ZONES
) -> DataFrame:
    """Return the top pickup zones by trip count."""
    zones_df = count_trips(selection.apply(trips), "pu_location_id")
    return top_n(zones_df, trips_desc_order("pu_location_id"), count)


def top_routes(
    trips: DataFrame, selection: TripFilter = ALL_TRIPS, count: int = TOP_ROUTES
) -> DataFrame:
    """Return the top directed zone pairs by trip count, with average distance, duration and pay."""
    routes_df = summarise(selection.apply(trips), ROUTE, ROUTE_METRICS)
    return top_n(routes_df, trips_desc_order(*ROUTE), count)


def peak_hours(trips: DataFrame, selection: TripFilter = ALL_TRIPS) -> DataFrame:
    """Rank pickup hours by trip count, omitting hours without trips."""
    return ranked(
        count_trips(selection.apply(trips), "pickup_hour"),
        trips_desc_order("pickup_hour"),
    )


def latest_trips(trips: DataFrame, count: int = LATEST_TRIPS) -> DataFrame:
    """Return the latest trips by pickup time, regardless of ingestion time.

    A two-column scan first finds the earliest pickup date among them, so that older partitions
    can be pruned when reading the full rows.
    """
    latest_first = F.desc("pickup_datetime")
    candidates_df = trips.orderBy(latest_first, "pickup_date").limit(count)
    recent_df = trips.filter(
        F.col("pickup_date") >= candidates_df.agg(F.min("pickup_date")).scalar()
    )
    return top_n(recent_df, [latest_first, "trip_key"], count)


def sample_trips(trips: DataFrame, count: int = SAMPLE_TRIPS) -> DataFrame:
    """Return up to `count` arbitrary rows for inspection, without a full table scan."""
    return trips.limit(count)
