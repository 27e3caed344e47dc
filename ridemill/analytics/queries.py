"""Named analytics queries over the fact table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ridemill.analytics import demand, earnings, estimates, fleet, zones
from ridemill.sources import dataset
from ridemill.sources.catalog import PublishedTable
from ridemill.sources.scratch import create_scratch_namespace


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank demand by weekday and hour, for staffing."""
    return demand.rank_weekday_hour_demand(dataset.fact(spark, data_dir))


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily demand with a moving average, weekly change and cumulative pay."""
    return demand.compute_daily_demand_trend(dataset.fact(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 zone-days on which demand most exceeded the same-weekday baseline."""
    return demand.demand_spikes(dataset.fact(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per day, for fleet sizing."""
    return fleet.peak_concurrent_trips(dataset.fact(spark, data_dir))


def top_zones_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 busiest pickup zones for each hour of the day, for vehicle positioning."""
    return zones.get_top_zones_per_hour(dataset.fact(spark, data_dir))


def zone_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, duration, pay and tip metrics per pickup zone and per dropoff zone."""
    return zones.compute_zone_performance(dataset.fact(spark, data_dir))


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net vehicle inflow by zone and hour to identify surpluses and shortages."""
    return zones.compute_zone_flow_balance(dataset.fact(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and the median and 90th percentile travel time per route."""
    return zones.compute_route_travel_times(dataset.fact(spark, data_dir))


def incentive_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone-hours with high demand but low pay per mile."""
    return earnings.find_incentive_zones(dataset.fact(spark, data_dir))


def earnings_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum pay and tips by month, operator and pickup zone, with subtotals and a grand total."""
    return earnings.compute_earnings_subtotals(dataset.fact(spark, data_dir))


def approx_trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of distance, duration, pay and tips per pickup zone."""
    return estimates.estimate_zone_percentiles(dataset.fact(spark, data_dir))


def approx_route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily route sketches and use only those to estimate distinct routes per operator."""
    sketches = PublishedTable(create_scratch_namespace(spark), "route_sketches")
    sketches.publish(
        estimates.build_daily_route_sketches(dataset.fact(spark, data_dir))
    )
    return estimates.estimate_route_coverage(sketches.read())


def approx_kpis_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a 10% sample of each operator's trips and estimate KPIs from it."""
    sample = estimates.sample_per_license(dataset.fact(spark, data_dir))
    table = PublishedTable(create_scratch_namespace(spark), "trip_sample")
    table.publish(sample.rows)
    return estimates.estimate_kpis_from_sample(sample._replace(rows=table.read()))
