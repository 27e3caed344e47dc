"""Named data quality checks over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ridemill.quality import deliveries, stored
from ridemill.sources import dataset


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, cardinality and range of a delivery's trip columns."""
    return deliveries.profile_columns(dataset.load_delivery(spark, data_dir))


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the second delivery's trips as resent, corrected or new relative to the first."""
    previous = dataset.load_delivery(spark, data_dir, dataset.FIRST_DELIVERY)
    current = dataset.load_delivery(spark, data_dir, dataset.SECOND_DELIVERY)
    return deliveries.compare_deliveries(previous, current)


def trip_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate trips and key collisions across two deliveries."""
    return deliveries.audit_keys(dataset.load_overlapping_deliveries(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cheap estimate of the distinct trips per date in two overlapping deliveries."""
    return deliveries.estimate_distinct_trips(
        dataset.load_overlapping_deliveries(spark, data_dir)
    )


def corrected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rides stored more than once and how much they inflate the totals."""
    return stored.summarise_corrected_rides(dataset.fact(spark, data_dir))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's ingestion lag in days."""
    return stored.compute_ingest_lag(dataset.fact(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive hours in which an operator has no trips."""
    return stored.find_feed_gaps(dataset.fact(spark, data_dir))


def flagged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips flagged by the data quality checks, for review."""
    return stored.flagged_trips(dataset.fact(spark, data_dir))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose duration is unusually long or short for their route."""
    return stored.find_route_duration_outliers(dataset.fact(spark, data_dir))
