"""Named queries that demonstrate cleaning on a data directory, end to end and step by step."""

from pyspark.sql import DataFrame, SparkSession

from ridemill.operators import cleaning
from ridemill.operators.merging import distinct_trips
from ridemill.schemas import AMOUNTS, MEASURES, ROUTE, TIMES, TRIP_VALUE_COLUMNS
from ridemill.sources import dataset


def _read_renamed_delivery(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    delivery = dataset.load_delivery(spark, data_dir, name)
    return cleaning.rename_zones(cleaning.select_trip_columns(delivery))


def _read_parsed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_delivery(dataset.load_delivery(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a delivery's valid rows with duration, date, hour, key and rounded measures."""
    return cleaning.clean_trips(dataset.load_delivery(spark, data_dir))


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a delivery's cleaned, deduplicated trips."""
    return distinct_trips(clean_trips(spark, data_dir))


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the eight trip columns of a delivery."""
    return cleaning.select_trip_columns(dataset.load_delivery(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a delivery's trip columns, renamed to match the storage schema."""
    return _read_renamed_delivery(spark, data_dir, dataset.FIRST_DELIVERY)


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamps of the all-string delivery. Malformed values become null."""
    return cleaning.parse_times(
        _read_renamed_delivery(spark, data_dir, dataset.TEXT_DELIVERY)
    ).select(*TIMES)


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the zones and measures of the all-string delivery. Malformed values become null."""
    parsed = cleaning.parse_numbers(
        _read_renamed_delivery(spark, data_dir, dataset.TEXT_DELIVERY)
    )
    return parsed.select(*ROUTE, "trip_miles", *AMOUNTS)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop source rows missing the license, either timestamp, either zone or the distance."""
    return cleaning.drop_incomplete(_read_parsed_delivery(spark, data_dir)).select(
        *TRIP_VALUE_COLUMNS
    )


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded wall-clock duration of each source row, in minutes."""
    return _read_parsed_delivery(spark, data_dir).select(
        *TIMES, "trip_duration_minutes"
    )


def pickup_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup date and hour of each source row."""
    return _read_parsed_delivery(spark, data_dir).select(
        "pickup_datetime", "pickup_date", "pickup_hour"
    )


def filter_trip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep source rows whose distance and duration are within the valid ranges."""
    delivery = cleaning.prefilter_trip_miles(dataset.load_delivery(spark, data_dir))
    return cleaning.drop_out_of_range(cleaning.parse_delivery(delivery)).select(
        *TRIP_VALUE_COLUMNS
    )


def filter_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop source rows with a negative tip or negative driver pay."""
    return cleaning.drop_negative_amounts(
        _read_parsed_delivery(spark, data_dir)
    ).select(*TRIP_VALUE_COLUMNS)


def trip_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid row's key and the eight unrounded values it is derived from."""
    return cleaning.valid_trips(dataset.load_delivery(spark, data_dir)).select(
        "trip_key", *TRIP_VALUE_COLUMNS
    )


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid row's miles, tips, pay and minutes, rounded to two decimal places."""
    return clean_trips(spark, data_dir).select(*MEASURES)
