"""Load the deliveries and tables used by named queries from `<data_dir>/<name>.parquet`."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ridemill.schemas import FACT_SCHEMA, SAVED_FILTER_SCHEMA, STAGING_SCHEMA
from ridemill.sources.deliveries import read_delivery, read_with_schema
from ridemill.sources.files import join_path

FIRST_DELIVERY = "raw_trips"
SECOND_DELIVERY = "raw_trips_resent"
TEXT_DELIVERY = "raw_trips_text"
BARE_DELIVERY = "raw_trips_bare"
FAULTY_DELIVERY = "raw_trips_faulty"
DELIVERIES = (
    FIRST_DELIVERY,
    SECOND_DELIVERY,
    TEXT_DELIVERY,
    BARE_DELIVERY,
    FAULTY_DELIVERY,
)

FACT = "fact_trips"
EARLIER_FACT = "fact_trips_earlier"
STAGED = "staged_trips"
SAVED_FILTERS = "report_filters"

TABLES = (*DELIVERIES, FACT, EARLIER_FACT, STAGED, SAVED_FILTERS)


def file_name(name: str) -> str:
    """Return the name of a table's Parquet file or directory."""
    return f"{name}.parquet"


def path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return join_path(data_dir, file_name(name))


def load_delivery(
    spark: SparkSession, data_dir: str, name: str = FIRST_DELIVERY
) -> DataFrame:
    """Load a raw delivery with its source schema."""
    return read_delivery(spark, path(data_dir, name))


def load_deliveries(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Load multiple raw deliveries, keyed by name."""
    return {name: load_delivery(spark, data_dir, name) for name in names}


def load_overlapping_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of the first and second deliveries, which share a schema."""
    deliveries = load_deliveries(spark, data_dir, FIRST_DELIVERY, SECOND_DELIVERY)
    return reduce(DataFrame.unionByName, deliveries.values())


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table populated by previous loads."""
    return read_with_schema(spark, path(data_dir, FACT), FACT_SCHEMA)


def load_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of the fact table and the historical trips that precede it."""
    earlier_df = read_with_schema(spark, path(data_dir, EARLIER_FACT), FACT_SCHEMA)
    return earlier_df.union(fact(spark, data_dir))


def load_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batches left in staging by interrupted loads."""
    return read_with_schema(spark, path(data_dir, STAGED), STAGING_SCHEMA)


def load_saved_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dashboard filters saved by users."""
    return read_with_schema(spark, path(data_dir, SAVED_FILTERS), SAVED_FILTER_SCHEMA)
