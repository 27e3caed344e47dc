"""Column names and schemas for raw deliveries and stored tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LICENSE = "hvfhs_license_num"
TIMES = ("pickup_datetime", "dropoff_datetime")
ROUTE = ("pu_location_id", "do_location_id")
AMOUNTS = ("tips", "driver_pay")

# A ride is one journey. A trip is one record of it, so a tip correction creates a second trip.
RIDE_KEY = (LICENSE, *TIMES, *ROUTE)
TRIP_VALUE_COLUMNS = (*RIDE_KEY, "trip_miles", *AMOUNTS)

MEASURES = ("trip_miles", *AMOUNTS, "trip_duration_minutes")

# Maps zone column names in raw deliveries to their stored names.
ZONE_RENAMES = {"PULocationID": "pu_location_id", "DOLocationID": "do_location_id"}

# Stored zone ids are 16-bit, which bounds the size of any table with one row per zone.
MAX_ZONES = 2**16

# Loads reject licences longer than 10 characters, and a character takes at most 4 bytes.
MAX_LICENSE_BYTES = 40


def build_schema(*fields: StructField, **extra_fields: DataType) -> StructType:
    """Build a schema from existing fields followed by new ones given as `name=type`."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in extra_fields.items())]
    )


DELIVERY_SCHEMA = build_schema(
    hvfhs_license_num=StringType(),
    pickup_datetime=TimestampNTZType(),
    dropoff_datetime=TimestampNTZType(),
    PULocationID=LongType(),
    DOLocationID=LongType(),
    trip_miles=DoubleType(),
    tips=DoubleType(),
    driver_pay=DoubleType(),
)

STORED_TRIP_SCHEMA = build_schema(
    trip_key=LongType(),
    hvfhs_license_num=StringType(),
    pickup_datetime=TimestampNTZType(),
    dropoff_datetime=TimestampNTZType(),
    pu_location_id=ShortType(),
    do_location_id=ShortType(),
    trip_miles=DecimalType(8, 2),
    tips=DecimalType(10, 2),
    driver_pay=DecimalType(10, 2),
    trip_duration_minutes=DecimalType(10, 2),
    pickup_date=DateType(),
    pickup_hour=ShortType(),
)

FACT_SCHEMA = build_schema(*STORED_TRIP_SCHEMA, ingested_at=TimestampNTZType())

STAGING_SCHEMA = build_schema(
    *STORED_TRIP_SCHEMA, load_batch_id=StringType(), loaded_at=TimestampNTZType()
)

SAVED_FILTER_SCHEMA = build_schema(
    filter_id=LongType(),
    start_date=DateType(),
    end_date=DateType(),
    hour_from=IntegerType(),
    hour_to=IntegerType(),
    licenses=ArrayType(StringType()),
)
