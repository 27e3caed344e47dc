"""Transform a raw delivery into cleaned, keyed trips.

Every step is a projection or a filter, so cleaning needs no shuffle and also works on streams.
Order matters: range checks and the trip key use unrounded values. A trip of 0.004 miles is kept
and stored as 0.00, and trips of 2.501 and 2.504 miles remain distinct.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, StructField

from ridemill.errors import SourceError
from ridemill.functions import rules
from ridemill.functions.clock import minutes_between
from ridemill.functions.hundredths import (
    from_hundredths,
    round_to_hundredths,
    to_hundredths,
)
from ridemill.functions.keys import trip_key
from ridemill.functions.parsing import parse_measure, parse_time, parse_zone
from ridemill.schemas import (
    AMOUNTS,
    DELIVERY_SCHEMA,
    LICENSE,
    MEASURES,
    ROUTE,
    STORED_TRIP_SCHEMA,
    TIMES,
    ZONE_RENAMES,
)


def select_trip_columns(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the eight trip columns by case-insensitive name; missing amount columns become null.

    Throughout this module, `extra_cols` names additional columns to pass through unchanged.
    """
    source_names = {name.lower(): name for name in raw_df.columns}
    missing = [
        name for name in DELIVERY_SCHEMA.names if name.lower() not in source_names
    ]
    if missing_required := [name for name in missing if name not in AMOUNTS]:
        raise SourceError(
            f"The delivery lacks required columns: {', '.join(missing_required)}"
        )

    def resolve_column(name: str) -> Column:
        return (
            F.lit(None).cast("double")
            if name in missing
            else F.col(source_names[name.lower()])
        )

    return raw_df.select(
        *(resolve_column(name).alias(name) for name in DELIVERY_SCHEMA.names),
        *extra_cols,
    )


def rename_zones(rows: DataFrame) -> DataFrame:
    """Rename the zone columns to match the storage schema."""
    return rows.withColumnsRenamed(ZONE_RENAMES)


def _parse_columns(
    rows: DataFrame, names: Iterable[str], parser: Callable[[Column, DataType], Column]
) -> dict[str, Column]:
    return {name: parser(F.col(name), rows.schema[name].dataType) for name in names}


def parse_times(rows: DataFrame) -> DataFrame:
    """Parse pickup and dropoff times as wall-clock timestamps; invalid values become null."""
    return rows.withColumns(_parse_columns(rows, TIMES, parse_time))


def parse_numbers(rows: DataFrame) -> DataFrame:
    """Parse zones as integers and miles, tips and pay as doubles; invalid values become null."""
    zones = _parse_columns(rows, ROUTE, parse_zone)
    return rows.withColumns(
        zones | _parse_columns(rows, ("trip_miles", *AMOUNTS), parse_measure)
    )


def add_duration(rows: DataFrame) -> DataFrame:
    """Add `trip_duration_minutes`, unrounded."""
    return rows.withColumn("trip_duration_minutes", minutes_between(*TIMES))


def add_pickup_calendar(rows: DataFrame) -> DataFrame:
    """Add `pickup_date` and `pickup_hour`."""
    pickup = F.col("pickup_datetime")
    return rows.withColumns(
        {
            "pickup_date": pickup.cast("date"),
            "pickup_hour": F.hour(pickup).cast("short"),
        }
    )


def parse_delivery(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Rename and parse the raw columns and add duration, date and hour. No rows are dropped."""
    return (
        raw_df.transform(select_trip_columns, *extra_cols)
        .withColumn(LICENSE, F.col(LICENSE).cast("string"))
        .transform(rename_zones)
        .transform(parse_times)
        .transform(parse_numbers)
        .transform(add_duration)
        .transform(add_pickup_calendar)
    )


def to_delivery_schema(rows: DataFrame) -> DataFrame:
    """Convert parsed rows back to `DELIVERY_SCHEMA`."""
    zones = {raw: F.col(stored).cast("long") for raw, stored in ZONE_RENAMES.items()}
    return rows.withColumns(zones).select(*DELIVERY_SCHEMA.names)


def conform_delivery(raw_df: DataFrame) -> DataFrame:
    """Conform a raw delivery to `DELIVERY_SCHEMA`. No rows are dropped."""
    return to_delivery_schema(parse_delivery(raw_df))


def prefilter_trip_miles(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter on distance before parsing, if it is already a double, for predicate pushdown."""
    rows = select_trip_columns(raw_df, *extra_cols)
    is_double = isinstance(rows.schema["trip_miles"].dataType, DoubleType)
    return rows.filter(rules.has_valid_distance()) if is_double else rows


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Keep rows that have a licence, both timestamps, both zones and a distance."""
    return rows.filter(~rules.missing_field())


def drop_out_of_range(rows: DataFrame) -> DataFrame:
    """Keep rows whose distance and duration are within the valid ranges."""
    return rows.filter(rules.has_valid_distance() & rules.has_valid_duration())


def drop_negative_amounts(rows: DataFrame) -> DataFrame:
    """Keep rows whose tips and pay are each null or non-negative."""
    return rows.filter(~rules.negative_amount())


def add_trip_key(rows: DataFrame) -> DataFrame:
    """Add `trip_key`, the deduplication key derived from a trip's unrounded values."""
    return rows.withColumn("trip_key", trip_key())


def valid_trips(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rows that pass all cleaning rules, keyed but not rounded or deduplicated."""
    return (
        parse_delivery(prefilter_trip_miles(raw_df, *extra_cols), *extra_cols)
        .transform(drop_incomplete)
        .transform(drop_out_of_range)
        .transform(drop_negative_amounts)
        .transform(add_trip_key)
    )


def round_measures(rows: DataFrame) -> DataFrame:
    """Round miles, tips, pay and minutes to two decimal places."""
    return rows.withColumns({name: round_to_hundredths(name) for name in MEASURES})


def clean_trips(raw_df: DataFrame) -> DataFrame:
    """Return keyed, rounded valid trips without deduplicating or checking storage constraints."""
    return round_measures(valid_trips(raw_df)).select(*STORED_TRIP_SCHEMA.names)


def cast_to_stored_type(field: StructField) -> Column:
    """Cast a cleaned column to its fact table type. Values must meet the storage constraints."""
    if isinstance(field.dataType, DecimalType):
        return from_hundredths(to_hundredths(field.name), field.dataType)
    return F.col(field.name).cast(field.dataType.simpleString())


def to_stored_types(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast cleaned trips to the fact table's types. Values must meet the storage constraints."""
    return trips.select(
        *(cast_to_stored_type(f).alias(f.name) for f in STORED_TRIP_SCHEMA), *extra_cols
    )
