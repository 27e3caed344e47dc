"""Parse raw values of any type into timestamps, zone ids and measures, or null if invalid.

Strings must match a pattern before they are cast, because Spark's casts also accept bare years,
time zone offsets, hexadecimal floats and suffixes such as `2d`, which would let malformed rows
pass as valid trips.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from ridemill.functions.clock import to_utc_timestamp_ntz

TIME_PATTERN = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?"
INTEGER_PATTERN = r"[+-]?\d+"
NUMBER_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"

MAX_LONG = 2**63 - 1


def _null_unless_matches(value: Column, pattern: str) -> Column:
    text = value.cast("string")
    return F.when(text.rlike(rf"\A *{pattern} *\z"), text)


def parse_time(value: Column, data_type: DataType) -> Column:
    """Parse a `timestamp_ntz`, reading zoned timestamps in UTC regardless of session time zone."""
    if isinstance(data_type, TimestampNTZType):
        return value
    if isinstance(data_type, TimestampType):
        return to_utc_timestamp_ntz(value)
    return _null_unless_matches(value, TIME_PATTERN).try_cast("timestamp_ntz")


def parse_zone(value: Column, data_type: DataType) -> Column:
    """Parse an integer zone id. Integer columns keep their type and all others become `bigint`.

    A value that overflows 64 bits becomes `MAX_LONG` rather than null, so that the load reports
    it as out of range instead of dropping the row as incomplete.
    """
    if isinstance(data_type, IntegralType):
        return value
    if isinstance(data_type, FractionalType):
        zone_id = F.when(value - F.rint(value) == 0, value)
    else:
        zone_id = _null_unless_matches(value, INTEGER_PATTERN)
    return F.when(
        zone_id.isNotNull(), F.coalesce(zone_id.try_cast("long"), F.lit(MAX_LONG))
    )


def parse_measure(value: Column, data_type: DataType) -> Column:
    """Parse a double, converting NaN to null.

    Other numeric types are cast via string, so 2.1 has the same value for every source type.
    """
    if isinstance(data_type, DoubleType):
        return F.nanvl(value, F.lit(None))
    return _null_unless_matches(value, NUMBER_PATTERN).try_cast("double")
