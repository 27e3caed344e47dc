"""Wall-clock arithmetic on `timestamp_ntz`, independent of the session time zone.

`timestamp_diff`, `date_trunc` and `unix_micros` first convert their input to an instant in the
session time zone, which shifts timestamps in a daylight-saving gap. Interval arithmetic does not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional minutes from `start` to `end`, or null on overflow (millennia apart)."""
    seconds = F.try_subtract(end, start).try_cast("decimal(18,6)").cast("double")
    return seconds / 60


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware `timestamp` to a `timestamp_ntz` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def hours_since_epoch(timestamp: Column) -> Column:
    """Return whole wall-clock hours since 1970, so that consecutive hours differ by one."""
    return F.unix_date(timestamp.cast("date")).cast("long") * HOURS_PER_DAY + F.hour(
        timestamp
    )


def hour_start(epoch_hour: Column) -> Column:
    """Convert an `hours_since_epoch` value to the timestamp at the start of that hour."""
    day = F.date_from_unix_date(F.floor(epoch_hour / HOURS_PER_DAY).cast("int"))
    hour = F.pmod(epoch_hour, F.lit(HOURS_PER_DAY)).cast("int")
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def hour_bucket_by_day_type() -> Column:
    """Map `pickup_hour` to buckets 0 to 23 on weekdays and 24 to 47 on weekends."""
    is_weekend = F.weekday("pickup_date") >= 5
    return F.col("pickup_hour") + F.when(is_weekend, HOURS_PER_DAY).otherwise(0)
