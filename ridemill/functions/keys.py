"""Hash key used to deduplicate trips across loads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemill.schemas import AMOUNTS, LICENSE, ROUTE, TIMES


def trip_key() -> Column:
    """Return a 64-bit hash of a parsed trip's eight unrounded values.

    Stored tables depend on this definition: changing it breaks deduplication against stored trips.
    Zone ids are cast to long because the hash depends on integer width. Null amounts are hashed
    as NaN, which never occurs in parsed amounts, because `xxhash64` skips nulls and could not
    otherwise distinguish a null tip from null pay.
    """
    zones = [F.col(name).cast("long") for name in ROUTE]
    amounts = [F.coalesce(name, F.lit(float("nan"))) for name in AMOUNTS]
    return F.xxhash64(LICENSE, *TIMES, *zones, "trip_miles", *amounts)
