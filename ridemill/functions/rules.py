"""Data quality rules, storage constraints and review flags for trips.

Cleaning drops rows that violate a *rule*. A row that violates a *constraint* is a valid trip that
the fact table cannot store, so it fails its batch. A *flag* only marks a stored trip for review.
Rules and constraints are true for violating rows and never null. Flags and validity predicates
are plain comparisons to allow predicate pushdown.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemill.functions.hundredths import round_to_hundredths
from ridemill.schemas import AMOUNTS, LICENSE, RIDE_KEY, ROUTE, STORED_TRIP_SCHEMA

# Maximum distance and duration of a valid trip.
MAX_MILES = 200
MAX_MINUTES = 24 * 60

# Storage limits of the fact table's columns.
MAX_LICENSE_LENGTH = 10
ZONE_RANGE = (-32768, 32767)
AMOUNT_LIMIT = 100_000_000

# Stored trips above any of these thresholds are flagged for review.
LONG_TRIP_MINUTES = 90
FAR_TRIP_MILES = 30
HIGH_PAY_THRESHOLD = 80


def is_true(condition: Column) -> Column:
    """Return whether a condition is true, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true, treating null as false."""
    return is_true(reduce(operator.or_, conditions))


def first_violation(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in conditions.items())
    )


def missing_field() -> Column:
    """Check whether the licence, a timestamp, a zone id or the distance is null."""
    return any_of(F.isnull(name) for name in (*RIDE_KEY, "trip_miles"))


def has_valid_distance() -> Column:
    """Check whether the distance is positive and at most `MAX_MILES`."""
    miles = F.col("trip_miles")
    return (miles > 0) & (miles <= MAX_MILES)


def has_valid_duration() -> Column:
    """Check whether the duration is positive and at most `MAX_MINUTES`."""
    dropoff_after_pickup = F.col("dropoff_datetime") > F.col("pickup_datetime")
    return dropoff_after_pickup & (F.col("trip_duration_minutes") <= MAX_MINUTES)


def negative_amount() -> Column:
    """Check whether the tip or driver pay is negative. Null amounts are allowed."""
    return any_of(F.col(name) < 0 for name in AMOUNTS)


def cleaning_rules() -> dict[str, Column]:
    """Return the rules for rejecting parsed, unrounded rows, in reporting order."""
    return {
        "missing_field": missing_field(),
        "miles": ~is_true(has_valid_distance()),
        "duration": ~is_true(has_valid_duration()),
        "negative_amount": negative_amount(),
    }


def storage_constraints() -> dict[str, Column]:
    """Return checks for valid trips, rounded or not, that exceed the fact table's column limits."""
    return {
        "license_length": is_true(F.length(LICENSE) > MAX_LICENSE_LENGTH),
        "zone_range": any_of(~F.col(name).between(*ZONE_RANGE) for name in ROUTE),
        "amount_overflow": any_of(
            round_to_hundredths(name) >= AMOUNT_LIMIT for name in AMOUNTS
        ),
    }


def has_missing_required_value() -> Column:
    """Check a staged row for nulls in required fact table columns (all except tips and pay)."""
    return any_of(
        F.isnull(name) for name in STORED_TRIP_SCHEMA.names if name not in AMOUNTS
    )


def is_long_trip() -> Column:
    """Check whether the duration exceeds `LONG_TRIP_MINUTES`."""
    return F.col("trip_duration_minutes") > LONG_TRIP_MINUTES


def is_far_trip() -> Column:
    """Check whether the distance exceeds `FAR_TRIP_MILES`."""
    return F.col("trip_miles") > FAR_TRIP_MILES


def is_highly_paid() -> Column:
    """Check whether driver pay exceeds `HIGH_PAY_THRESHOLD`."""
    return F.col("driver_pay") > HIGH_PAY_THRESHOLD


def is_tipped() -> Column:
    """Check whether the tip is positive."""
    return is_true(F.col("tips") > 0)


def has_zero_tip() -> Column:
    """Check whether the tip is zero or null."""
    return F.coalesce(F.col("tips") == 0, F.lit(True))
