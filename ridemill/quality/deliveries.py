"""Profile and compare deliveries, and reconcile them against the fact table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.functions.keys import trip_key
from ridemill.functions.rules import any_of, cleaning_rules, first_violation
from ridemill.functions.sketches import distinct_sketch
from ridemill.operators.cleaning import conform_delivery, parse_delivery, valid_trips
from ridemill.operators.layout import pickup_date_predicate, row_count_and_days_aggs
from ridemill.operators.lineage import checkpoint, fits_broadcast, prepare_lookup
from ridemill.schemas import (
    AMOUNTS,
    DELIVERY_SCHEMA,
    LICENSE,
    RIDE_KEY,
    TIMES,
    TRIP_VALUE_COLUMNS,
    ZONE_RENAMES,
)
from ridemill.sources.literals import create_small_df

# Maps each cleaning rule to the counter column that reports its violations.
RULE_COUNTERS = {
    "missing_field": "missing_field",
    "miles": "bad_miles",
    "duration": "bad_duration",
    "negative_amount": "negative_amount",
}

# Delivery columns to profile, grouped by value type.
PROFILED_COLUMNS = {
    "text": [LICENSE],
    "time": list(TIMES),
    "number": [*ZONE_RENAMES, "trip_miles", *AMOUNTS],
}


def _sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def profile_columns(delivery: DataFrame) -> DataFrame:
    """Return each trip column's missing count, exact distinct count and range of finite values.

    Each column is scanned once and pre-aggregated to its distinct values before the shuffle.
    """
    rows = conform_delivery(delivery)
    frequencies = [
        rows.unpivot([], columns, "column_name", kind)
        .groupBy("column_name", kind)
        .count()
        for kind, columns in PROFILED_COLUMNS.items()
    ]
    # Seed one row per column so that every column is reported even for an empty delivery.
    seed_rows = ({"column_name": name} for name in DELIVERY_SCHEMA.names)
    value_counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        frequencies,
        create_small_df(delivery.sparkSession, seed_rows, "column_name string"),
    )
    has_value = any_of(F.isnotnull(kind) for kind in PROFILED_COLUMNS)
    finite_number = F.when(F.abs("number") < float("inf"), F.col("number"))
    return value_counts.groupBy("column_name").agg(
        _sum_or_zero("count").alias("row_count"),
        _sum_or_zero(F.when(~has_value, F.col("count"))).alias("missing_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.min(finite_number).alias("min_number"),
        F.max(finite_number).alias("max_number"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.max(F.length("text")).alias("max_length"),
    )


def rejection_counts(delivery: DataFrame) -> DataFrame:
    """Count rows per licence by the first cleaning rule they violate. Also supports streaming."""
    checked = parse_delivery(delivery).withColumn(
        "broken", first_violation(cleaning_rules())
    )
    counters = [
        F.count_if(F.col("broken") == rule).alias(name)
        for rule, name in RULE_COUNTERS.items()
    ]
    return checked.groupBy(LICENSE).agg(
        F.count("*").alias("rows_read"),
        *counters,
        F.count_if(F.isnull("broken")).alias("rows_kept"),
    )


def combine_delivery_trips(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the valid trips of `current` and those of `previous` that may belong to the same rides.

    Trips are deduplicated, map-side before the only shuffle, and flagged `sent_before`/`sent_now`.
    `previous` is pruned to the current dates and, if small enough to broadcast, ride hashes.
    """
    current_trips = valid_trips(current)
    previous_trips = valid_trips(previous)
    row_count, days = current_trips.agg(*row_count_and_days_aggs()).first()
    previous_trips = previous_trips.filter(pickup_date_predicate(days))
    ride_hash = F.xxhash64(LICENSE, *TIMES)
    hashes = current_trips.select(ride_hash.alias("ride_hash"))
    if fits_broadcast(hashes, row_count):
        previous_trips = previous_trips.join(
            F.broadcast(hashes), ride_hash == F.col("ride_hash"), "left_semi"
        )
    combined = previous_trips.select(
        *TRIP_VALUE_COLUMNS, F.lit(True).alias("earlier")
    ).union(current_trips.select(*TRIP_VALUE_COLUMNS, F.lit(False)))
    return combined.groupBy(*TRIP_VALUE_COLUMNS).agg(
        F.bool_or("earlier").alias("sent_before"),
        (~F.bool_and("earlier")).alias("sent_now"),
    )


def compare_deliveries(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the distinct valid trips of `current` with a `change_type`: resent, corrected or new.

    A trip is corrected if `previous` has the same ride with different measures. Matching uses
    values, not hashes, so the result is exact. Ride versions are pre-aggregated before the shuffle.
    """
    trips = checkpoint(combine_delivery_trips(previous, current))
    corrected_rides = (
        trips.groupBy(*RIDE_KEY)
        .agg((F.bool_or("sent_before") & ~F.bool_and("sent_before")).alias("corrected"))
        .filter("corrected")
    )
    change_type = F.when(F.col("sent_before"), "resent").when(
        F.col("corrected"), "corrected"
    )
    return (
        trips.filter("sent_now")
        .join(prepare_lookup(corrected_rides), list(RIDE_KEY), "left")
        .select(*TRIP_VALUE_COLUMNS, change_type.otherwise("new").alias("change_type"))
    )


def audit_keys(delivery: DataFrame) -> DataFrame:
    """Return a single row with exact counts of duplicate trips and key collisions."""
    trip_counts = (
        valid_trips(delivery)
        .groupBy("trip_key", *TRIP_VALUE_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    key_counts = trip_counts.groupBy("trip_key").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("trips"),
        F.count_if(F.col("copies") > 1).alias("repeated"),
        F.max("copies").alias("copies"),
    )
    return key_counts.agg(
        _sum_or_zero("rows").alias("rows_kept"),
        _sum_or_zero("trips").alias("distinct_trips"),
        _sum_or_zero("repeated").alias("repeated_trips"),
        F.coalesce(F.max("copies"), F.lit(0)).alias("max_copies"),
        F.count("*").alias("distinct_keys"),
    ).withColumn("trips_lost", F.col("distinct_trips") - F.col("distinct_keys"))


def estimate_distinct_trips(delivery: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct trips by date, shuffling HLL sketches, not trips."""
    estimate = F.hll_sketch_estimate(distinct_sketch("trip_key"))
    by_date = valid_trips(delivery).groupBy("pickup_date")
    return by_date.agg(
        F.count("*").alias("rows_kept"),
        F.least(estimate, F.count("*")).alias("approx_trips"),
    )


def reconcile(delivery: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile row counts by pickup date against a fact table loaded from this delivery alone.

    Dropped and duplicate rows are counted in the delivery, and stored trips in the table. The
    counts are independent, so they add up to the rows read only if the load was correct.
    """
    key_if_valid = F.when(~any_of(cleaning_rules().values()), trip_key()).alias(
        "trip_key"
    )
    key_counts = parse_delivery(delivery).groupBy("pickup_date", key_if_valid).count()
    fact_counts = fact.groupBy("pickup_date").agg(F.count("*").alias("stored"))
    is_valid = F.isnotnull("trip_key")
    return (
        key_counts.unionByName(fact_counts, allowMissingColumns=True)
        .groupBy("pickup_date")
        .agg(
            _sum_or_zero("count").alias("rows_read"),
            _sum_or_zero(F.when(~is_valid, F.col("count"))).alias("rows_dropped"),
            _sum_or_zero(F.when(is_valid, F.col("count") - 1)).alias("rows_repeated"),
            _sum_or_zero("stored").alias("trips_stored"),
        )
        .withColumn("yield_pct", F.try_divide(100 * F.col("trips_stored"), "rows_read"))
    )
