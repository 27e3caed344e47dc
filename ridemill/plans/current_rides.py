"""Maintain a table with the latest version of each ride.

The fact table is insert-only, so a corrected tip adds a second row and would be double-counted.
This table has one row per ride. The current version is determined only by the versions' own
values, so upserts are idempotent and order-independent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from ridemill.functions.rules import has_missing_required_value
from ridemill.operators.layout import pickup_date_predicate, row_count_and_days_aggs
from ridemill.operators.lineage import (
    checkpoint_and_aggregate,
    prepare_lookup,
    broadcast_if_small,
    sum_variable_bytes,
)
from ridemill.operators.merging import known_keys
from ridemill.schemas import FACT_SCHEMA, RIDE_KEY, build_schema
from ridemill.sources.catalog import Namespace, ReplaceableTable

# The current version is the one with the highest values of these columns, compared in this order.
VERSION_ORDER = ("version_at", "tips", "driver_pay", "trip_miles", "trip_key")

CURRENT_RIDE_SCHEMA = build_schema(
    *(
        FACT_SCHEMA[name]
        for name in (*RIDE_KEY, "trip_key", "trip_miles", "tips", "driver_pay")
    ),
    version_at=TimestampNTZType(),
)


def get_stored_versions(fact: DataFrame) -> DataFrame:
    """Return fact rows as ride versions, using `ingested_at` as the version timestamp."""
    return fact.withColumnRenamed("ingested_at", "version_at").select(
        *CURRENT_RIDE_SCHEMA.names
    )


def get_latest_versions(versions: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest version per ride and `extra_keys`, pre-aggregating before the shuffle."""
    latest = F.max(F.struct(*VERSION_ORDER)).alias("latest")
    return (
        versions.groupBy(*RIDE_KEY, *extra_keys)
        .agg(latest)
        .select(*RIDE_KEY, "latest.*")
    )


def get_staged_versions(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Return complete staged rows whose key is not in `fact`, versioned by `loaded_at`.

    Only the latest row per key and ride can become current, so the rest are dropped before the
    join.
    """
    complete_rows = staged.filter(~has_missing_required_value())
    versions = get_latest_versions(
        complete_rows.withColumnRenamed("loaded_at", "version_at"), "trip_key"
    )
    new_versions = versions.join(
        prepare_lookup(known_keys(complete_rows, fact)), "trip_key", "left_anti"
    )
    return new_versions.select(*CURRENT_RIDE_SCHEMA.names)


def _with_pickup_date(rides: DataFrame) -> DataFrame:
    return rides.withColumn("pickup_date", F.col("pickup_datetime").cast("date"))


def _checkpoint_versions(
    versions: DataFrame,
) -> tuple[DataFrame, DataFrame, int, list[int]]:
    """Return the checkpointed versions, their join-hinted ride keys, row count and pickup days."""
    bytes_agg = sum_variable_bytes(versions.select(*RIDE_KEY))
    versions, (row_count, days, variable_bytes) = checkpoint_and_aggregate(
        versions, *row_count_and_days_aggs(), bytes_agg
    )
    return (
        versions,
        broadcast_if_small(versions.select(*RIDE_KEY), row_count, variable_bytes),
        row_count,
        days,
    )


def _filter_newer_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    version = F.struct(*VERSION_ORDER)
    joined = incoming.join(
        existing.select(*RIDE_KEY, version.alias("held")), list(RIDE_KEY), "left"
    )
    return joined.filter(F.isnull("held") | (version > F.col("held"))).drop("held")


class CurrentRidesTable:
    """The current rides table, partitioned by pickup date, which all versions of a ride share."""

    def __init__(self, namespace: Namespace, name: str = "current_rides"):
        schema = build_schema(*CURRENT_RIDE_SCHEMA, pickup_date=DateType())
        self._table = ReplaceableTable(namespace, name, schema, "pickup_date")

    def read(self) -> DataFrame:
        """Return the current version of each ride."""
        return self._table.read().drop("pickup_date")

    def build(self, fact: DataFrame) -> None:
        """Rebuild the partition for every pickup date in the fact table."""
        with self._table.lock():
            self._table.create()
            self._table.replace_partitions(
                _with_pickup_date(get_latest_versions(get_stored_versions(fact)))
            )

    def upsert(self, versions: DataFrame) -> int:
        """Update corrected rides, insert new ones and return the number of rides changed.

        Only partitions for the incoming dates are read, and only those with changes are rewritten.
        """
        incoming, ride_keys, _, days = _checkpoint_versions(
            _with_pickup_date(get_latest_versions(versions))
        )
        with self._table.lock():
            target = self._table.read()
            existing = target.filter(pickup_date_predicate(days)).join(
                ride_keys, list(RIDE_KEY), "left_semi"
            )
            changes, ride_keys, change_count, days = _checkpoint_versions(
                _filter_newer_versions(incoming, existing)
            )
            if change_count:
                unchanged = target.filter(pickup_date_predicate(days)).join(
                    ride_keys, list(RIDE_KEY), "left_anti"
                )
                self._table.replace_partitions(unchanged.unionByName(changes))
        return change_count
