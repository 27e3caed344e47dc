"""Materialised summary tables that let reports avoid scanning the fact table."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ridemill.functions.hundredths import TOTAL_TYPE
from ridemill.operators.filters import FILTER_COLUMNS
from ridemill.operators.grouping import tally
from ridemill.schemas import FACT_SCHEMA, LICENSE, MEASURES, build_schema
from ridemill.sources.catalog import Namespace, PublishedTable, ReplaceableTable

DAILY_KEYS = ("pickup_date", LICENSE)

# Maps each daily summary metric to the column holding its delta from incremental updates.
DELTA_COLUMNS = {
    "trips": "added_trips",
    "total_miles": "added_miles",
    "total_minutes": "added_minutes",
    "total_driver_pay": "added_driver_pay",
    "total_tips": "added_tips",
}

LEDGER_COLUMNS = ("trip_key", *DAILY_KEYS, *MEASURES)
LEDGER_SCHEMA = build_schema(
    *(FACT_SCHEMA[name] for name in LEDGER_COLUMNS), update_id=StringType()
)


def dashboard_summary(trips: DataFrame) -> DataFrame:
    """Pre-aggregate by date, hour and licence, the grain `metrics` needs for any `TripFilter`."""
    return tally(trips, FILTER_COLUMNS)


def build_dashboard_summary(
    trips: DataFrame, namespace: Namespace, name: str = "dashboard_summary"
) -> DataFrame:
    """Publish the `dashboard_summary`, replacing any previous version, and read it back."""
    table = PublishedTable(namespace, name)
    table.publish(dashboard_summary(trips))
    return table.read()


class DailySummary:
    """Totals by date and licence, updated incrementally with new and late-arriving trips.

    A ledger table holds one row per trip added since the last rebuild. Each update recomputes the
    delta of every total from the ledger. Updates are therefore idempotent, and retrying a
    partially applied update completes it.

    Both the ledger entries and the summary are tagged with a rebuild id, so publishing a rebuilt
    summary atomically invalidates the old entries.
    """

    def __init__(self, namespace: Namespace, name: str = "daily_summary"):
        self._table = PublishedTable(namespace, name)
        self._ledger = ReplaceableTable(
            namespace, f"{name}_ledger", LEDGER_SCHEMA, "update_id"
        )

    def read(self) -> DataFrame:
        """Return the totals and the number of trips added since the last rebuild."""
        total_columns = [name for name in DELTA_COLUMNS if name != "trips"]
        return self._table.read().select(
            *DAILY_KEYS, "trips", "added_trips", *total_columns
        )

    def rebuild(self, fact_df: DataFrame) -> None:
        """Recompute the summary from the full fact table and reset the ledger."""
        zero_deltas = {
            delta: self._typed(name, F.lit(0)) for name, delta in DELTA_COLUMNS.items()
        }
        rebuilt_df = self._totals(fact_df).withColumns(zero_deltas)
        with self._table.lock():
            self._ledger.create()
            self._table.publish(
                rebuilt_df.withColumn("rebuild_id", F.lit(uuid.uuid4().hex))
            )
            self._ledger.drop_partitions(self._ledger.partition_values())

    def add(self, new_trips: DataFrame) -> None:
        """Add trips that were not in the fact table at the last rebuild. Keys must be unique."""
        with self._table.lock():
            # An empty summary includes no ledger entries, so it is safe to generate a new id.
            (rebuild_id,) = self._table.read().select("rebuild_id").first() or [
                uuid.uuid4().hex
            ]
            is_current = F.col("update_id").startswith(rebuild_id)
            inserts_df = new_trips.join(
                self._ledger.read().filter(is_current), "trip_key", "left_anti"
            )
            draft = self._ledger.write_draft(inserts_df.select(*LEDGER_COLUMNS))
            self._ledger.attach({f"{rebuild_id}-{draft.name}": draft})

            baseline_df = self._table.read().select(
                *DAILY_KEYS,
                *(
                    (F.col(name) - F.col(delta)).alias(name)
                    for name, delta in DELTA_COLUMNS.items()
                ),
            )
            deltas_df = self._totals(
                self._ledger.read().filter(is_current)
            ).withColumns({delta: F.col(name) for name, delta in DELTA_COLUMNS.items()})
            sum_exprs = [
                self._typed(name, F.coalesce(F.sum(name), F.lit(0))).alias(name)
                for name in (*DELTA_COLUMNS, *DELTA_COLUMNS.values())
            ]
            combined_df = baseline_df.unionByName(deltas_df, allowMissingColumns=True)
            updated_df = combined_df.groupBy(*DAILY_KEYS).agg(*sum_exprs)
            self._table.publish(updated_df.withColumn("rebuild_id", F.lit(rebuild_id)))

    @staticmethod
    def _totals(trips: DataFrame) -> DataFrame:
        return tally(trips, DAILY_KEYS, list(DELTA_COLUMNS))

    @staticmethod
    def _typed(name: str, value: Column) -> Column:
        return value.cast(
            "long" if name.endswith("trips") else TOTAL_TYPE.simpleString()
        )
