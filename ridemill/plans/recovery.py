"""Recover batches left in staging by interrupted loads.

These rows are untrusted: they may lack required values, have duplicate keys with different values,
or carry keys that this library did not compute. A batch is *valid* if none of its rows lacks a
required value. Rows are matched by key alone, so a trip whose key already belongs to another trip
is not inserted; such key collisions are counted. Batch ids are collected to the driver, trips never.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.errors import ConstraintError
from ridemill.functions.rules import has_missing_required_value
from ridemill.operators.layout import row_count_and_days_aggs
from ridemill.operators.lineage import checkpoint, prepare_lookup
from ridemill.operators.merging import (
    TRIP_IDENTITY,
    known_keys,
    select_rows_to_insert,
    find_candidate_matches,
    filter_new_trips,
)
from ridemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BATCH = "load_batch_id"


def _count_invalid_rows() -> Column:
    return F.count_if(has_missing_required_value()).alias("invalid_rows")


def describe_batches(staged: DataFrame) -> DataFrame:
    """Return each batch's staging time, row count, invalid row count and `mergeable` flag."""
    return (
        staged.groupBy(BATCH)
        .agg(
            F.min("loaded_at").alias("loaded_at"),
            F.count("*").alias("staged_rows"),
            _count_invalid_rows(),
        )
        .withColumn("mergeable", F.col("invalid_rows") == 0)
    )


def _count_keys(staged: DataFrame, fact: DataFrame) -> DataFrame:
    existing_keys = known_keys(staged, fact).withColumn("known", F.lit(True))
    return (
        staged.select(BATCH, "trip_key")
        .distinct()
        .join(existing_keys, "trip_key", "left")
        .groupBy(BATCH)
        .agg(
            F.count("trip_key").alias("distinct_keys"),
            F.count("known").alias("known_keys"),
            F.bool_and(F.isnotnull("known")).alias("all_known"),
        )
    )


def audit_batches(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Extend `describe_batches` with each batch's counts of distinct, known and new keys."""
    key_counts = _count_keys(staged, fact).drop("all_known")
    new_keys = F.col("distinct_keys") - F.col("known_keys")
    return (
        describe_batches(staged)
        .join(key_counts, BATCH)
        .withColumn("new_keys", new_keys)
    )


def filter_valid_batches(staged: DataFrame) -> DataFrame:
    """Return the staged rows, excluding every batch that contains an invalid row."""
    invalid_batches = (
        staged.filter(has_missing_required_value()).select(BATCH).distinct()
    )
    return staged.join(prepare_lookup(invalid_batches), BATCH, "left_anti")


def find_oldest_valid_batch(staged: DataFrame) -> str | None:
    """Return the id of the oldest valid batch, or None if there is none."""
    oldest = (
        describe_batches(staged).filter("mergeable").orderBy("loaded_at", BATCH).first()
    )
    return oldest[BATCH] if oldest else None


def _find_colliding_trips(
    merged: DataFrame, fact: DataFrame, row_count: int, days: list[int]
) -> DataFrame:
    """Return the trips of merged batches that were not inserted because of a key collision."""
    candidates = find_candidate_matches(merged, fact, row_count, days)
    return filter_new_trips(merged.select(BATCH, *TRIP_IDENTITY).distinct(), candidates)


def merge_leftover_batch(
    warehouse: Warehouse, batch_id: str, load_time: datetime | None = None
) -> int:
    """Insert a batch's new keys, remove it from staging and return the number of rows inserted.

    An invalid batch raises `ConstraintError` and remains in staging.
    """
    with warehouse.fact.lock():
        staged = warehouse.staging.read(batch_id)
        row_count, days, invalid_count = staged.agg(
            *row_count_and_days_aggs(), _count_invalid_rows()
        ).first()
        if not row_count:
            return 0
        if invalid_count:
            raise ConstraintError(batch_id, row_count, {"not_null": invalid_count})
        warehouse.fact.recover_partitions()
        new_rows = select_rows_to_insert(staged, warehouse.fact.read())
        inserted_count = warehouse.fact.insert(new_rows, load_time)
        if collision_count := _find_colliding_trips(
            staged, warehouse.fact.read(), row_count, days
        ).count():
            log.warning(
                "Batch %s lost %d trips to key collisions", batch_id, collision_count
            )
        warehouse.staging.remove([batch_id])
    log.info(
        "Merged batch %s: inserted %d of %d rows", batch_id, inserted_count, row_count
    )
    return inserted_count


def recover_batches(
    warehouse: Warehouse, load_time: datetime | None = None
) -> DataFrame:
    """Merge every valid batch and leave the invalid batches untouched in staging.

    Equivalent to merging them sequentially, oldest first, but in a single pass: each new key is
    taken from the oldest valid batch that has it. Returns, oldest first, each batch's `status`
    (MERGED or REFUSED), `staged_rows`, `rows_inserted` and trips lost to `key_collisions`.
    """
    with warehouse.fact.lock():
        warehouse.fact.recover_partitions()
        # Concurrent loads may stage more batches; only this snapshot is merged and removed.
        batches = checkpoint(describe_batches(warehouse.staging.read()))
        valid_batches = prepare_lookup(
            batches.filter("mergeable").select(BATCH, "loaded_at")
        )
        staged = warehouse.staging.read().drop("loaded_at").join(valid_batches, BATCH)
        oldest_first = ("loaded_at", BATCH)
        new_rows = checkpoint(
            select_rows_to_insert(staged, warehouse.fact.read(), oldest_first)
        )
        warehouse.fact.insert(new_rows, load_time)

        def count_by_batch(rows: DataFrame, alias: str) -> DataFrame:
            return rows.groupBy(BATCH).agg(F.count("*").alias(alias))

        row_count, days = staged.agg(*row_count_and_days_aggs()).first()
        colliding_trips = _find_colliding_trips(
            staged, warehouse.fact.read(), row_count, days
        )
        outcomes = checkpoint(
            batches.join(count_by_batch(new_rows, "rows_inserted"), BATCH, "left")
            .join(count_by_batch(colliding_trips, "key_collisions"), BATCH, "left")
            .fillna(0)
        )
        warehouse.staging.remove(
            row[BATCH] for row in valid_batches.select(BATCH).toLocalIterator()
        )
    status = F.when(F.col("mergeable"), "MERGED").otherwise("REFUSED").alias("status")
    counters = "staged_rows", "rows_inserted", "key_collisions"
    return outcomes.orderBy(*oldest_first).select(BATCH, status, *counters)


def purge_merged_batches(
    warehouse: Warehouse, fact: DataFrame | None = None
) -> list[str]:
    """Remove the staged batches whose keys all exist in the fact table, and return their ids.

    `fact` is the table to compare against and defaults to the warehouse's own. It is not modified.
    """
    with warehouse.fact.lock():
        existing = warehouse.fact.read() if fact is None else fact
        merged = (
            _count_keys(warehouse.staging.read(), existing)
            .filter("all_known")
            .select(BATCH)
        )
        batch_ids = [row[BATCH] for row in merged.collect()]
        warehouse.staging.remove(batch_ids)
    return batch_ids
