"""Load pipeline: clean a delivery, stage it and insert each trip into the fact table once.

A batch goes through three steps, each of which is safe to retry after a failure:

1. *Stage.* A single pass over the source cleans the rows, checks the constraints, deduplicates and
   writes a draft. Only a complete, valid draft is promoted to a batch in the staging table.
2. *Insert.* New trips are appended to the fact table while holding its lock.
3. *Clean up.* The batch is removed from staging.

Any number of loads can stage concurrently; only the inserts are serialized.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ridemill.errors import ConstraintError
from ridemill.functions.rules import any_of, cleaning_rules, storage_constraints
from ridemill.operators.cleaning import (
    add_duration,
    add_pickup_calendar,
    add_trip_key,
    parse_delivery,
    select_trip_columns,
    cast_to_stored_type,
    to_stored_types,
    valid_trips,
)
from ridemill.operators.layout import filter_days_with_partitions, pickup_days
from ridemill.operators.merging import (
    TRIP_IDENTITY,
    count_key_collisions,
    distinct_trips,
    find_candidate_matches,
    filter_new_trips,
)
from ridemill.schemas import STORED_TRIP_SCHEMA
from ridemill.session import run_concurrently
from ridemill.sources.deliveries import read_delivery, read_with_schema
from ridemill.sources.files import OwnPath
from ridemill.sources.warehouse import FactTable, Warehouse

log = logging.getLogger(__name__)

COUNTER_COLUMNS = "rows_read long, rows_kept long, rows_inserted long"

DERIVED_FROM_TIMES = ("trip_duration_minutes", "pickup_date", "pickup_hour")


@dataclass(frozen=True)
class StagedBatch:
    """Metadata for a cleaned batch awaiting merge. A batch with no valid rows is not staged."""

    batch_id: str
    rows_read: int
    rows_kept: int
    pickup_days: list[int]
    may_repeat: bool = True


@dataclass(frozen=True)
class LoadReport:
    """Load metrics for a batch: source rows, valid rows (including duplicates) and inserted trips.

    `key_collisions` counts the batch's keys that map to multiple distinct trips on its dates.
    """

    batch_id: str
    rows_read: int
    rows_kept: int
    rows_inserted: int
    key_collisions: int = 0

    def __str__(self) -> str:
        collisions = (
            f", key collisions {self.key_collisions:,}" if self.key_collisions else ""
        )
        return (
            f"batch {self.batch_id}: read {self.rows_read:,}, kept {self.rows_kept:,}, "
            f"inserted {self.rows_inserted:,}{collisions}"
        )


def new_batch_id() -> str:
    """Generate a unique batch ID."""
    return str(uuid.uuid4())


def deterministic_batch_id(*parts: object) -> str:
    """Derive a batch ID from `parts` that is stable across retries."""
    return str(uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)))


def constraint_audit_aggs() -> list[Column]:
    """Return aggregates over valid trips: `rows_kept` and a violation count per constraint."""
    violation_counts = [
        F.count_if(rule).alias(name) for name, rule in storage_constraints().items()
    ]
    return [F.count("*").alias("rows_kept"), *violation_counts]


def enforce_constraints(batch_id: str, rows_kept: int, **violations: int) -> None:
    """Raise `ConstraintError` if the counts from `constraint_audit_aggs` show a violation."""
    if any(violations.values()):
        raise ConstraintError(batch_id, rows_kept, violations)


def _validate_draft_batch(
    batch_id: str,
    draft: OwnPath,
    rows_read: int,
    days: list[int],
    may_repeat: bool,
    **audit_counts: int,
) -> StagedBatch:
    """Return the draft's `StagedBatch`, or discard it and raise on a constraint violation."""
    try:
        enforce_constraints(batch_id, **audit_counts)
    except ConstraintError:
        draft.discard()
        raise
    return StagedBatch(
        batch_id, rows_read, audit_counts["rows_kept"], list(days), may_repeat
    )


def draft_batch(
    delivery: DataFrame, batch_id: str, write_draft: Callable[[DataFrame], OwnPath]
) -> tuple[StagedBatch, OwnPath]:
    """Clean, count and write raw rows in one pass, or discard them and raise `ConstraintError`."""
    source_metrics = Observation()
    valid_metrics = Observation()
    rows = select_trip_columns(delivery).observe(
        source_metrics, F.count("*").alias("rows")
    )
    trips = valid_trips(rows).observe(
        valid_metrics, pickup_days().alias("days"), *constraint_audit_aggs()
    )
    storable_trips = to_stored_types(
        trips.filter(~any_of(storage_constraints().values()))
    )
    draft = write_draft(storable_trips)
    return (
        _validate_draft_batch(
            batch_id,
            draft,
            source_metrics.get["rows"],
            may_repeat=True,
            **valid_metrics.get,
        ),
        draft,
    )


def deduplicate_with_counts(delivery: DataFrame) -> DataFrame:
    """Deduplicate storable trips, recording each trip's source row count in `copies`.

    Rejected rows are aggregated into a few summary rows with null trip columns. `is_valid` and one
    flag per storage constraint give the rejection reason. Columns derived from the two timestamps
    are computed after the shuffle.
    """
    is_valid = ~any_of(cleaning_rules().values())
    violations = {
        name: F.col("is_valid") & rule for name, rule in storage_constraints().items()
    }
    rows = add_trip_key(parse_delivery(delivery)).withColumn("is_valid", is_valid)
    rows = rows.withColumns(violations)
    rows = rows.withColumn("fits", F.col("is_valid") & ~any_of(map(F.col, violations)))
    shuffle_fields = [f for f in STORED_TRIP_SCHEMA if f.name not in DERIVED_FROM_TIMES]
    stored_columns = (
        F.when(F.col("fits"), cast_to_stored_type(f)).alias(f.name)
        for f in shuffle_fields
    )
    key_columns = (f.name for f in shuffle_fields if f.name in TRIP_IDENTITY)
    value_aggs = (
        F.first(f.name).alias(f.name)
        for f in shuffle_fields
        if f.name not in TRIP_IDENTITY
    )
    grouped = rows.select(*stored_columns, "is_valid", *violations).groupBy(
        *key_columns, "is_valid", *violations
    )
    deduplicated = add_pickup_calendar(
        add_duration(grouped.agg(*value_aggs, F.count("*").alias("copies")))
    )
    return deduplicated.withColumns(
        {n: cast_to_stored_type(STORED_TRIP_SCHEMA[n]) for n in DERIVED_FROM_TIMES}
    )


def draft_distinct_trips(
    delivery: DataFrame, batch_id: str, write_draft: Callable[[DataFrame], OwnPath]
) -> tuple[StagedBatch, OwnPath]:
    """Like `draft_batch`, but deduplicate the trips before writing.

    Row counts are carried through the shuffle and summed in the write stage. Observing them before
    the shuffle would double-count rows when tasks are retried after an executor is lost.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))

    observation = Observation()
    deduplicated = deduplicate_with_counts(delivery).observe(
        observation,
        pickup_days().alias("days"),
        count_rows_where(F.lit(True)).alias("rows_read"),
        count_rows_where(F.col("is_valid")).alias("rows_kept"),
        *(count_rows_where(F.col(name)).alias(name) for name in storage_constraints()),
    )
    draft = write_draft(
        deduplicated.filter(F.isnotnull("trip_key")).select(*STORED_TRIP_SCHEMA.names)
    )
    return (
        _validate_draft_batch(batch_id, draft, may_repeat=False, **observation.get),
        draft,
    )


def stage_batch(
    warehouse: Warehouse,
    delivery: DataFrame,
    batch_id: str,
    load_time: datetime | None = None,
    distinct: bool = False,
) -> StagedBatch:
    """Clean raw rows and stage them as one batch, or raise `ConstraintError` and stage nothing.

    Setting `distinct` deduplicates during staging, so `merge_batch` need not rewrite the batch.
    This adds a shuffle, so avoid it if the caller observes `delivery`: those metrics would be
    double-counted on task retries, and lost if the delivery is empty.
    """
    write_draft = partial(
        warehouse.staging.write_draft, batch_id=batch_id, load_time=load_time
    )
    batch, draft = (draft_distinct_trips if distinct else draft_batch)(
        delivery, batch_id, write_draft
    )
    if batch.rows_kept:
        warehouse.staging.accept(draft, batch_id)
    else:
        draft.discard()
    return batch


def counterparts_in(
    fact: FactTable,
    trips: DataFrame,
    row_count: int,
    days: list[int],
    reused: bool = False,
) -> DataFrame:
    """Run `find_candidate_matches` against the fact table. The caller must hold the table lock.

    If none of `days` has a partition, Spark knows the result is empty and optimizes away the join.
    """
    partition_days = filter_days_with_partitions(days, fact.recover_partitions())
    return find_candidate_matches(
        trips, fact.read(), row_count, partition_days, reused=reused
    )


@contextmanager
def _distinct_staged_trips(
    warehouse: Warehouse, batch: StagedBatch
) -> Iterator[DataFrame]:
    """Yield the batch's deduplicated trips, materialized as files for repeated reads."""
    staged = warehouse.staging.read(batch.batch_id).select(*STORED_TRIP_SCHEMA.names)
    if not batch.may_repeat:
        yield staged
        return
    with warehouse.staging.table.write_draft(distinct_trips(staged)) as draft:
        yield read_with_schema(warehouse.spark, draft.path, STORED_TRIP_SCHEMA)


def merge_batch(
    warehouse: Warehouse, batch: StagedBatch, load_time: datetime | None = None
) -> LoadReport:
    """Insert the new trips of a batch from `stage_batch`, then remove the batch from staging.

    Keys are compared first, which skips the full-row join if the whole batch is already stored.
    """
    fact = warehouse.fact
    staging = warehouse.staging
    rows_inserted = 0
    collisions = 0
    if batch.rows_kept:
        with _distinct_staged_trips(warehouse, batch) as trips, fact.lock():
            candidates = counterparts_in(
                fact, trips, batch.rows_kept, batch.pickup_days, reused=True
            )
            key_counts = count_key_collisions(trips, candidates)
            collisions = key_counts.shared
            if not key_counts.all_stored:
                rows_inserted = fact.insert(
                    filter_new_trips(trips, candidates), load_time
                )
            staging.remove([batch.batch_id])
    report = LoadReport(
        batch.batch_id, batch.rows_read, batch.rows_kept, rows_inserted, collisions
    )
    log.info("Loaded %s", report)
    return report


def load_batch(
    warehouse: Warehouse,
    delivery: DataFrame,
    batch_id: str | None = None,
    load_time: datetime | None = None,
) -> LoadReport:
    """Stage and merge raw rows as one batch. `load_time` defaults to now."""
    batch = stage_batch(
        warehouse, delivery, batch_id or new_batch_id(), load_time, distinct=True
    )
    return merge_batch(warehouse, batch, load_time)


def load_delivery(
    warehouse: Warehouse, path: str, load_time: datetime | None = None
) -> LoadReport:
    """Load the delivery at `path` as one batch. Idempotent: a rerun inserts nothing."""
    warehouse.require_tables()
    return load_batch(
        warehouse, read_delivery(warehouse.spark, path), load_time=load_time
    )


def backfill(warehouse: Warehouse, paths: Mapping[str, str]) -> dict[str, LoadReport]:
    """Load multiple named deliveries, each with its own schema.

    Deliveries are staged concurrently and merged in the given order, so a duplicate trip is
    attributed to the first delivery that contains it. If any fails to stage, none is merged.
    """
    warehouse.require_tables()
    batch_ids = {name: new_batch_id() for name in paths}

    def stage_delivery(name: str) -> StagedBatch:
        delivery = read_delivery(warehouse.spark, paths[name])
        return stage_batch(warehouse, delivery, batch_ids[name], distinct=True)

    try:
        batches = run_concurrently(
            warehouse.spark, [partial(stage_delivery, name) for name in paths]
        )
    except Exception:
        warehouse.staging.remove(batch_ids.values())
        raise
    return {name: merge_batch(warehouse, batch) for name, batch in zip(paths, batches)}
