"""Find incoming rows missing from an insert-only table, with first-write-wins semantics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.operators.bloom import apply_bloom_filter
from ridemill.operators.layout import pickup_date_predicate
from ridemill.operators.lineage import (
    checkpoint,
    checkpoint_and_aggregate,
    estimate_size_bytes,
    fits_broadcast,
    prepare_lookup,
    broadcast_if_small,
    sum_variable_bytes,
)
from ridemill.schemas import LICENSE, MAX_LICENSE_BYTES, STORED_TRIP_SCHEMA

# Composite deduplication key. The 64-bit `trip_key` alone would lose trips to hash collisions at a
# few billion rows; with these columns, colliding trips must also have the same pickup time.
TRIP_IDENTITY = ["trip_key", "pickup_date", "pickup_datetime", LICENSE]

# Bit flags marking which side of a comparison a key appears on.
INCOMING, STORED = 1, 2

# Bytes per row vary with compression, so only a size ratio above this is taken to mean more rows.
MIN_SIZE_RATIO = 4


@dataclass(frozen=True)
class KeyCounts:
    """Counts of a batch's keys that collide (`shared`) and that are not yet stored (`new`)."""

    shared: int
    new: int

    @property
    def all_stored(self) -> bool:
        """Whether every key is stored with no collisions. A collision could mask a new trip."""
        return not (self.new or self.shared)


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate cleaned trips. Partial aggregation collapses duplicates before the shuffle."""
    return trips.dropDuplicates(TRIP_IDENTITY)


def find_candidate_matches(
    trips: DataFrame,
    stored_trips: DataFrame,
    row_count: int,
    days: Sequence[int],
    license_bytes: int | None = None,
    reused: bool = False,
) -> DataFrame:
    """Return the `TRIP_IDENTITY` columns of stored trips that may match the cleaned `trips`.

    `row_count` and `days` describe `trips`. A key computed by cleaning can only be stored under
    its own pickup date, so all other partitions are pruned. To avoid shuffling every stored key
    on the dates of late-arriving trips, a small batch broadcasts its keys and a larger batch uses
    a Bloom filter.

    Bloom filter matches are verified with an exact join and always checkpointed. A small batch's
    matches are checkpointed only if they are `reused` across jobs. Pass the measured
    `license_bytes` for trips that have not passed the storage constraints.
    """
    existing = stored_trips.filter(pickup_date_predicate(days)).select(*TRIP_IDENTITY)
    batch_keys = trips.select("trip_key")
    if license_bytes is None:
        license_bytes = row_count * MAX_LICENSE_BYTES
    if fits_broadcast(existing, row_count, license_bytes):
        # Each key is stored once, so the match count is bounded by the batch size.
        matches = existing.join(F.broadcast(batch_keys), "trip_key", "left_semi")
        return F.broadcast(checkpoint(matches) if reused and days else matches)
    batch_bytes = estimate_size_bytes(trips.select(*TRIP_IDENTITY))
    if (
        estimate_size_bytes(existing) <= MIN_SIZE_RATIO * batch_bytes
        and existing.count() <= row_count
    ):
        return existing
    matches = apply_bloom_filter(existing, batch_keys, row_count).join(
        batch_keys.distinct(), "trip_key", "left_semi"
    )
    matches, (match_count, variable_bytes) = checkpoint_and_aggregate(
        matches, F.count("*"), sum_variable_bytes(matches)
    )
    # Every column is a join key, so the hash table holds each row twice.
    return broadcast_if_small(matches, 2 * match_count, 2 * variable_bytes)


def filter_new_trips(trips: DataFrame, candidates: DataFrame) -> DataFrame:
    """Anti-join deduplicated `trips` against the `candidates` from `find_candidate_matches`."""
    return trips.join(candidates, TRIP_IDENTITY, "left_anti").select(*trips.columns)


def count_key_collisions(
    trips: DataFrame, candidates: DataFrame | None = None
) -> KeyCounts:
    """Count the keys in `trips` that map to multiple distinct trips across both inputs.

    Keys missing from `candidates` are counted in the same pass.
    """
    identity_hash = F.xxhash64(*TRIP_IDENTITY).alias("identity")
    tagged = trips.select("trip_key", identity_hash, F.lit(INCOMING).alias("side"))
    if candidates is not None:
        tagged = tagged.union(
            candidates.select("trip_key", identity_hash, F.lit(STORED))
        )
    side_mask = F.bit_or("side")
    has_collision = (side_mask != STORED) & (F.min("identity") != F.max("identity"))
    key_flags = tagged.groupBy("trip_key").agg(
        has_collision.alias("shared"), (side_mask == INCOMING).alias("new")
    )
    return KeyCounts(*key_flags.agg(F.count_if("shared"), F.count_if("new")).first())


def known_keys(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the `trip_key` values in `staged` that already exist in any partition of `fact`.

    Rows of unknown origin may have an existing key under a different date, so the whole key
    column is scanned. It is shuffled only when there are too many staged keys to broadcast.
    """
    staged_keys = prepare_lookup(staged.select("trip_key").dropna().distinct())
    return fact.select("trip_key").join(staged_keys, "trip_key", "left_semi")


def deduplicate_by_key(staged: DataFrame, precedence: Sequence[str] = ()) -> DataFrame:
    """Keep the first row per key, ordered by `precedence` then values (ascending, nulls first)."""
    value_columns = [name for name in STORED_TRIP_SCHEMA.names if name != "trip_key"]
    first_row = F.min(F.struct(*precedence, *value_columns)).alias("first")
    return staged.groupBy("trip_key").agg(first_row).select("trip_key", "first.*")


def select_rows_to_insert(
    staged: DataFrame, fact: DataFrame, precedence: Sequence[str] = ()
) -> DataFrame:
    """Apply `deduplicate_by_key` to `staged` and return the rows whose key is not in `fact`."""
    deduplicated = deduplicate_by_key(staged, precedence)
    return deduplicated.join(known_keys(staged, fact), "trip_key", "left_anti")
