"""Join a large DataFrame to a lookup table, handling skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.operators.lineage import (
    checkpoint_and_aggregate,
    fits_broadcast,
    prepare_lookup,
    sum_variable_bytes,
)

# Keys with more rows than this are salted across several tasks. This never affects the result.
ROWS_PER_SLICE = 100_000

KEY_HASH = "_key_hash"
SLICES = "_slices"
SLICE = "_slice"


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join against a lookup table with few rows per key.

    The lookup is checkpointed and its size measured. If it is small enough to broadcast, `rows` is
    not shuffled. Otherwise this falls back to `salted_join`, which scans its keys one extra time.
    """
    materialized_df, size = checkpoint_and_aggregate(
        lookup_df, F.count("*"), sum_variable_bytes(lookup_df)
    )
    return join_materialized_lookup(rows, materialized_df, size, keys, how)


def join_materialized_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    size: Sequence[int],
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Like `join_lookup`, for a materialized lookup. `size` is (row count, variable-width bytes)."""
    if fits_broadcast(lookup_df, *size):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    join_hint: str = "merge",
) -> DataFrame:
    """Run a shuffle join, salting each skewed key into buckets of about `ROWS_PER_SLICE` rows.

    Lookup rows for a skewed key are replicated to each bucket; all other keys use a single bucket.
    The salt is a hash of the row's values, so it is deterministic across task retries. As a result,
    identical rows land in the same bucket, and map columns are not supported.
    `join_hint` selects the join strategy, `merge` or `shuffle_hash`.
    """
    if how != "inner" and not how.startswith("left"):
        raise ValueError(f"Repeated lookup rows would show in a join of type {how}")
    # Hashes are type-dependent, so cast the keys to make both sides agree on which are skewed.
    schema = rows.schema.toNullable()
    key_hash = F.xxhash64(*(F.col(key).try_cast(schema[key].dataType) for key in keys))
    key_counts_df = (
        rows.groupBy(key_hash.alias(KEY_HASH))
        .count()
        .filter(F.col("count") > ROWS_PER_SLICE)
    )
    required_buckets = F.ceil(F.col("count") / ROWS_PER_SLICE).alias(SLICES)
    skewed_keys_df = prepare_lookup(key_counts_df.select(KEY_HASH, required_buckets))

    def add_bucket_count(df: DataFrame) -> DataFrame:
        return df.withColumn(KEY_HASH, key_hash).join(skewed_keys_df, KEY_HASH, "left")

    num_buckets = F.coalesce(SLICES, F.lit(1))
    salted_df = add_bucket_count(rows).select(
        *rows.columns, F.pmod(F.xxhash64(*rows.columns), num_buckets).alias(SLICE)
    )
    replicated_df = add_bucket_count(lookup_df).select(
        *lookup_df.columns,
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias(SLICE),
    )
    return salted_df.join(replicated_df.hint(join_hint), [*keys, SLICE], how).drop(
        SLICE
    )
