"""Group near-duplicate documents by the SimHash of their word shingles (Charikar, 2002).

Texts are scanned once. Only fingerprints are shuffled, and they are deduplicated map-side first.
Two fingerprints within Hamming distance k match on at least one of any k + 1 bit blocks (Manku et
al., "Detecting Near-Duplicates for Web Crawling", 2007). Fingerprints that match on a block form a
trie that a single task self-joins, so no pair is missed. Oversized tries are split recursively on
their remaining bits. Tasks emit at most one edge per fingerprint per trie rather than all pairs.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.llm import blocks
from ridemill.llm.components import connected_components
from ridemill.llm.trie_join import find_connected_components
from ridemill.operators.joins import join_lookup
from ridemill.operators.lineage import (
    checkpoint,
    prepare_lookup_with_count,
    prepare_lookup,
)

HASH_SEED = 42
HASH_BATCH_SIZE = 1 << 14

# A trie contains the fingerprints where `fingerprint & mask == prefix`.
TRIE_KEYS = ["mask", "prefix"]


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate criteria. `max_trie_size` limits task size and does not affect results."""

    shingle_words: int = 3
    max_distance: int = 3
    max_trie_size: int = 1 << 14

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 1 <= 2**self.max_distance <= self.max_trie_size
        ):
            raise ValueError(
                "A shingle needs a word, and a trie room for 2**max_distance entries"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed integer.

        Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than `shingle_words`
        forms a single shingle, and a text with no words returns 0.
        """
        words = text.lower().split()
        offsets = range(min(self.shingle_words, len(words)))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in offsets))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.uint32)
        for start in range(0, len(hashes), HASH_BATCH_SIZE):
            bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        majority = bit_counts > len(hashes) // 2
        return int(np.packbits(majority).view(np.int64)[0])


def _build_fingerprint_column(
    docs: DataFrame, settings: SimHashSettings, text_col: str
) -> Column:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(map(settings.fingerprint, text_bytes), pa.int64())

    return blocks.map_text_blocks(
        docs.sparkSession, compute_fingerprints, text_col, "long"
    ).alias("fingerprint")


def _extend_mask(mask: int, max_distance: int) -> list[int]:
    """Return `max_distance + 1` signed masks, each adding one block of the bits unset in `mask`."""
    bits = np.int64(1) << np.arange(64)
    return [
        int(mask | b.sum())
        for b in np.array_split(bits[bits & mask == 0], max_distance + 1)
    ]


def partition_into_tries(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Assign distinct fingerprints to size-limited tries so each near-duplicate pair shares a trie.

    The loop terminates because each split leaves fewer free bits, and a trie with n free bits has
    at most 2**n entries.
    """
    pending, masks, completed = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        {0},
        [],
    )
    while True:
        child_masks = {
            mask: _extend_mask(mask, settings.max_distance) for mask in masks
        }
        mask_lookup = F.map_from_arrays(
            F.lit(list(child_masks)), F.lit(list(child_masks.values()))
        )
        assigned = pending.withColumn(
            "mask", F.explode(mask_lookup[F.col("mask")].cast("array<long>"))
        )
        if max(Counter(chain(*child_masks.values())).values()) > 1:
            # Two splits produced the same mask. Deduplicate to keep fingerprints unique per trie.
            assigned = checkpoint(assigned.distinct())
        assigned = assigned.withColumn(
            "prefix", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        trie_sizes = assigned.groupBy(*TRIE_KEYS).count()
        oversized_keys = trie_sizes.filter(
            F.col("count") > settings.max_trie_size
        ).select(*TRIE_KEYS)
        oversized_lookup, oversized_count = prepare_lookup_with_count(oversized_keys)
        if not oversized_count:
            return reduce(DataFrame.unionByName, completed, assigned)
        completed.append(assigned.join(oversized_lookup, TRIE_KEYS, "left_anti"))
        pending = checkpoint(
            assigned.join(oversized_lookup, TRIE_KEYS, "left_semi").drop("prefix")
        )
        masks = {
            row.mask for row in oversized_lookup.select("mask").distinct().collect()
        }


def _self_join_tries(max_distance: int, batches: blocks.Batches) -> blocks.Batches:
    """Yield edges spanning each trie's connected components. The input must be sorted by trie."""

    def find_trie_offsets(rows: np.ndarray) -> np.ndarray:
        boundaries = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        return np.concatenate([[0], boundaries, [rows.shape[1]]])

    def build_edges(rows: np.ndarray) -> pa.RecordBatch:
        # Deduplicate entries, since splits at different depths can produce the same trie.
        rows = np.hstack(
            [rows[:, :1], rows[:, 1:][:, (rows[:, 1:] != rows[:, :-1]).any(axis=0)]]
        )
        values = np.ascontiguousarray(rows[2])
        roots = values[
            find_connected_components(
                values.view(np.uint64), find_trie_offsets(rows), max_distance
            )
        ]
        is_non_root = roots != values
        return pa.record_batch(
            {"member": values[is_non_root], "leader": roots[is_non_root]}
        )

    pending_rows = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending_rows, [column.to_numpy() for column in batch.columns]]
        )
        complete_tries, pending_rows = np.hsplit(rows, [find_trie_offsets(rows)[-2]])
        yield build_edges(complete_tries)
    yield build_edges(pending_rows)


def add_component_roots(df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Add a `root` column identifying the connected component of each row's fingerprint."""
    tries = partition_into_tries(
        checkpoint(df.select("fingerprint").distinct()), settings
    )
    unsigned_order = F.col("fingerprint") < 0, F.col("fingerprint")
    sorted_tries = tries.repartition(*TRIE_KEYS).sortWithinPartitions(
        *TRIE_KEYS, *unsigned_order
    )
    edges = blocks.map_batches(
        sorted_tries.select(*TRIE_KEYS, "fingerprint"),
        partial(_self_join_tries, settings.max_distance),
        "member long, leader long",
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = join_lookup(df, roots, ["fingerprint"], "left")
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, signed `fingerprint` and `component_id` (its component's minimum id).

    Rows are connected if their fingerprints are within Hamming distance `max_distance`. Null, empty
    and blank texts have fingerprint 0 and are matched as usual. Tied bits resolve to 0. Duplicate
    rows are preserved. Null ids are skipped when choosing `component_id`, so it is null only if all
    ids in the component are null. Texts are never truncated, other columns are ignored, and empty
    input returns no rows.
    """
    fingerprint = _build_fingerprint_column(docs, settings, text_col)
    with_roots = add_component_roots(
        checkpoint(docs.select(F.col(id_col).alias("id"), fingerprint)), settings
    )
    groups = with_roots.groupBy("root").agg(
        F.min("id").alias("lowest"), F.count("*").alias("size")
    )
    return join_lookup(
        with_roots, groups.filter("size > 1").drop("size"), ["root"], "left"
    ).select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.coalesce("lowest", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the minimum id.

    Null ids sort last. Ties are broken by text hash, then arbitrarily. All columns are returned
    unchanged regardless of name.
    """
    row_key = F.struct(
        F.isnull(id_col).alias("no_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(F.col(text_col).cast("string")).alias("text_hash"),
    )
    fingerprints = docs.select(
        row_key.alias("identity"), _build_fingerprint_column(docs, settings, text_col)
    )
    with_roots = add_component_roots(
        checkpoint(fingerprints.groupBy(*fingerprints.columns).count()), settings
    )
    min_key = F.min(F.struct("identity", "count")).alias("lowest")
    groups = with_roots.groupBy("root").agg(min_key, F.sum("count").alias("size"))
    representatives = checkpoint(groups.filter("size > 1").drop("size"))
    # The anti-join also drops representatives that have exact duplicates, so one copy is added back.
    to_drop = join_lookup(with_roots, representatives, ["root"]).filter(
        "identity != lowest.identity OR count > 1"
    )
    duplicate_keys = representatives.filter("lowest.count > 1").select(
        "lowest.identity"
    )
    duplicate_lookup, duplicate_count = prepare_lookup_with_count(duplicate_keys)

    keyed_docs = docs.select(row_key.alias("identity"), F.struct("*").alias("row"))
    deduped = keyed_docs.join(
        prepare_lookup(to_drop.select("identity")), "identity", "left_anti"
    )
    if duplicate_count:
        exact_duplicates = keyed_docs.join(duplicate_lookup, "identity", "left_semi")
        deduped = deduped.union(exact_duplicates.dropDuplicates(["identity"]))
    return deduped.select("row.*")
