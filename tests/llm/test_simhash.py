"""Test SimHash fingerprints, the trie join and near-duplicate groups against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ridemill.llm import queries, simhash, trie_join
from ridemill.llm.components import connected_components
from tests.llm.texts import to_multiset, documents, edge_case_documents, prose, table


def brute_force_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64(" ".join(s).encode(), 42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close(fingerprints, max_distance: int = 3) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [brute_force_fingerprint(text) for _, text in rows]
    adjacency, min_ids = close(fingerprints), np.array(
        [np.inf if i is None else i for i, _ in rows]
    )
    while not np.array_equal(
        propagated := np.where(adjacency, min_ids, np.inf).min(axis=1), min_ids
    ):
        min_ids = propagated
    groups = [None if group == np.inf else int(group) for group in min_ids]
    return [
        (id_, value, group)
        for (id_, _), value, group in zip(rows, fingerprints, groups)
    ]


def clustered_fingerprints(count: int, seed: int) -> np.ndarray:
    """Generate distinct fingerprints, most within a small Hamming distance of another."""
    rng, values = random.Random(seed), [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 30]))
        )
        values.append(rng.choice(values) ^ flip_mask)
    return np.unique(np.array(values, np.uint64))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_trie_join_finds_each_close_pair_once(monkeypatch, max_distance):
    monkeypatch.setattr(trie_join, "PAIRS_PER_STEP", 500)
    values = clustered_fingerprints(600, max_distance)
    roots = np.array([0, 1, 1, 250, len(values)])
    actual = [
        p
        for b in trie_join.find_close_pairs(values, roots, max_distance)
        for p in zip(*b)
    ]
    trie_ids = np.searchsorted(roots, np.arange(len(values)), "right")
    expected = np.triu(close(values, max_distance) & (trie_ids[:, None] == trie_ids), 1)
    assert sorted(actual) == list(zip(*np.nonzero(expected)))


def test_splitting_oversized_tries_keeps_close_pairs_colocated(spark, either_join):
    values = clustered_fingerprints(300, 7)
    df = table(
        spark, [(value,) for value in values.view(np.int64).tolist()], "value long"
    )
    settings = simhash.SimHashSettings(max_trie_size=16)
    tries_df = simhash.partition_into_tries(
        df.select(F.col("value").alias("fingerprint")), settings
    )
    colocated = np.zeros((len(values), len(values)), bool)
    grouped = (
        tries_df.groupBy(*simhash.TRIE_KEYS)
        .agg(F.collect_list("fingerprint"))
        .collect()
    )
    for *_, members in grouped:
        assert len(members) <= 16
        positions = np.searchsorted(values, np.array(members).view(np.uint64))
        colocated[np.ix_(positions, positions)] = True
    assert len({row.mask for row in grouped}) > 4 and colocated[close(values)].all()


def test_splits_with_same_bit_mask_preserve_connectivity(spark):
    values = np.unique(clustered_fingerprints(120, 3) >> 40 << 40)
    df = table(
        spark,
        [(value,) for value in values.view(np.int64).tolist()],
        "fingerprint long",
    )
    actual_df = simhash.add_component_roots(
        df.select("fingerprint"), simhash.SimHashSettings(max_trie_size=30)
    )
    roots = np.array(
        [root for _, root in sorted(actual_df.collect(), key=lambda r: r[0] % 2**64)]
    )
    reachable = np.linalg.matrix_power(close(values), len(values))
    assert np.array_equal(roots[:, None] == roots, reachable)


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(1000, 3000)),
        (70, 70),
        (80, None),
    ]
    actual_df = connected_components(
        table(spark, edges + edges[:9], "a long, b long").select("a", "b")
    )
    expected = [(n, -60) for n in range(-59, 60)] + [
        (n, 1000) for n in [*range(1001, 3000), 5000]
    ]
    assert to_multiset(actual_df) == to_multiset(expected)


@pytest.fixture(scope="module")
def rows_with_copies():
    near_duplicates = [
        (100 + n, f"{prose(9, 300)} {prose(n, n % 6)}") for n in range(60)
    ]
    exact_duplicates = [(200 + n, prose(8)) for n in range(50)]
    return (
        edge_case_documents()
        + near_duplicates
        + exact_duplicates
        + [(None, prose(8)), (None, prose(2))]
    )


def test_groups_match_brute_force_across_batches(
    spark, rows_with_copies, set_conf, either_join
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    actual = simhash.find_near_duplicate_groups(
        documents(spark, rows_with_copies)
    ).collect()
    unsigned = [(id_, value % 2**64, group) for id_, value, group in actual]
    assert to_multiset(unsigned) == to_multiset(brute_force_groups(rows_with_copies))


def test_deduplication_keeps_exactly_one_row_per_group(
    spark, rows_with_copies, either_join
):
    docs_df = documents(spark, rows_with_copies)
    groups = brute_force_groups(rows_with_copies)
    expected = {
        row for row, (id_, _, group) in zip(rows_with_copies, groups) if id_ == group
    }
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and to_multiset(
        deduped_df.select("doc_id", "text")
    ) == to_multiset(expected)


def test_empty_tables(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_supplied_documents(spark, data_dir):
    rows = (
        queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (id_, f"{value:016x}", group) for id_, value, group in brute_force_groups(rows)
    ]
    assert to_multiset(queries.simhash_groups(spark, data_dir)) == to_multiset(expected)
