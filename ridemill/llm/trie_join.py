"""Match a task's 64-bit fingerprints by Hamming distance, using a trie self-join.

Sorted fingerprints form an implicit binary trie: a node is the range that shares a prefix, and
its children are the subranges whose next bit is 0 and 1.
"""

from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np

from ridemill.llm import ragged

# Node pairs are traversed depth first in batches to bound memory usage.
PAIRS_PER_STEP = 1 << 15


def find_close_pairs(
    fingerprints: np.ndarray, trie_offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs in the same trie within Hamming distance `max_distance`.

    Trie `i` holds `fingerprints[trie_offsets[i]:trie_offsets[i + 1]]`, which must be distinct and
    sorted ascending. Each node pair tracks the distance between its prefixes and is pruned once
    that exceeds `max_distance`. Leaf pairs are compared directly, skipping the remaining levels.
    """

    @cache
    def get_bit_prefix_sums(bit: int) -> np.ndarray:
        is_set = fingerprints & np.uint64(1 << bit) != 0
        return ragged.lengths_to_offsets(is_set).astype(np.int32)

    def split_nodes(start: np.ndarray, end: np.ndarray, bit: int) -> list[tuple]:
        middle = end - (get_bit_prefix_sums(bit)[end] - get_bit_prefix_sums(bit)[start])
        return [(0, start, middle), (1, middle, end)]

    stack = []

    def push_batches(bit: int, pairs: np.ndarray) -> None:
        for offset in range(0, pairs.shape[1], PAIRS_PER_STEP):
            stack.append((bit, pairs[:, offset : offset + PAIRS_PER_STEP]))

    starts, ends = trie_offsets[:-1], trie_offsets[1:]
    push_batches(
        63,
        np.array([starts, ends, starts, ends, 0 * starts], np.int32)[
            :, ends - starts > 1
        ],
    )
    while stack:
        bit, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_close = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_close], right[is_close]
        if is_leaf_pair.all():
            continue

        pairs, child_pairs = pairs[:, ~is_leaf_pair], []
        children = split_nodes(*pairs[0:2], bit), split_nodes(*pairs[2:4], bit)
        for (left_digit, left_start, left_end), (
            right_digit,
            right_start,
            right_end,
        ) in product(*children):
            distances = pairs[4] + (left_digit != right_digit)
            # The last condition drops symmetric node pairs and fingerprint self-matches.
            valid = (
                (left_start < left_end)
                & (right_start < right_end)
                & (left_start < right_end - 1)
            )
            valid = np.flatnonzero(valid & (distances <= max_distance))
            child_pairs.append(
                [
                    row[valid]
                    for row in (left_start, left_end, right_start, right_end, distances)
                ]
            )
        push_batches(bit - 1, np.hstack(child_pairs))


def find_connected_components(
    fingerprints: np.ndarray, trie_offsets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Map each index to the smallest in its component, by union-find over `find_close_pairs`."""
    parent = np.arange(len(fingerprints))
    for left, right in find_close_pairs(fingerprints, trie_offsets, max_distance):
        while (needs_union := parent[left] != parent[right]).any():
            left = parent[left[needs_union]]
            right = parent[right[needs_union]]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
    return parent
