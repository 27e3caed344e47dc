"""Shared utilities for byte-level BPE tokenizers: pre-tokenization and merge rank lookup."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ridemill.llm.ragged import HASH_MULTIPLIER

# Pre-tokenization pattern for GPT-2-style vocabularies. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points assigned as letters or digits after Unicode 16.0. The `regex` module recognises them,
# but tiktoken and tokenizers, which define the vocabularies, still treat them as unassigned.
POST_UNICODE_16_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
POST_UNICODE_16_PATTERN = regex.compile(
    "["
    + regex.sub(
        r"\s*(\w+)", lambda match: chr(int(match[1], 16)), POST_UNICODE_16_CODE_POINTS
    )
    + "]"
)
UNICODE_NONCHARACTER = "\uffff"

# Sentinels: a padding symbol that occurs in no pair, and the rank of a pair with no merge rule.
FILLER = NO_MERGE = np.iinfo(np.int32).max


def _split_as_unassigned(pattern: regex.Pattern, text: str) -> list[str]:
    masked = POST_UNICODE_16_PATTERN.sub(UNICODE_NONCHARACTER, text)
    return [text[match.start() : match.end()] for match in pattern.finditer(masked)]


def make_pretokenizer(
    texts: pa.Array, pattern: regex.Pattern
) -> Callable[[str], list[str]]:
    """Return a pre-tokenizer for `texts` or their substrings, using `pattern` under Unicode 16.0."""
    if pc.any(pc.match_substring_regex(texts, POST_UNICODE_16_PATTERN.pattern)).as_py():
        return partial(_split_as_unassigned, pattern)
    return pattern.findall


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded pre-tokens. Text `i` is `distinct[sequence[bounds[i]:bounds[i + 1]]]`.

    Most pre-tokens in a block are duplicates, so merging only distinct ones saves most of the work.
    """

    distinct: pa.Array
    sequence: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, pretokens_per_text: Iterable[list[str]]) -> "Pieces":
        """Dictionary-encode the pre-tokens of each text."""
        pretokens = pa.array(list(pretokens_per_text), pa.large_list(pa.large_binary()))
        encoded = pretokens.values.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), pretokens.offsets.to_numpy()
        )


class PairRankTable:
    """A vectorised hash table with linear probing that maps symbol pairs to merge ranks."""

    EMPTY = -1

    def __init__(self, ranks: dict[tuple[int, int], int]):
        self.bits = (4 * len(ranks) + 1).bit_length()
        self.keys = np.full(1 << self.bits, self.EMPTY, np.int64)
        self.ranks = np.full(1 << self.bits, NO_MERGE, np.int32)

        keys, slots = self._locate(*np.array(list(ranks), np.int64).reshape(-1, 2).T)
        values = np.fromiter(ranks.values(), np.int32)
        while len(keys):
            is_empty = self.keys[slots] == self.EMPTY
            self.keys[slots[is_empty]] = keys[is_empty]
            inserted = self.keys[slots] == keys
            self.ranks[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        return keys, (
            keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - self.bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self.keys) - 1)

    def _taken_by_another(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys = self.keys[slots]
        return (stored_keys != keys) & (stored_keys != self.EMPTY)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's rank, or `NO_MERGE` if absent, in the same shape as the inputs."""
        keys, slots = self._locate(left, right)
        collisions = np.flatnonzero(self._taken_by_another(slots, keys))
        while len(collisions):
            slots[collisions] = self._next(slots[collisions])
            collisions = collisions[
                self._taken_by_another(slots[collisions], keys[collisions])
            ]
        return self.ranks[slots].reshape(left.shape)
