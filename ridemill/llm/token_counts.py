"""Count the tokens of texts under a byte-level BPE tokenizer from a `tokenizer.json` file.

The distinct pre-tokens of a block lie end to end in one array. In each step, every one of them
merges all occurrences of its lowest-ranked pair at once, and those with no pair left report how
many symbols survive. No token ids are ever assembled per text, and nothing is shuffled.
"""

import json
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.errors import SourceError
from ridemill.llm import blocks, ragged
from ridemill.llm.pretokens import (
    FILLER,
    NO_MERGE,
    SPLIT_PATTERN,
    PairRankTable,
    Pieces,
    make_pretokenizer,
)

CONTEXT_LENGTH = 1024


def build_byte_alphabet() -> list[str]:
    """Map bytes to characters: visible Latin-1 bytes to themselves, the rest to U+0100 onwards."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    placeholders = iter(range(0x100, 0x200))
    return [
        chr(value if value in visible else next(placeholders)) for value in range(256)
    ]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so `aaa` merges only one `aa` pair."""
    is_run_start = np.diff(positions, prepend=-2) != 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) % 2 == 0]


def _find_unsupported_settings(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported = {
        "model type": model.get("type") != "BPE",
        "normalizer": config.get("normalizer"),
        "pre_tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("use_regex") is False,
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{name: model.get(name) for name in model_options},
        **{
            name: any(token.get(name) for token in config["added_tokens"])
            for name in token_options
        },
    }
    return [name for name, enabled in unsupported.items() if enabled]


class TokenCounter:
    """BPE token counter built from merges in training order. Added tokens always count as one.

    Merging all occurrences of a pair at once is equivalent to merging them sequentially, provided
    no merge produces a symbol used by an earlier merge. Training order satisfies this; any order
    that does not is rejected.
    """

    def __init__(
        self, merges: Sequence[Sequence[str]], added_tokens: Sequence[str] = ()
    ):
        symbol_ids = {char: value for value, char in enumerate(build_byte_alphabet())}
        ranks, merged_ids, used_symbols = {}, [], set()
        for rank, (left, right) in enumerate(merges):
            if (
                left not in symbol_ids
                or right not in symbol_ids
                or left + right in used_symbols
            ):
                raise SourceError(f"Merge {rank} is not in the order of training")
            used_symbols.update((left, right))
            ranks[symbol_ids[left], symbol_ids[right]] = rank
            merged_ids.append(symbol_ids.setdefault(left + right, len(symbol_ids)))
        self.pairs = PairRankTable(ranks)
        self.products = np.array(merged_ids, np.int32)

        self.pattern = regex.compile(SPLIT_PATTERN)
        self.added_tokens = pa.array(added_tokens, pa.large_binary())
        longest_first = sorted(added_tokens, key=len, reverse=True)
        alternation = "|".join(map(regex.escape, longest_first))
        self.added_pattern = regex.compile(f"({alternation})") if alternation else None

    @classmethod
    def from_file(cls, path: str) -> "TokenCounter":
        """Read a `tokenizer.json`, ignoring truncation and padding. Executors do not need it."""
        config = json.loads(Path(path).read_bytes())
        if unsupported := _find_unsupported_settings(config):
            raise SourceError(
                f"{path} is not plain byte-level BPE: {', '.join(unsupported)}"
            )
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        return cls(merges, [token["content"] for token in config["added_tokens"]])

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        pretokenize = make_pretokenizer(texts, self.pattern)
        for text in texts.to_pylist():
            parts = self.added_pattern.split(text) if self.added_pattern else [text]
            pretokens = parts[1::2]
            for plain_text in parts[::2]:
                pretokens += pretokenize(plain_text)
            yield pretokens

    def surviving_symbols(self, pretokens: pa.Array) -> np.ndarray:
        """Return the number of symbols in each pre-token after all merges are applied."""
        data, offsets = ragged.strings_to_buffers(pretokens)
        counts = np.zeros(len(pretokens), np.int64)
        active_indices = np.arange(len(pretokens))
        # Insert a sentinel after each pre-token to prevent merges across boundaries.
        symbols = np.insert(data.astype(np.int32), offsets[1:], FILLER)
        ranks = self.pairs.lookup(symbols, np.roll(symbols, -1))
        while len(active_indices):
            ends = np.flatnonzero(symbols == FILLER) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            counts[active_indices] = lengths - 1
            active_indices = active_indices[min_ranks != NO_MERGE]

            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != NO_MERGE
            merge_pos = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            symbols[merge_pos] = self.products[ranks[merge_pos]]
            keep_mask[merge_pos + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_pos] = True

            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            merge_pos = np.flatnonzero(is_merged[keep_mask])
            ranks[merge_pos] = self.pairs.lookup(
                symbols[merge_pos], symbols[merge_pos + 1]
            )
            ranks[merge_pos - 1] = self.pairs.lookup(
                symbols[merge_pos - 1], symbols[merge_pos]
            )
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        pretokens = Pieces.of(self._split(texts))
        is_added = pc.is_in(pretokens.distinct, self.added_tokens).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.where(is_added, 1, self.surviving_symbols(pretokens.distinct))
        return ragged.sums(token_counts[pretokens.sequence], pretokens.bounds)


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    limit: int = CONTEXT_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (`n_tokens > limit`).

    No BOS or EOS token is added and texts are never truncated. Null and empty texts have 0 bytes
    and 0 tokens. Null ids and duplicate rows get no special handling. Other columns are ignored,
    and empty input returns no rows.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def count_block(texts: pa.Array) -> pa.Array:
        return blocks.records(
            n_bytes=pc.binary_length(texts),
            n_tokens=broadcast_counter.value.count(texts),
        )

    counts = blocks.map_text_blocks(
        docs.sparkSession, count_block, text_col, "n_bytes long, n_tokens long"
    )
    return blocks.flatten_struct_with_id(docs, id_col, counts).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
