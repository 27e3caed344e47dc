"""Byte-level BPE encoding and decoding with a `.tiktoken` rank file.

Pre-tokenized pieces are bucketed by length into padded matrices, one piece per row. Each iteration
merges the leftmost lowest-rank pair in every row, shrinks the matrix by one column and drops
finished rows. There is no shuffle, and only the vocabulary is broadcast.
"""

import base64
import heapq
from collections.abc import Mapping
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
from ridemill.sources.shipping import ship_package

# Maximum piece length, in bytes, of each bucket. Matrix merging is quadratic in piece length, so
# the rare pieces that exceed the last bucket use an equivalent heap-based algorithm.
BUCKET_LENGTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)

UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def merge_rows(symbols: np.ndarray, pair_ranks: PairRankTable) -> np.ndarray:
    """Apply all BPE merges to each row. Input and output rows must end in at least one `FILLER`."""
    merged = np.full_like(symbols, FILLER)
    source_rows = np.arange(len(symbols))
    ranks = pair_ranks.lookup(symbols, np.roll(symbols, -1, axis=1))
    while True:
        width = symbols.shape[1]
        merge_pos = ranks.argmin(axis=1)
        tokens = ranks[np.arange(len(merge_pos)), merge_pos]
        active = tokens != NO_MERGE
        merged[source_rows[~active], :width] = symbols[~active]
        if not active.any():
            return merged

        keep_mask = active[:, None] & (np.arange(width) != merge_pos[:, None] + 1)
        symbols, ranks = (
            matrix[keep_mask].reshape(-1, width - 1) for matrix in (symbols, ranks)
        )
        source_rows = source_rows[active]
        merge_pos = merge_pos[active]
        tokens = tokens[active]
        rows = np.arange(len(merge_pos))
        symbols[rows, merge_pos] = tokens
        ranks[rows, merge_pos] = pair_ranks.lookup(tokens, symbols[rows, merge_pos + 1])
        # For a merge in the first column, index -1 wraps around to the padding in the last.
        ranks[rows, merge_pos - 1] = pair_ranks.lookup(
            symbols[rows, merge_pos - 1], tokens
        )


def merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge one piece using a heap in O(n log n) time, with the same result as `merge_rows`."""
    size = len(piece)
    end_by_start = {start: start + 1 for start in range(size)}
    prev_start = list(range(-1, size))
    merge_heap = []

    def push_candidate(start: int, middle: int) -> None:
        if start >= 0 and middle < size:
            end = end_by_start[middle]
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(merge_heap, (rank, start, middle, end))

    for start in range(size):
        push_candidate(start, start + 1)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if end_by_start.get(start) == middle and end_by_start[middle] == end:
            end_by_start[start], prev_start[end] = end_by_start.pop(middle), start
            push_candidate(prev_start[start], start)
            push_candidate(start, end)
    return [ranks[piece[start:end]] for start, end in end_by_start.items()]


class Vocabulary:
    """A byte-level BPE vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise SourceError(
                "A byte-level vocabulary needs a rank for every single byte"
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self.pairs = PairRankTable(
            {
                (ranks[token[:split_pos]], ranks[token[split_pos:]]): rank
                for token, rank in ranks.items()
                for split_pos in range(1, len(token))
                if token[:split_pos] in ranks and token[split_pos:] in ranks
            }
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Executors do not need the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        # A piece has no more tokens than bytes, so its ids can be written at its byte offsets.
        data, offsets = ragged.strings_to_buffers(pieces)
        ids = np.full(len(data), FILLER, np.int32)
        exact_match_ids = pc.index_in(pieces, self.tokens).fill_null(FILLER).to_numpy()
        ids[offsets[:-1]] = exact_match_ids

        lengths = np.diff(offsets)
        buckets = np.where(
            exact_match_ids == FILLER, np.searchsorted(BUCKET_LENGTHS, lengths), -1
        )
        for bucket, max_length in enumerate(BUCKET_LENGTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            columns = np.arange(max_length + 1)
            valid_mask = columns < lengths[piece_indices, None]
            byte_positions = (offsets[piece_indices, None] + columns)[valid_mask]
            symbols = np.full(valid_mask.shape, FILLER, np.int32)
            symbols[valid_mask] = self.byte_ids[data[byte_positions]]
            ids[byte_positions] = merge_rows(symbols, self.pairs)[valid_mask]
        for piece_idx in np.flatnonzero(buckets == len(BUCKET_LENGTHS)):
            tokens = merge_long_piece(pieces[piece_idx].as_py(), self.ranks)
            ids[offsets[piece_idx] : offsets[piece_idx] + len(tokens)] = tokens

        id_positions = np.flatnonzero(ids != FILLER)
        return pa.ListArray.from_arrays(
            np.searchsorted(id_positions, offsets), ids[id_positions]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Pieces already in the vocabulary skip merging."""
        pieces = Pieces.of(
            map(make_pretokenizer(texts, self.pattern), texts.to_pylist())
        )
        ids = self._encode_pieces(pieces.distinct).take(pieces.sequence)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.bounds), ids.values)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        data, offsets = ragged.strings_to_buffers(
            self.tokens.take(valid_ids).fill_null(UNKNOWN_TOKEN)
        )
        list_offsets = ragged.lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        return ragged.buffers_to_strings(data, offsets[list_offsets], pa.large_binary())


def encode_texts(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    with_decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row's text and return its id and `token_ids`, with no special-token handling.

    `with_decoded` adds a `decoded` bytes column so that a job can verify a lossless round trip in
    the same pass. Null or empty text produces no tokens. Duplicate rows and rows with null ids are
    encoded normally. Texts and words are never truncated, and rank ties merge leftmost first.
    Other columns are ignored, and empty input produces an empty result.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        token_ids = broadcast_vocab.value.encode(texts)
        if with_decoded:
            return blocks.records(
                token_ids=token_ids, decoded=broadcast_vocab.value.decode(token_ids)
            )
        return blocks.records(token_ids=token_ids)

    schema = (
        "token_ids array<int>, decoded binary"
        if with_decoded
        else "token_ids array<int>"
    )
    encoded = blocks.map_text_blocks(docs_df.sparkSession, encode, text_col, schema)
    return blocks.flatten_struct_with_id(docs_df, id_col, encoded)


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Return each row's id and the `decoded` bytes of its token ids, which may end mid-character.

    A null list decodes to empty bytes. Null or out-of-vocabulary token ids decode to U+FFFD.
    """
    ship_package(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode(token_ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(token_ids)

    return df.select(
        id_col, decode(F.col(ids_col).cast("array<long>")).alias("decoded")
    )
