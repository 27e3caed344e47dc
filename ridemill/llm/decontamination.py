"""Detect benchmark contamination in training texts and remove the matching spans or documents.

Texts are tokenized into words: runs of letters and digits, with A-Z lowercased. The benchmark's
word n-grams are stored in a broadcast hash index, so the corpus is scanned once and never
shuffled. Hash matches are verified word by word to rule out collisions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.llm import blocks, ragged
from ridemill.llm.words import LETTERS_AND_DIGITS, TokenizedTexts
from ridemill.operators.lineage import checkpoint

NGRAM_SIZE = 10

# An index uses about 5x the size of its source texts, and 20x in the worst case.
MAX_SHARD_BYTES = 16 << 20

UNKNOWN_ID = -1


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, LETTERS_AND_DIGITS, lower=True)


class NgramIndex:
    """Hash index from distinct fixed-length n-grams of word ids to the items containing them."""

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ):
        self.words = words
        self.length = length
        self.multiplier = ragged.HASH_MULTIPLIER
        # Rehash until there are no collisions, so that each lookup has a single candidate.
        while True:
            hashes = self._hash(words, starts)
            self.hashes, first_idx, ngram_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            self.starts = starts[first_idx]
            if self._equal(words, starts, ngram_ids).all():
                break
            self.multiplier += np.uint64(2)
        self.items = ragged.to_list_array(
            *ragged.distinct_pairs(ngram_ids, items), len(self.hashes)
        )

    def _hash(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.length):
            hashes = (
                hashes + words[starts + offset].astype(np.uint64)
            ) * self.multiplier
            hashes ^= hashes >> np.uint64(32)
        return hashes

    def _equal(
        self, words: np.ndarray, starts: np.ndarray, ngram_ids: np.ndarray
    ) -> np.ndarray:
        stored_starts = self.starts[ngram_ids]
        return np.all(
            [
                words[starts + i] == self.words[stored_starts + i]
                for i in range(self.length)
            ],
            0,
        )

    def find(
        self, words: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `starts` where `words` matches an indexed n-gram, and the matching n-gram ids."""
        hashes = self._hash(words, starts)
        ngram_ids = np.searchsorted(self.hashes, hashes) % len(self.hashes)
        is_candidate = self.hashes[ngram_ids] == hashes
        starts = starts[is_candidate]
        ngram_ids = ngram_ids[is_candidate]
        is_match = self._equal(words, starts, ngram_ids)
        return starts[is_match], ngram_ids[is_match]


class BenchmarkIndex:
    """N-gram index of benchmark items. Items shorter than `ngram_size` are indexed whole."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, ngram_size: int):
        words = _tokenize(texts)
        word_ids, self.vocabulary = words.numbered()
        self.item_ids = item_ids
        lengths = np.minimum(words.per_text, ngram_size)[words.owner]
        self.sets = []
        for length in np.unique(lengths).tolist():
            starts = np.flatnonzero((lengths == length) & (words.remaining >= length))
            self.sets.append(NgramIndex(word_ids, starts, words.owner[starts], length))

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count, matched word positions and matched benchmark item ids."""
        words = _tokenize(texts)
        word_ids = (
            pc.index_in(words.strings, self.vocabulary).fill_null(UNKNOWN_ID).to_numpy()
        )
        unknown_cumsum = ragged.lengths_to_offsets(word_ids == UNKNOWN_ID)
        is_hit = np.zeros(len(words), bool)
        matches = [np.zeros((2, 0), np.int64)]
        for index in self.sets:
            starts = np.flatnonzero(words.remaining >= index.length)
            starts = starts[
                unknown_cumsum[starts] == unknown_cumsum[starts + index.length]
            ]
            starts, ngram_ids = index.find(word_ids, starts)
            is_hit |= ragged.ranges_to_mask(starts, starts + index.length, len(words))
            text_idx, ngram_ids = ragged.distinct_pairs(words.owner[starts], ngram_ids)
            items = index.items.take(ngram_ids)
            matches.append(
                [np.repeat(text_idx, items.value_lengths()), items.flatten().to_numpy()]
            )

        hits = np.flatnonzero(is_hit)
        hit_text_idx = words.owner[hits]
        text_idx, item_idx = ragged.distinct_pairs(*np.hstack(matches))
        return blocks.records(
            n_words=words.per_text,
            hit_words=ragged.to_list_array(
                hit_text_idx, hits - words.bounds[hit_text_idx], len(texts)
            ),
            item_ids=ragged.to_list_array(
                text_idx, self.item_ids.take(item_idx), len(texts)
            ),
        )


def _iter_benchmark_shards(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield deduplicated items in shards that each fit in `max_bytes` or hold a single item."""
    item_id = F.col("item_id").cast("string")
    text = blocks.to_valid_utf8("text")
    items = benchmark.select(item_id.alias("item_id"), text.alias("text")).distinct()
    size = F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text"))).alias("bytes")
    num_shards = 1
    while True:
        shard_key = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        shard_stats = (
            items.groupBy(shard_key.alias("number"))
            .agg(size, F.count("*").alias("n"))
            .collect()
        )
        if all(stats.bytes <= max_bytes or stats.n == 1 for stats in shard_stats):
            break
        num_shards *= 2
    for shard_id in sorted(stats.number for stats in shard_stats) or [0]:
        yield items.filter(shard_key == shard_id).toArrow()


def _scan_block(index: Broadcast, texts: pa.Array) -> pa.Array:
    return index.value.scan(texts)


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    max_shard_bytes: int,
    text_col: str,
) -> DataFrame:
    """Return each document as a `row` struct, with `n_words`, `hit_words` and `item_ids`.

    A benchmark too large for one broadcast needs one pass per shard, and the matches are unioned.
    """
    if ngram_size < 1:
        raise ValueError("A window needs at least one word")
    spark = docs.sparkSession
    schema = "n_words long, hit_words array<long>, item_ids array<string>"
    scanned = docs.select(F.struct("*").alias("row"))
    for shard_idx, shard in enumerate(
        _iter_benchmark_shards(benchmark, max_shard_bytes)
    ):
        index = BenchmarkIndex(
            *(column.combine_chunks() for column in shard.columns), ngram_size
        )
        scan = partial(_scan_block, spark.sparkContext.broadcast(index))
        matches = blocks.map_text_blocks(spark, scan, f"row.{text_col}", schema)
        if shard_idx == 0:
            scanned = scanned.withColumn("found", matches).select("row", "found.*")
        else:
            merged_cols = (
                F.array_union(c, f"found.{c}").alias(c)
                for c in ("hit_words", "item_ids")
            )
            checkpointed = checkpoint(scanned)
            scanned = checkpointed.withColumn("found", matches).select(
                "row", "n_words", *merged_cols
            )
    return scanned


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    max_shard_bytes: int = MAX_SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_words`, `n_hit` and `item_ids` against a benchmark (item_id, text).

    `n_hit` counts the words covered by any matching n-gram, once each even if matches overlap.
    `item_ids` lists every item containing a matched n-gram, as distinct sorted strings. Items with
    a null id still match but are not listed. Texts and items that are null or have no words never
    match. Rows with null ids and duplicate documents are preserved.
    Texts are never truncated and other columns are ignored. An empty benchmark matches nothing,
    and an empty input returns no rows.
    """
    scanned = _scan_documents(
        docs.select(id_col, text_col), benchmark, ngram_size, max_shard_bytes, text_col
    )
    return scanned.select(
        f"row.{id_col}",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact("item_ids"))).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    max_shard_bytes: int = MAX_SHARD_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows where `find_contamination` finds no match, with all columns unchanged."""
    scanned = _scan_documents(docs, benchmark, ngram_size, max_shard_bytes, text_col)
    return scanned.filter(F.size("hit_words") == 0).select("row.*")


def remove_matched_spans(texts: pa.Array, hit_words: pa.ListArray) -> pa.Array:
    """Remove matched words from the texts, including separators between adjacent matched words."""
    words = _tokenize(texts)
    hits = (
        np.repeat(words.bounds[:-1], hit_words.value_lengths())
        + hit_words.flatten().to_numpy()
    )
    next_is_hit = np.isin(hits + 1, hits) & (words.remaining[hits] > 1)
    ends = np.where(next_is_hit, words.starts[hits + next_is_hit], words.ends[hits])
    data, offsets = ragged.strings_to_buffers(texts)
    keep = ~ragged.ranges_to_mask(words.starts[hits], ends, len(data))
    return ragged.buffers_to_strings(
        data[keep], ragged.lengths_to_offsets(keep)[offsets], pa.large_string()
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    max_shard_bytes: int = MAX_SHARD_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Return all rows with contaminated spans removed from their text. Null texts stay null."""

    @F.arrow_udf("string")
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, hit_words in batches:
            for row_slice in blocks.iter_block_slices(texts):
                yield remove_matched_spans(texts[row_slice], hit_words[row_slice])

    text_field = f"row.{text_col}"
    cleaned_text = F.when(
        F.isnotnull(text_field),
        remove_spans(blocks.to_valid_utf8(text_field), "hit_words"),
    )
    scanned = _scan_documents(docs, benchmark, ngram_size, max_shard_bytes, text_col)
    return scanned.select(
        F.col("row").withField(text_col, cleaned_text).alias("row")
    ).select("row.*")
