"""Filter documents with two heuristic rules and an n-gram score of similarity to trusted text.

The trusted texts and the raw corpus are each modelled as a multinomial over hashed unigrams and
bigrams. A document's score is the mean log-likelihood ratio of its n-grams under the two models
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). A fixed
threshold replaces the paper's resampling step, so results are deterministic for a given corpus.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.llm import blocks, ragged
from ridemill.llm.words import (
    NOT_SPACE,
    WORDS_AND_PUNCTUATION,
    TokenizedTexts,
    build_byte_class_table,
)
from ridemill.operators.lineage import prepare_lookup

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEATED_NGRAM_SIZE = 8
SYMBOLS = build_byte_class_table(rb"[#*$%&|<>]")
LINES = build_byte_class_table(rb"[^\n]")

BUCKET_BITS = 16
SMOOTHING = 10.0

# Typical text scores near 0. Below this, n-grams are on average 1.5 times more likely in raw text.
MIN_SCORE = -0.4


def _count_duplicate_lines(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    lines = TokenizedTexts(texts, LINES)
    has_word = np.diff(np.searchsorted(words.starts, lines.ends), prepend=0) > 0
    text_ids = lines.owner[has_word]
    line_ids = lines.numbered()[0][has_word]
    deduped_text_ids, _ = ragged.distinct_pairs(text_ids, line_ids)
    return np.bincount(text_ids, minlength=len(texts)) - np.bincount(
        deduped_text_ids, minlength=len(texts)
    )


def _count_words_in_repeated_ngrams(words: TokenizedTexts) -> np.ndarray:
    starts = np.flatnonzero(words.remaining >= REPEATED_NGRAM_SIZE)
    if len(starts):
        # Compare n-grams by a fixed-width binary key: the text index followed by the word ids.
        ngrams = np.empty((len(starts), 1 + REPEATED_NGRAM_SIZE), np.int32)
        ngrams[:, 0] = words.owner[starts]
        ngrams[:, 1:] = sliding_window_view(words.numbered()[0], REPEATED_NGRAM_SIZE)[
            starts
        ]
        key_type = pa.binary(ngrams[0].nbytes)
        keys = pa.Array.from_buffers(
            key_type, len(ngrams), [None, pa.py_buffer(ngrams)]
        )
        ngram_ids = keys.dictionary_encode().indices.to_numpy()
        starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return ragged.sums(
        ragged.ranges_to_mask(starts, starts + REPEATED_NGRAM_SIZE, len(words)),
        words.bounds,
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the per-text counts documented in `evaluate_quality`."""
    words = TokenizedTexts(texts, NOT_SPACE)
    symbol_positions = np.flatnonzero(
        np.frombuffer(words.data.translate(SYMBOLS), bool)
    )
    return {
        "n_words": words.per_text,
        "word_chars": ragged.sums(
            pc.utf8_length(words.strings).to_numpy(), words.bounds
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_bounds)),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
    }


def hash_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    Runs of punctuation count as tokens. All bigrams of two identical tokens share one bucket, so
    consecutive repetition is detected regardless of the word.
    """
    tokens = TokenizedTexts(texts, WORDS_AND_PUNCTUATION)
    token_ids, vocabulary = tokens.numbered()
    token_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    unigrams = np.fromiter(map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64)[
        token_ids
    ]
    bigram_starts = np.flatnonzero(tokens.remaining > 1)
    bigrams = (
        unigrams[bigram_starts] - unigrams[bigram_starts + 1]
    ) * ragged.HASH_MULTIPLIER
    buckets = np.concatenate([unigrams, bigrams]) >> np.uint64(64 - bucket_bits)
    return np.concatenate([tokens.owner, tokens.owner[bigram_starts]]), buckets.view(
        np.int64
    )


@dataclass(frozen=True)
class QualityModel:
    """Log ratio of trusted to raw probability for each n-gram bucket."""

    bucket_bits: int
    log_ratios: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the mean log ratio of each text's n-grams, or 0 if it has none."""
        text_ids, buckets = hash_ngrams(texts, self.bucket_bits)
        totals = np.bincount(text_ids, self.log_ratios[buckets], len(texts))
        return totals / np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)


def _count_partition_ngrams(
    bucket_bits: int, batches: blocks.Batches
) -> blocks.Batches:
    counts = np.zeros(1 << bucket_bits, np.int64)
    for block in blocks.split_batches(batches, "text"):
        counts += np.bincount(
            hash_ngrams(block["text"], bucket_bits)[1], minlength=len(counts)
        )
    buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": buckets, "ngrams": counts[buckets]})


def count_ngrams_by_bucket(
    docs: DataFrame, bucket_bits: int, text_col: str = "text"
) -> np.ndarray:
    """Count n-grams per bucket across all texts. Each task shuffles at most one row per bucket."""
    texts = docs.select(blocks.to_valid_utf8(text_col).alias("text"))
    count_partition = partial(_count_partition_ngrams, bucket_bits)
    partial_counts = blocks.map_batches(
        texts, count_partition, "bucket long, ngrams long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    counts = np.zeros(1 << bucket_bits, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["ngrams"].to_numpy()
    return counts


def filter_trusted_docs(
    docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Semi-join `docs` to the deduplicated `trusted_ids`. Null ids never match."""
    return docs.join(
        prepare_lookup(trusted_ids.select(id_col).distinct()), id_col, "left_semi"
    )


def fit_quality_model(
    trusted: DataFrame,
    corpus: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    smoothing: float = SMOOTHING,
    text_col: str = "text",
) -> QualityModel:
    """Fit a model on all `trusted` texts against the full raw `corpus`, which may include them.

    `smoothing` is a pseudocount added to each bucket's trusted count, and proportionally to its
    raw count, so sparse buckets stay neutral. If either input has no n-grams, all log ratios are 0.
    """
    trusted_counts, raw_counts = (
        count_ngrams_by_bucket(docs, bucket_bits, text_col)
        for docs in (trusted, corpus)
    )
    if not trusted_counts.any() or not raw_counts.any():
        return QualityModel(bucket_bits, np.zeros(len(raw_counts)))
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return QualityModel(
        bucket_bits,
        np.log((trusted_counts + smoothing) / (expected_counts + smoothing)),
    )


def _build_quality_column(
    docs: DataFrame, model: QualityModel, min_score: float, text_col: str
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def evaluate_block(texts: pa.Array) -> pa.Array:
        counts = compute_text_statistics(texts)
        scores = broadcast_model.value.score(texts)
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
        passes_filter = ~base_failed & (scores >= min_score)
        return blocks.records(
            **counts, base_failed=base_failed, kept=passes_filter, score=scores
        )

    schema = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
        n_repeat_words long, base_failed boolean, kept boolean, score double"""
    return blocks.map_text_blocks(docs.sparkSession, evaluate_block, text_col, schema)


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, text statistics and filter result, without a shuffle.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`)
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text
    - `base_failed`: under 20 words, or over 30% repeated words; true for null and empty texts
    - `kept`: not `base_failed`, and the model's `score` is at least `min_score`

    Words are split on ASCII whitespace. Null ids and duplicate rows get no special handling. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return blocks.flatten_struct_with_id(
        docs, id_col, _build_quality_column(docs, model, min_score, text_col)
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows `evaluate_quality` marks `kept`, preserving all columns regardless of name."""
    return docs.filter(_build_quality_column(docs, model, min_score, text_col)["kept"])
