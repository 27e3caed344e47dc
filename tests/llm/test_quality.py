"""Test text statistics against brute force and the likelihood ratio against held-out labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridemill.llm import quality, queries
from tests.llm.texts import to_multiset, documents, edge_case_documents, prose

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a a a ", "é|", "\n", "\r", "b\n"])).map(
            "".join
        )
    )
)
def test_counts_match_brute_force(texts):
    counts = quality.compute_text_statistics(pa.array(texts, pa.string()))
    assert list(zip(*counts.values())) == list(map(brute_counts, texts))


def test_computes_counts_and_applies_base_rules_to_edge_cases(spark):
    repeated_block = prose(5, 15)
    rows = edge_case_documents() + [
        (20, prose(3, 19)),
        (21, prose(3, 20)),
        (22, f"{repeated_block} {prose(6, 70)} {repeated_block}"),
        (23, f"{repeated_block} {prose(6, 69)} {repeated_block}"),
    ]
    docs_df = documents(spark, rows)
    model = quality.fit_quality_model(docs_df, docs_df)
    expected = []
    for id_, text in rows:
        counts = brute_counts(text or "")
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        expected.append((id_, *counts, failed, not failed, 0.0))
    assert [row[6] for row in expected[-4:]] == [True, False, False, True]
    assert to_multiset(quality.evaluate_quality(docs_df, model)) == to_multiset(
        expected
    )
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        row[:1] for row in expected if row[7]
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def extract_ngrams(text: str) -> list:
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return tokens + [(a, b) if a != b else () for a, b in zip(tokens, tokens[1:])]

    trusted = ["ba de, ba fi. " * 30, "de ba go"]
    low_quality = ["ba!! de!! " * 40, "go go fi fi fi"]
    target_counts = Counter(ngram for text in trusted for ngram in extract_ngrams(text))
    raw_counts = target_counts + Counter(
        ngram for text in low_quality for ngram in extract_ngrams(text)
    )
    scale = target_counts.total() / raw_counts.total()
    expected = [
        np.mean(
            [
                np.log((target_counts[g] + 10) / (raw_counts[g] * scale + 10))
                for g in extract_ngrams(text)
            ]
        )
        for text in trusted + low_quality
    ]
    training_dfs = (
        documents(spark, list(enumerate(corpus)))
        for corpus in (trusted, trusted + low_quality)
    )
    model = quality.fit_quality_model(*training_dfs)
    assert model.score(pa.array(trusted + low_quality)) == pytest.approx(expected)


def test_only_base_rules_apply_without_trusted_text(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, prose(1)), (2, "short")])
    model = quality.fit_quality_model(
        quality.filter_trusted_docs(docs_df, empty_df), docs_df
    )
    assert [
        row.doc_id for row in quality.drop_low_quality(docs_df, model).collect()
    ] == [1]
    assert (
        quality.evaluate_quality(
            empty_df, quality.fit_quality_model(docs_df, empty_df)
        ).collect()
        == []
    )


def test_invalid_utf8_bytes_count_as_one_character_each(spark):
    # Synthetic text, deliberately corrupted for this test.
    docs_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xff\xfe b").alias("text")
    )
    (row,) = quality.evaluate_quality(
        docs_df, quality.QualityModel(1, np.zeros(2))
    ).collect()
    assert (row.n_words, row.word_chars) == (2, 4)


def test_predictions_agree_with_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        queries.table(spark, data_root / "sf0.1", t) for t in ("documents", "labels")
    )
    trusted_df = quality.filter_trusted_docs(
        docs_df, labels_df.filter("quality = 1").filter(~queries.held_out())
    )
    predictions_df = quality.evaluate_quality(
        docs_df, quality.fit_quality_model(trusted_df, docs_df)
    )
    held_out_df = predictions_df.join(
        labels_df.filter(queries.held_out()), "doc_id"
    ).filter("NOT base_failed")
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.03
