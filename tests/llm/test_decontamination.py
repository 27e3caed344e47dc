"""Test benchmark overlap detection against brute-force and SQL reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridemill.llm import decontamination, queries
from tests.compare import assert_tables_equal, run_sql
from tests.llm.texts import to_multiset, documents, edge_case_documents, prose, table

QUESTION = "Which of the 12 rivers runs north through the old salt marsh in spring?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION.upper()),
    (9, "two words"),
    (9, "two words"),
    (3, ""),
    (4, None),
    (None, "Nameless item"),
    (5, "ÉCOLE"),
]


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_scan(
    text: str | None, items: list[tuple], ngram_size: int = 10
) -> tuple:
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        length = min(ngram_size, len(item_words))
        ngrams = [
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
        ]
        for start, word in enumerate(words):
            if word in item_words and words[start : start + length] in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(id_) for id_ in matched_ids - {None}),
    )


@pytest.fixture
def items(spark):
    return table(spark, BENCHMARK_ITEMS, "item_id long, text string")


SHORT_TEXTS = st.lists(
    st.lists(st.sampled_from(["a ", "A,", "b\n", "é_"])).map("".join)
)


@settings(deadline=None, database=None)
@given(SHORT_TEXTS, SHORT_TEXTS, st.integers(1, 5))
def test_overlap_matches_brute_force(texts, item_texts, ngram_size):
    ids = pa.array(map(str, range(len(item_texts))), pa.string())
    index = decontamination.BenchmarkIndex(
        ids, pa.array(item_texts, pa.string()), ngram_size
    )
    actual = index.scan(pa.array(texts, pa.string())).to_pylist()
    assert [
        (r["n_words"], len(r["hit_words"]), sorted(r["item_ids"])) for r in actual
    ] == [
        brute_force_scan(text, list(enumerate(item_texts)), ngram_size)
        for text in texts
    ]


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        decontamination.NgramIndex, "_hash", lambda _, __, starts: np.zeros(len(starts))
    )
    index = decontamination.BenchmarkIndex(pa.array(["1"]), pa.array(["a b"]), 10)
    assert index.scan(pa.array(["b a a b"])).field("hit_words").to_pylist() == [[2, 3]]


@pytest.mark.parametrize("max_shard_bytes", [1000, 120])
def test_handles_edge_cases_with_one_or_multiple_shards(spark, items, max_shard_bytes):
    rows = edge_case_documents() + [
        (20, f"{prose(1)} {QUESTION} {prose(2)} {QUESTION[:-10]}"),
        (21, " ".join(QUESTION.split()[:9])),
        (22, " ".join(QUESTION.split()[9:])),
        (23, "a nameless_ITEM at the école"),
    ]
    docs_df = documents(spark, rows)
    expected = [(id_, *brute_force_scan(t, BENCHMARK_ITEMS)) for id_, t in rows]
    actual_df = decontamination.find_contamination(
        docs_df, items, max_shard_bytes=max_shard_bytes
    )
    assert to_multiset(actual_df) == to_multiset(expected)
    filtered_df = decontamination.drop_contaminated(
        docs_df, items, max_shard_bytes=max_shard_bytes
    )
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        r for r, e in zip(rows, expected) if not e[2]
    )


def test_removes_only_contaminated_spans(spark, items):
    expected_by_input = {
        f"Voilà: {QUESTION} Fin, TWO-words.": "Voilà: ? Fin, .",
        "two words": "",
        "Clean, É.": "Clean, É.",
        "": "",
        None: None,
    }
    docs_df = documents(spark, list(enumerate(expected_by_input)))
    cleaned_df = decontamination.remove_contaminated_spans(docs_df.coalesce(1), items)
    assert cleaned_df.columns == docs_df.columns
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        enumerate(expected_by_input.values())
    )


def test_empty_tables(spark, items):
    assert (
        decontamination.find_contamination(documents(spark, []), items).collect() == []
    )
    actual_df = decontamination.find_contamination(
        documents(spark, [(1, "a b")]), items.limit(0)
    )
    assert to_multiset(actual_df) == to_multiset([(1, 2, 0, [])])


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(
        queries.get_reference_sql("benchmark_overlap"),
        data_dir,
        ["documents", "benchmark"],
    )
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(queries.benchmark_overlap(spark, data_dir).toArrow(), expected)
