"""Test that encoding, decoding and token counting match the reference tokenizer libraries."""

import hashlib
import json
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridemill.errors import SourceError
from ridemill.llm import bpe, queries
from ridemill.llm.pretokens import NO_MERGE, SPLIT_PATTERN, PairRankTable
from ridemill.llm.token_counts import TokenCounter, count_tokens
from tests.llm.texts import to_multiset, documents, edge_case_documents, table

TEXTS = st.lists(st.text() | st.text("ab 's\n.0é", max_size=200), max_size=5)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(
        queries.get_tokenizer_path(queries.ENCODING_VOCABULARY)
    )


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.from_file(
        queries.get_tokenizer_path(queries.COUNTING_VOCABULARY)
    )


def make_tiktoken_encoder(ranks):
    enc = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: enc.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary.ranks)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.COUNTING_VOCABULARY)
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_tokenization_matches_reference(
    vocabulary, counter, library_ids, library_count, texts
):
    batch = pa.array(texts, pa.string())
    token_ids = vocabulary.encode(batch)
    assert token_ids.to_pylist() == list(map(library_ids, texts))
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]
    assert counter.count(batch).tolist() == list(map(library_count, texts))


def test_pretokenization_matches_reference_for_all_letters_and_digits(
    vocabulary, counter, library_ids, library_count
):
    # A contraction is a separate pre-token only when it follows a letter or digit.
    chars = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    texts = [
        "'s ".join(chars[start : start + 500]) + "'s"
        for start in range(0, len(chars), 500)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )
    assert counter.count(pa.array(texts)).tolist() == list(map(library_count, texts))


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", min_size=6, max_size=40), min_size=1),
)
def test_merges_leftmost_first_for_arbitrary_ranks(tokens, texts):
    token_bytes = [bytes([value]) for value in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(token_bytes)}
    expected = list(map(make_tiktoken_encoder(ranks), texts + tokens))
    assert (
        bpe.Vocabulary(ranks).encode(pa.array(texts + tokens)).to_pylist() == expected
    )
    assert [bpe.merge_long_piece(text.encode(), ranks) for text in texts] == expected[
        : len(texts)
    ]


def test_pair_rank_lookup_matches_only_known_pairs():
    ranks = {(a, b): a * b for a in range(60) for b in range(60) if (a + b) % 3}
    left, right = np.indices((70, 70))
    expected = [[ranks.get((a, b), NO_MERGE) for b in range(70)] for a in range(70)]
    assert PairRankTable(ranks).lookup(left, right).tolist() == expected


def test_edge_case_documents_round_trip(spark, vocabulary, library_ids):
    rows = edge_case_documents()
    encoded_df = bpe.encode_texts(documents(spark, rows), vocabulary)
    assert to_multiset(encoded_df) == to_multiset(
        (id_, library_ids(text)) for id_, text in rows
    )
    decoded_df = bpe.decode_ids(encoded_df, vocabulary)
    assert to_multiset(decoded_df) == to_multiset(
        (id_, (text or "").encode()) for id_, text in rows
    )


def test_counts_tokens_in_edge_case_documents(spark, counter, library_count):
    rows = [*edge_case_documents(), (20, " a" * 1024), (21, " a" * 1025)]
    counts = [
        (id_, len((text or "").encode()), library_count(text)) for id_, text in rows
    ]
    expected = [(*row, row[2] > 1024) for row in counts]
    assert to_multiset(count_tokens(documents(spark, rows), counter)) == to_multiset(
        expected
    )


def test_null_and_unknown_ids_decode_to_replacement_character(spark, vocabulary):
    a_id = vocabulary.ranks[b"a"]
    df = table(
        spark,
        [(1, None), (2, [a_id, None, -1, 10**9])],
        "doc_id long, token_ids array<int>",
    )
    assert dict(bpe.decode_ids(df, vocabulary).collect()) == {
        1: b"",
        2: "a���".encode(),
    }


def test_empty_input(spark, vocabulary, counter):
    encoded_df = bpe.encode_texts(documents(spark, []), vocabulary)
    assert bpe.decode_ids(encoded_df, vocabulary).collect() == []
    assert count_tokens(documents(spark, []), counter).collect() == []


def test_rejects_unsupported_vocabularies(tmp_path):
    with pytest.raises(SourceError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})
    with pytest.raises(SourceError, match="order of training"):
        TokenCounter([("ab", "c"), ("a", "b")])
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps({"model": {"type": "Unigram"}, "added_tokens": []}))
    with pytest.raises(SourceError, match="model type"):
        TokenCounter.from_file(path)


def test_queries_match_reference_for_all_documents(
    spark, data_dir, library_ids, library_count
):
    texts = dict(
        queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    token_ids = {id_: library_ids(text) for id_, text in texts.items()}
    assert to_multiset(queries.bpe_round_trip(spark, data_dir)) == to_multiset(
        (
            id_,
            len(token_ids[id_]),
            sha256(",".join(map(str, token_ids[id_]))),
            sha256(text),
        )
        for id_, text in texts.items()
    )
    counts_df = queries.token_counts(spark, data_dir).select("doc_id", "n_tokens")
    assert to_multiset(counts_df) == to_multiset(
        (id_, library_count(text)) for id_, text in texts.items()
    )
