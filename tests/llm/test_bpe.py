import hashlib
import json
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockcast.llm import queries
from stockcast.llm.bpe import (
    BytePairModel,
    encode_and_decode,
    merge_by_heap,
    merge_by_scanning,
)
from stockcast.llm.texts import TextBatch
from stockcast.llm.tokenization import TokenizerError
from tests.llm.corpora import EDGE_CASE_ROWS, edge_case_texts, to_multiset, table

SUBWORDS = ["a", "b", "aa", "ab", "ba", "bb", "aab", "aba"]


@pytest.fixture(scope="module")
def model(either_path):
    return BytePairModel(Path(either_path).read_bytes())


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert merge_by_scanning("aaa", [0, 1, 2, 3], {("a", "a"): 0}) == ["aa", "a"]
    assert merge_by_scanning("abc", [0, 1, 2, 3], {("a", "b"): 1, ("b", "c"): 0}) == [
        "a",
        "bc",
    ]


@given(
    st.text("ab", min_size=1, max_size=40),
    st.lists(st.sampled_from(list(product(SUBWORDS, SUBWORDS))), unique=True),
)
def test_heap_merge_matches_scan_merge(word, merges):
    boundaries = list(range(len(word) + 1))
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    assert merge_by_heap(word, boundaries, ranks) == merge_by_scanning(
        word, boundaries, ranks
    )


@settings(deadline=None, max_examples=300)
@given(text=edge_case_texts)
def test_encode_matches_reference(model, either_path, library_ids, text):
    assert model.encode(TextBatch.of([text]))[0].tolist() == library_ids(
        either_path, text
    )


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(49_400, 50_300), max_size=12))
def test_decode_matches_reference_on_invalid_utf8_and_unknown_ids(model, ids):
    decoded = model.decode(np.array(ids, np.uint32), np.array([0, len(ids)]))
    assert decoded.to_pylist() == [model.library.decode(ids, skip_special_tokens=False)]


def test_rejects_options_that_change_token_ids(word_path):
    config = json.loads(Path(word_path).read_bytes())
    config["model"]["dropout"] = 0.1
    with pytest.raises(TokenizerError, match="dropout"):
        BytePairModel(json.dumps(config).encode())


def test_round_trip_matches_reference_on_edge_cases(spark, either_path, library_ids):
    tokenizer = Tokenizer.from_file(either_path)
    expected = []
    for doc_id, text, _ in EDGE_CASE_ROWS:
        ids = library_ids(either_path, text)
        expected.append(
            (
                doc_id,
                np.array(ids, "<u4").tobytes(),
                len(ids),
                tokenizer.decode(ids, False),
            )
        )
    assert to_multiset(
        encode_and_decode(table(spark, EDGE_CASE_ROWS), either_path)
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark, word_path):
    assert encode_and_decode(table(spark, []), word_path).collect() == []


def test_round_trip_query_hashes_ids_and_decoded_text(
    spark, small_dir, word_path, library_ids
):
    tokenizer = Tokenizer.from_file(word_path)
    expected = []
    for row in queries.read_table(spark, small_dir, "documents").collect():
        ids = library_ids(word_path, row.text)
        payloads = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False).encode()
        expected.append(
            (
                row.doc_id,
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert to_multiset(queries.bpe_round_trip(spark, small_dir)) == to_multiset(
        expected
    )
