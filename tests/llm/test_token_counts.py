import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from stockcast.llm import queries, tokenization
from stockcast.llm.texts import TextBatch
from stockcast.llm.token_counts import count_tokens
from stockcast.llm.tokenization import (
    TokenizerError,
    WordEncoder,
    split_long,
    resolve_tokenizer_path,
)
from tests.llm.corpora import EDGE_CASE_ROWS, edge_case_texts, to_multiset, prose, table


@pytest.fixture(scope="module")
def encoder(either_path):
    return WordEncoder(Path(either_path).read_bytes())


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(
    encoder, either_path, library_ids, texts
):
    expected = [library_ids(either_path, text) for text in texts]
    ids, offsets = encoder.encode(TextBatch.of(texts))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert encoder.count(TextBatch.of(texts)).tolist() == [
        len(token_ids) for token_ids in expected
    ]


@settings(deadline=None, max_examples=300)
@given(text=st.text(st.characters(max_codepoint=0x52F) | st.sampled_from(" \n.,!*'aZ")))
def test_encoding_matches_library_for_plain_words_and_adjacent_characters(
    encoder, either_path, library_ids, text
):
    assert encoder.encode(TextBatch.of([text]))[0].tolist() == library_ids(
        either_path, text
    )


def test_encoding_matches_library_for_two_byte_characters_at_word_boundaries(
    encoder, either_path, library_ids
):
    # Includes the dotted capital I, whose lowercase form ends in a combining mark that groups with later punctuation.
    text = " ".join(
        f"abc{char}  x{char}. {char}\n\n{char}'s" for char in map(chr, range(0x800))
    )
    assert encoder.encode(TextBatch.of([text]))[0].tolist() == library_ids(
        either_path, text
    )


def test_encoding_matches_library_when_added_token_splits_a_word(word_path):
    config = json.loads(Path(word_path).read_bytes())
    config["added_tokens"].append(
        {**config["added_tokens"][0], "id": 49408, "content": "ngwo"}
    )
    encoder = WordEncoder(json.dumps(config).encode())
    assert (
        encoder.encode(TextBatch.of(["one longword."]))[0].tolist()
        == encoder.library.encode("one longword.").ids
    )


def test_full_cache_does_not_affect_encoding(
    encoder, either_path, library_ids, monkeypatch
):
    monkeypatch.setattr(tokenization, "CACHE_BYTES", 1)
    for seed in range(3):
        assert encoder.encode(TextBatch.of([prose(seed, 50)]))[
            0
        ].tolist() == library_ids(either_path, prose(seed, 50))


def test_splits_long_texts_only_before_spaces():
    segments, offsets = split_long(
        TextBatch.of(["aaaa bbbb cccc  dddd eeee", "", "x" * 30]), 10
    )
    assert segments.strings().to_pylist() == ["aaaa bbbb cccc", "  dddd eeee", "x" * 30]
    assert offsets.tolist() == [0, 2, 2, 3]


def test_rejects_tokenizer_incompatible_with_per_word_encoding(byte_path):
    config = json.loads(Path(byte_path).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(TokenizerError):
        WordEncoder(json.dumps(config).encode())


def test_token_counts_match_library_for_edge_cases(spark, byte_path, library_ids):
    counts = [len(library_ids(byte_path, text)) for _, text, _ in EDGE_CASE_ROWS]
    limit = counts[0]
    expected = [
        (row[0], len((row[1] or "").encode()), count, count > limit)
        for row, count in zip(EDGE_CASE_ROWS, counts)
    ]
    assert to_multiset(
        count_tokens(table(spark, EDGE_CASE_ROWS), byte_path, limit)
    ) == to_multiset(expected)


def test_sentencepiece_counts_are_independent_of_segment_size(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    processor = SentencePieceProcessor(model_file=path)
    rows = [
        (doc_id, text and text[:5000] + "  trailing ", source)
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    counts_df = count_tokens(table(spark, rows), path, segment_bytes=8).select(
        "doc_id", "n_tokens"
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len(processor.encode(text or ""))) for doc_id, text, _ in rows
    )


def test_empty_input_returns_no_counts(spark, byte_path):
    assert count_tokens(table(spark, []), byte_path).collect() == []


def test_document_token_counts_query_matches_library(
    spark, small_dir, byte_path, library_ids
):
    documents = queries.read_table(spark, small_dir, "documents").collect()
    counts_df = queries.document_token_counts(spark, small_dir).select(
        "doc_id", "n_tokens"
    )
    assert to_multiset(counts_df) == to_multiset(
        (row.doc_id, len(library_ids(byte_path, row.text))) for row in documents
    )
