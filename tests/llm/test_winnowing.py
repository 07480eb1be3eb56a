import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockcast.llm import winnowing
from stockcast.llm.hashing import span_hashes
from stockcast.llm.winnowing import (
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    winnow,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, prose, table


def reference_winnowing(text, gram_size, window_size):
    """Hash each k-gram independently and select the rightmost minimum hash in each window."""
    grams = (
        [
            text[start : start + gram_size]
            for start in range(max(len(text) - gram_size, 0) + 1)
        ]
        if text
        else []
    )
    hashes = [
        span_hashes(np.array([*map(ord, gram)], np.uint32), [0], [len(gram)])[0]
        for gram in grams
    ]
    windows = [
        range(len(hashes))[i : i + window_size]
        for i in range(max(len(hashes) - window_size, 0) + 1)
    ]
    positions = sorted(
        {min(reversed(window), key=hashes.__getitem__) for window in windows if window}
    )
    return [hashes[position] for position in positions], positions


@given(
    st.text("abé\N{GRINNING FACE}", max_size=60), st.integers(1, 5), st.integers(1, 12)
)
def test_selects_rightmost_minimum_in_each_window(text, gram_size, window_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(winnowing, "STRETCH", 7)
        assert tuple(
            map(list, winnow(text, gram_size, window_size))
        ) == reference_winnowing(text, gram_size, window_size)


@given(st.text(min_size=50, max_size=50), st.lists(st.text(), min_size=4, max_size=4))
def test_locates_shared_passage_at_guarantee_threshold(passage, padding):
    first = padding[0] + passage + padding[1]
    second = padding[2] + passage + padding[3]
    first_hashes = {
        (value, position - len(padding[0])) for value, position in zip(*winnow(first))
    }
    second_hashes = {
        (value, position - len(padding[2])) for value, position in zip(*winnow(second))
    }
    assert any(
        0 <= position <= len(passage) - winnowing.GRAM
        for _, position in first_hashes & second_hashes
    )


def test_fingerprints_cover_full_text_for_edge_cases(spark):
    rows = fingerprint_documents(table(spark, EDGE_CASE_ROWS)).collect()
    expected = [(doc_id, *winnow(text or "")) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert to_multiset(
        (row.doc_id, *row.hashes, *row.positions) for row in rows
    ) == to_multiset(
        (doc_id, *hashes.view(np.int64).tolist(), *positions.tolist())
        for doc_id, hashes, positions in expected
    )
    max_length = max(len(text or "") for _, text, _ in EDGE_CASE_ROWS)
    assert (
        max(position for row in rows for position in row.positions) >= max_length - 50
    )
    assert [row.hashes for row in rows if row.doc_id in (2, 3)] == [[], []]


def test_jaccard_similarity_reflects_text_overlap(spark):
    text_a, text_b = prose(1, 2000), prose(2, 2000)
    pairs = [
        (text_a, text_a),
        (text_a, text_a[:5000] + text_b[5000:]),
        (text_a, text_b),
        (None, ""),
        ("", text_a),
    ]
    df = table(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "number int, a string, b string",
    )
    actual = (
        df.orderBy("number")
        .select(jaccard_similarity(fingerprint("a"), fingerprint("b")))
        .collect()
    )
    assert [row[0] for row in actual] == [
        1,
        pytest.approx(0.27, abs=0.07),
        pytest.approx(0, abs=0.01),
        1,
        0,
    ]


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(table(spark, [])).collect() == []
