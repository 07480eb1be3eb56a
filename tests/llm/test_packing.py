from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockcast.llm.packing import optimal_buckets, pack_batches
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, prose, table

EOS_TOKEN_ID = 50256
PACKING_CONFIG = {
    "max_length": 256,
    "token_budget": 1024,
    "buckets": 4,
    "batches_per_lane": 8,
}
ROWS = [
    *EDGE_CASE_ROWS,
    *[(doc_id, prose(doc_id, doc_id % 90), None) for doc_id in range(100, 500)],
]


def padded_size(histogram, limits):
    return sum(
        count * min(limit for limit in limits if limit >= length)
        for length, count in histogram.items()
    )


def get_optimal_bucket_limits(histogram, n_buckets):
    return optimal_buckets(*np.array(sorted(histogram.items())).T, n_buckets).tolist()


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**6), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_limits_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = [
        (*inner, max_length)
        for count in range(n_buckets)
        for inner in combinations(shorter_lengths, count)
    ]
    limits = get_optimal_bucket_limits(histogram, n_buckets)
    assert len(limits) <= n_buckets
    assert padded_size(histogram, limits) == min(
        padded_size(histogram, candidate) for candidate in candidates
    )


@pytest.fixture(scope="module")
def batches(spark, byte_path):
    return pack_batches(
        table(spark, ROWS), byte_path, EOS_TOKEN_ID, **PACKING_CONFIG
    ).collect()


def test_packs_every_token_exactly_once(batches, byte_path, library_ids):
    expected, packed = [], []
    for doc_id, text, _ in ROWS:
        ids = [*library_ids(byte_path, text), EOS_TOKEN_ID]
        expected += [
            (doc_id, start, *ids[start : start + 256])
            for start in range(0, len(ids), 256)
        ]
    for batch in batches:
        for doc_id, start, length, token_bytes in zip(
            batch.doc_ids, batch.starts, batch.lengths, batch.token_ids
        ):
            ids = np.frombuffer(token_bytes, f"<u{batch.id_bytes}").tolist()
            assert ids[length:] == [EOS_TOKEN_ID] * (batch.padded_length - length)
            packed.append((doc_id, start, *ids[:length]))
    assert to_multiset(packed) == to_multiset(expected)


def test_batches_fit_token_budget_and_only_last_in_lane_is_partial(batches):
    batch_counts = Counter((batch.bucket, batch.lane) for batch in batches)
    assert max(batch_counts.values()) <= 2 * PACKING_CONFIG["batches_per_lane"]
    for batch in batches:
        size = len(batch.lengths) * batch.padded_length
        assert (
            size == batch.n_tokens + batch.n_padding <= PACKING_CONFIG["token_budget"]
        )
        is_last = batch.batch == batch_counts[batch.bucket, batch.lane] - 1
        assert is_last or size + batch.padded_length > PACKING_CONFIG["token_budget"]


def test_padding_is_optimal_for_global_histogram(batches):
    histogram = Counter(length for batch in batches for length in batch.lengths)
    optimal_size = padded_size(
        histogram, get_optimal_bucket_limits(histogram, PACKING_CONFIG["buckets"])
    )
    assert sum(batch.n_tokens + batch.n_padding for batch in batches) == optimal_size


def test_batches_are_independent_of_partitioning(spark, byte_path, batches):
    repacked = pack_batches(
        table(spark, ROWS[::-1], partitions=2),
        byte_path,
        EOS_TOKEN_ID,
        **PACKING_CONFIG,
    ).collect()
    assert sorted(repacked) == sorted(batches)


def test_empty_input_returns_no_batches(spark, byte_path):
    assert pack_batches(table(spark, []), byte_path, EOS_TOKEN_ID).collect() == []


def test_rejects_max_length_above_token_budget(spark, byte_path):
    with pytest.raises(ValueError, match="max_length"):
        pack_batches(
            table(spark, []), byte_path, EOS_TOKEN_ID, max_length=10, token_budget=9
        )
