import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stockcast.llm import components, queries
from stockcast.llm.components import connected_components
from stockcast.llm.simhash import (
    drop_near_duplicates,
    find_similarity_edges,
    near_duplicate_groups,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, prose, table, split_words


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance):
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    groups = np.arange(len(values))
    while not np.array_equal(
        next_groups := np.where(adjacency, groups, len(values)).min(axis=1), groups
    ):
        groups = next_groups
    return groups.tolist()


def expected_groups(rows):
    fingerprints = [reference_simhash(row[1]) for row in rows]
    groups = brute_force_groups(fingerprints, 4)
    for row, fingerprint, group in zip(rows, fingerprints, groups):
        ids = [
            other_row[0]
            for other_row, other_group in zip(rows, groups)
            if other_group == group
        ]
        yield row[0], fingerprint, min(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        ), len(ids)


def make_clustered_fingerprints():
    """Generate a dense cluster, a long chain, and pairs on both sides of each Hamming distance threshold."""
    rng = random.Random(5)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre, chain = rng.getrandbits(64), [0]
    for _ in range(150):
        chain.append(flip_bits(chain[-1], 4))
    originals = [rng.getrandbits(64) for _ in range(300)]
    variants = [flip_bits(value, 1 + i % 7) for i, value in enumerate(originals)]
    return sorted(
        {
            *(flip_bits(centre, rng.randint(1, 5)) for _ in range(400)),
            *chain,
            *originals,
            *variants,
        }
    )


@pytest.mark.parametrize(
    ("max_distance", "route_bytes", "block_size"),
    [(4, 2, 2048), (4, 3, 16), (6, 1, 50)],
)
def test_indexed_components_match_brute_force(
    spark, max_distance, route_bytes, block_size
):
    signed = sorted(
        np.array(make_clustered_fingerprints(), np.uint64).view(np.int64).tolist()
    )
    groups = brute_force_groups([value % 2**64 for value in signed], max_distance)
    df = spark.createDataFrame([[value] for value in signed], "fingerprint long")
    result_df = connected_components(
        find_similarity_edges(df, max_distance, route_bytes, block_size)
    )
    assert to_multiset(result_df) == to_multiset(
        (value, signed[group])
        for value, group in zip(signed, groups)
        if value != signed[group]
    )


def test_connected_components_converge_with_small_edge_batches(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 4)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1")
    path = random.Random(1).sample(range(60), 60)
    edges = session.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(path, path[1:])], components.EDGE_SCHEMA
    )
    assert to_multiset(connected_components(edges)) == to_multiset(
        (node, 0) for node in range(1, 60)
    )


NEAR_DUPLICATE_ROWS = [
    (doc_id, prose(9, 1500) + f" ENDING {doc_id}", "d.example")
    for doc_id in range(20, 50)
]
CASE_AND_WHITESPACE_ROWS = [
    (60, "Two Words", None),
    (61, "two\n\twords ", None),
    (62, "É", None),
    (63, "é", None),
]
ROWS = [*EDGE_CASE_ROWS, *NEAR_DUPLICATE_ROWS, *CASE_AND_WHITESPACE_ROWS]


def test_groups_match_reference_for_edge_cases(spark):
    actual = near_duplicate_groups(table(spark, ROWS)).collect()
    assert to_multiset(
        (row[0], row[1] % 2**64, *row[2:]) for row in actual
    ) == to_multiset(expected_groups(ROWS))
    assert len({row.fingerprint for row in actual if row.component_id == 20}) > 1


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    documents = table(spark, ROWS)
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        [doc_id] for doc_id in (-5, 1, 1, 2, 6, 20, 60, 62, 63, 2**62, None)
    )
    assert deduped_df.exceptAll(documents).isEmpty()


def test_deduplication_shuffles_text_once_without_broadcast_join(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduped_df = drop_near_duplicates(
        queries.read_table(session, small_dir, "documents")
    )
    # Expect one shuffle for the documents and one for the join keys of the retained rows.
    assert (
        deduped_df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
        == 2
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []


def test_simhash_groups_query_matches_reference(spark, medium_dir):
    documents = (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", *rest)
        for doc_id, fingerprint, *rest in expected_groups(documents)
    ]
    assert to_multiset(queries.simhash_groups(spark, medium_dir)) == to_multiset(
        expected
    )
