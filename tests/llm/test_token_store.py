import zlib

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from stockcast.llm import perfect_hash, queries, token_store
from stockcast.llm.columns import map_batches
from stockcast.llm.token_store import TokenStore, write_store
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, prose, table

EOS_TOKEN_ID = 1
ROWS = [
    *EDGE_CASE_ROWS,
    *[(doc_id, prose(doc_id, doc_id % 40), None) for doc_id in range(100, 400)],
]


@pytest.fixture(scope="module")
def folder(spark, word_path, tmp_path_factory):
    path = tmp_path_factory.mktemp("stores") / "with space"
    write_store(table(spark, ROWS), str(path), word_path, EOS_TOKEN_ID, shards=5)
    return path


@pytest.fixture(scope="module")
def store(spark, folder):
    return TokenStore.open(spark, str(folder))


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100, 50_000])
def test_hash_is_minimal_and_perfect(size):
    hashes, fingerprints = np.random.default_rng(size).integers(
        0, 2**64, (2, size), np.uint64
    )
    pilots = perfect_hash.find_pilots(hashes, fingerprints)
    slots = perfect_hash.compute_slots(
        hashes, fingerprints, pilots[perfect_hash.compute_buckets(hashes, size)], size
    )
    assert sorted(slots) == list(range(size))
    assert np.array_equal(
        pilots, perfect_hash.find_pilots(hashes[::-1], fingerprints[::-1])
    )


def test_find_pilots_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(np.ones(2, np.uint64), np.ones(2, np.uint64))


def test_lookup_matches_raw_shard_contents_and_offsets(
    spark, folder, store, word_path, library_ids
):
    actual = store.lookup(store.keys(spark), col("copy")).orderBy("start").collect()
    ids = [np.frombuffer(row.token_ids, "<u4").tolist() for row in actual]
    expected = [
        (doc_id, *library_ids(word_path, text), EOS_TOKEN_ID)
        for doc_id, text, _ in ROWS
    ]
    assert to_multiset(
        (row.doc_id, *token_ids) for row, token_ids in zip(actual, ids)
    ) == to_multiset(expected)
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in ROWS if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]
    assert [row["copy"] for row in actual if row.doc_id == 1] == [0, 1, 2]

    shards = sorted((folder / "shards").iterdir())
    assert len(shards) == 5
    assert (
        b"".join(shard.read_bytes() for shard in shards)
        == np.concatenate(ids).astype("<u2").tobytes()
    )


def test_get_reads_single_document_without_spark(store, word_path, library_ids):
    for doc_id, text, _ in ROWS[-300:]:
        assert store.get(doc_id).tolist() == [
            *library_ids(word_path, text),
            EOS_TOKEN_ID,
        ]
    assert store.get(2).tolist() == [EOS_TOKEN_ID]
    assert store.get(None, copy=1) is not None


def test_fingerprints_reject_unknown_keys(spark, store):
    assert all(store.get(doc_id) is None for doc_id in range(1000, 1300))
    assert store.get(2, copy=1) is None
    assert [
        row.doc_id
        for row in store.lookup(spark.range(399, 2000).toDF("doc_id")).collect()
    ] == [399]


def test_lookup_result_supports_union_and_coalesce(spark, store):
    result_df = store.lookup(spark.range(100, 400, 7).toDF("doc_id"))
    combined = result_df.union(result_df).coalesce(1).collect()
    assert len(combined) == 2 * len(range(100, 400, 7))
    assert all(
        np.array_equal(np.frombuffer(row.token_ids, "<u4"), store.get(row.doc_id))
        for row in combined
    )


def test_write_store_fails_if_store_exists(spark, folder, word_path):
    with pytest.raises(FileExistsError):
        write_store(table(spark, []), str(folder), word_path, EOS_TOKEN_ID)


def test_empty_input_creates_empty_store(spark, word_path, tmp_path):
    store = write_store(
        table(spark, []), str(tmp_path / "store"), word_path, EOS_TOKEN_ID
    )
    assert store.get(1) is None
    assert (
        store.keys(spark).collect()
        == store.lookup(spark.range(3).toDF("doc_id")).collect()
        == []
    )


def test_store_is_complete_when_tasks_retry_after_writing(
    spark, word_path, library_ids, tmp_path, monkeypatch
):
    def flaky_map_batches(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

        return map_batches(df, fail_first_attempt, schema)

    monkeypatch.setattr(token_store, "map_batches", flaky_map_batches)
    rows, large_eos_id = ROWS[-20:], 70_000
    store = write_store(
        table(spark, rows), str(tmp_path / "store"), word_path, large_eos_id, shards=2
    )
    assert store.id_bytes == 4
    assert store.keys(spark).count() == len(rows)
    assert all(
        store.get(doc_id).tolist() == [*library_ids(word_path, text), large_eos_id]
        for doc_id, text, _ in rows
    )


def test_stored_token_ids_query_returns_offsets_and_checksums(
    spark, small_dir, word_path, library_ids
):
    expected, offset = [], 0
    for row in (
        queries.read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array([*library_ids(word_path, row.text), EOS_TOKEN_ID], "<u4")
        expected.append((row.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_multiset(queries.stored_token_ids(spark, small_dir)) == to_multiset(
        expected
    )
