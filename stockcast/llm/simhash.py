"""Near-duplicate detection using SimHash and an inverted index over fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. An index from
(position, byte) to fingerprints lets a task count the matching bytes of each pair. Candidate pairs that meet this
minimum are verified by their exact Hamming distance.

A single byte's posting list holds 1/256 of all fingerprints, which is too large for one task. However, a candidate
pair's first two matching bytes must be among the first ``d + 2``. Each fingerprint therefore gets one blocking key
(``route``) per combination of two such bytes, and the subsequent bytes are indexed and counted within each key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from stockcast.llm.columns import Batches, map_batches, map_texts, to_text
from stockcast.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from stockcast.llm.texts import (
    SPACE,
    TextBatch,
    balanced_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from stockcast.operators.skew import skew_aware_left_join
from stockcast.runtime import materialize_as_parquet

SEED = 42
FINGERPRINT_BYTES = 8
# A hot blocking key's fingerprints are split into blocks of this size. Each block pair (tile) is searched separately.
BLOCK_SIZE = 2048
# Target number of postings that a task processes per batch.
POSTINGS_PER_BATCH = 1 << 19

_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.astype("<u8").view(np.uint8).reshape(-1, FINGERPRINT_BYTES)


def _compute_fingerprints(texts: TextBatch, shingle_words: int) -> pa.Array:
    words, offsets = texts.lower().words()
    joined_words = np.insert(words.data, words.offsets[1:], SPACE).tobytes()
    word_starts = words.offsets + np.arange(len(words) + 1)

    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    row_ids = offsets_to_segment_ids(lengths_to_offsets(shingle_counts))
    first_word = concat_ranges(offsets[:-1], shingle_counts)
    starts = word_starts[first_word]
    ends = word_starts[np.minimum(first_word + shingle_words, offsets[row_ids + 1])] - 1
    spans = zip(memoryview(starts), memoryview(ends))
    hashes = np.fromiter(
        (xxh64_intdigest(joined_words[start:end], SEED) for start, end in spans),
        np.uint64,
        len(row_ids),
    )

    histograms = (
        np.bincount(row_ids * 256 + byte, minlength=len(texts) * 256)
        for byte in _to_byte_matrix(hashes).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; every occurrence is
    counted. A text with fewer words is a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return map_texts(
        to_text(text),
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )


def _blocking_keys(max_distance: int, route_bytes: int) -> Column:
    """Return a fingerprint's blocking keys, packed high to low as (combination index, byte values, last position)."""
    byte_cols = [
        shiftright("fingerprint", 8 * position).bitwiseAND(0xFF)
        for position in range(FINGERPRINT_BYTES)
    ]
    keys = []
    for combination_idx, positions in enumerate(
        combinations(range(max_distance + route_bytes), route_bytes)
    ):
        packed = reduce(
            lambda acc, position: acc * 256 + byte_cols[position],
            positions,
            lit(combination_idx),
        )
        keys.append(packed * FINGERPRINT_BYTES + positions[-1])
    return array(*keys)


def _verified_pairs(
    tiles: pa.RecordBatch, max_distance: int, route_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the pairs within ``max_distance`` among each row's ``members``, which share the blocking key ``route``."""
    members = tiles["members"].flatten().to_numpy()
    tile_ids = offsets_to_segment_ids(
        lengths_to_offsets(tiles["members"].value_lengths().to_numpy())
    )
    is_indexed = (
        np.arange(FINGERPRINT_BYTES)
        > (tiles["route"].to_numpy() % FINGERPRINT_BYTES)[tile_ids, None]
    )

    # Build the inverted index, sorted by tile, position and byte. Each posting is paired with later ones in its list.
    member_idx, position = np.nonzero(is_indexed)
    terms = (
        tile_ids[member_idx] * FINGERPRINT_BYTES + position
    ) * 256 + _to_byte_matrix(members)[is_indexed]
    order = np.argsort(terms, kind="stable")
    postings, terms = member_idx[order], terms[order]
    match_starts = np.empty_like(order)
    match_counts = np.empty_like(order)
    match_starts[order] = np.arange(1, len(order) + 1)
    match_counts[order] = (
        np.searchsorted(terms, terms, side="right") - match_starts[order]
    )

    member_offsets = lengths_to_offsets(is_indexed.sum(axis=1))
    for probes in balanced_slices(
        np.diff(lengths_to_offsets(match_counts)[member_offsets]), POSTINGS_PER_BATCH
    ):
        span = slice(member_offsets[probes.start], member_offsets[probes.stop])
        pair_keys = (
            np.repeat(member_idx[span], match_counts[span]) * len(members)
            + postings[concat_ranges(match_starts[span], match_counts[span])]
        )
        pairs, shared_bytes = np.unique(pair_keys, return_counts=True)
        left, right = np.divmod(
            pairs[route_bytes + shared_bytes >= FINGERPRINT_BYTES - max_distance],
            len(members),
        )
        diff_bits = (members[left] ^ members[right]).view(np.uint64)
        # Skip pairs that also match on an earlier byte; the blocking key containing that byte emits them.
        is_canonical = ((_to_byte_matrix(diff_bits) == 0) & ~is_indexed[left]).sum(
            axis=1
        ) == route_bytes
        yield np.stack([members[left], members[right]])[
            :, is_canonical & (np.bitwise_count(diff_bits) <= max_distance)
        ]


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    route_bytes: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges with the same connected components as the similarity graph of distinct ``fingerprint`` values.

    Matching pairs are never shuffled: each task contracts them to one edge per fingerprint. ``route_bytes`` and
    ``block_size`` control how the work is partitioned and do not affect connectivity.
    """
    keyed = fingerprints.select(
        "fingerprint", explode(_blocking_keys(max_distance, route_bytes)).alias("route")
    )
    hot_keys = materialize_as_parquet(
        keyed.groupBy("route").count().filter(col("count") > 2 * block_size)
    )
    with_counts = skew_aware_left_join(
        keyed, hot_keys, "route", "count", col("fingerprint")
    )

    num_blocks = ceil(col("count") / block_size)
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    other_blocks = array_remove(sequence(lit(0), num_blocks - 1), block_id)
    tile_ids = transform(
        other_blocks,
        lambda other: least(block_id, other) * num_blocks + greatest(block_id, other),
    )
    tiled = with_counts.select(
        "route", "fingerprint", explode_outer(tile_ids).alias("tile")
    )
    by_tile = tiled.repartition("route", "tile").groupBy("route", "tile")
    tiles = by_tile.agg(collect_list("fingerprint").alias("members"))

    def find_partition_edges(batches: Batches) -> Batches:
        return contract_edges(
            pairs
            for batch in batches
            for rows in balanced_slices(
                batch["members"].value_lengths().to_numpy(),
                POSTINGS_PER_BATCH // FINGERPRINT_BYTES,
            )
            for pairs in _verified_pairs(batch[rows], max_distance, route_bytes)
        )

    return map_batches(
        tiles.filter(size("members") > 1), find_partition_edges, EDGE_SCHEMA
    )


def _row_key() -> Column:
    """Return a key that identifies a row by id and text hash, and sorts by ``doc_id`` with nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("content")
    )


@dataclass(frozen=True)
class _DuplicateGroups:
    # One row per input row: ``identity`` (the row key) and ``fingerprint``.
    rows: DataFrame
    # One row per ``fingerprint``: ``copies`` (row count) and ``root`` (smallest fingerprint in its component).
    classes: DataFrame
    # One row per ``root``: ``first`` (min row key), ``classes`` (fingerprint count) and ``component_size`` (row count).
    leaders: DataFrame


def _find_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> _DuplicateGroups:
    """Cluster near duplicates. Equal fingerprints are combined map-side, so exact duplicates add no search cost."""
    if not 0 <= max_distance <= FINGERPRINT_BYTES - 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BYTES - 2}")
    rows = materialize_as_parquet(
        documents.select(
            _row_key().alias("identity"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = materialize_as_parquet(
        rows.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), count("*").alias("copies")
        )
    )
    # Use three-byte blocking keys once there are so many fingerprints that every two-byte key would be hot.
    key_bytes = 2 if fingerprints.count() <= BLOCK_SIZE * 256**2 else 3
    edges = find_similarity_edges(
        fingerprints,
        max_distance,
        route_bytes=min(key_bytes, FINGERPRINT_BYTES - max_distance - 1),
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("parent", "fingerprint")
    )
    classes = materialize_as_parquet(with_roots.drop("parent"))
    representatives = classes.groupBy("root").agg(
        F.min("first").alias("first"),
        count("*").alias("classes"),
        F.sum("copies").alias("component_size"),
    )
    return _DuplicateGroups(
        rows, classes.drop("first"), materialize_as_parquet(representatives)
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (its ``simhash``), ``component_id`` and ``component_size`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the row's connected component. The search has no false negatives. Texts are read once and never
    shuffled.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Long texts are not truncated.
    Duplicate rows are preserved. A row with a null id is matched by its text, and ``component_id`` is null only if all
    ids in the component are null. Other columns are ignored, and empty input returns an empty result.
    """
    groups = _find_duplicate_groups(documents, shingle_words, max_distance)
    joined = skew_aware_left_join(
        groups.classes, groups.leaders, "root", "classes", col("fingerprint")
    )
    components = joined.select(
        "fingerprint",
        "copies",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )
    rows = groups.rows.select("identity.doc_id", "fingerprint")
    return skew_aware_left_join(
        rows, materialize_as_parquet(components), "fingerprint", "copies", col("doc_id")
    ).drop("copies")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest ``doc_id`` in each of the ``near_duplicate_groups``.

    Null ids sort last, and ties on the id are broken deterministically. All input columns are preserved regardless
    of name.
    """
    representatives = _find_duplicate_groups(
        documents, shingle_words, max_distance
    ).leaders
    # Cast the join key to string so both sides have the same type and the window and join share a single shuffle.
    keys_to_keep = representatives.select(col("first").cast("string").alias("identity"))
    rows = documents.select(
        _row_key().cast("string").alias("identity"), struct("*").alias("row")
    )
    dedup_window = Window.partitionBy("identity").orderBy(
        col("row").dropFields("text").cast("string")
    )
    deduplicated = rows.withColumn("repeat", row_number().over(dedup_window)).filter(
        "repeat = 1"
    )
    return deduplicated.join(keys_to_keep, "identity", "left_semi").select("row.*")
