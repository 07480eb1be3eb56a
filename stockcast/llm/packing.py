"""Build padded training batches using length buckets chosen to minimize padding."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    pmod,
    row_number,
    rpad,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from stockcast.llm.columns import Batches, map_batches, to_text
from stockcast.llm.texts import (
    TextBatch,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from stockcast.llm.tokenization import (
    WordEncoder,
    append_id,
    pack_ids,
    broadcast_tokenizer,
)
from stockcast.runtime import collect_bounded, materialize_as_parquet


def optimal_buckets(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Return up to ``buckets`` padded lengths that minimize total padding, given a histogram in ascending order.

    Uses dynamic programming: ``cost[k, j]`` is the minimum padded size of the first ``j`` lengths in up to ``k``
    buckets. It minimizes, over the last bucket's start, that bucket's padded size plus the cost of the prefix.
    """
    cumulative_counts = lengths_to_offsets(counts).astype(np.float64)
    cost = np.full((buckets + 1, len(cumulative_counts)), np.inf)
    cost[:, 0] = 0
    starts = np.zeros(cost.shape, np.int64)
    for end, length in enumerate(lengths, 1):
        candidate_costs = (
            cost[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * length
        )
        starts[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)
    boundary_indices, end = [], len(lengths)
    while end:
        boundary_indices.append(end - 1)
        end = starts[buckets - len(boundary_indices) + 1, end]
    return lengths[boundary_indices[::-1]]


def _split_into_sequences(
    documents: DataFrame,
    get_encoder: Callable[[], WordEncoder],
    max_length: int,
    end_id: int,
) -> DataFrame:
    """Tokenize each document and split its ids into sequences of ``max_length`` plus any remainder."""

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            ids, offsets = append_id(
                *get_encoder().encode(TextBatch.of(batch["text"])), end_id
            )
            n_chunks = -(-np.diff(offsets) // max_length)
            rows = offsets_to_segment_ids(lengths_to_offsets(n_chunks))
            starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * max_length
            bounds = np.append(offsets[rows] + starts, len(ids))
            metadata = {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
                "length": np.diff(bounds),
            }
            yield pa.record_batch(
                {
                    **metadata,
                    "ids": pack_ids(ids, bounds, get_encoder().id_bytes(end_id)),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), to_text().alias("text"))
    return map_batches(
        texts, tokenize_and_split, "doc_id long, start long, length long, ids binary"
    )


def pack_batches(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 2048,
    token_budget: int = 16_384,
    buckets: int = 16,
    batches_per_lane: int = 128,
) -> DataFrame:
    """Return one row per batch of sequences, padded with ``end_id`` to their bucket's length.

    A batch is keyed by ``bucket``, ``lane`` and ``batch``, and never exceeds ``token_budget`` including padding.
    It has ``padded_length``, ``n_tokens``, ``n_padding``, and the per-sequence arrays ``doc_ids``, ``starts``
    (offsets within the document), ``lengths`` and ``token_ids`` (little-endian, ``id_bytes`` per id).

    Token ids are materialized while the buckets are chosen from the length histogram, then shuffled once. To avoid
    skew on common lengths, each bucket is hash-partitioned into lanes of about ``batches_per_lane`` batches.
    Only the last batch in a lane can be partial, and the result is independent of input partitioning.

    ``end_id`` is appended to every document, so a null or empty text yields only that token. Long documents are
    split into sequences of ``max_length`` plus a remainder, without truncation. Duplicate rows and rows with null
    ids are all packed, other columns are ignored, and empty input produces no batches.
    """
    if not 0 < max_length <= token_budget or min(buckets, batches_per_lane) < 1:
        raise ValueError(
            "max_length must be from 1 to token_budget, and buckets and batches_per_lane at least 1"
        )
    get_encoder = broadcast_tokenizer(
        documents.sparkSession, tokenizer_path, WordEncoder
    )
    sequences = materialize_as_parquet(
        _split_into_sequences(documents, get_encoder, max_length, end_id)
    )
    histogram = collect_bounded(
        sequences.groupBy("length").count(), max_length, "sequence lengths"
    )
    lengths, counts = np.array(sorted(histogram) or [(max_length, 0)], np.int64).T

    boundaries = optimal_buckets(lengths, counts, buckets)
    batch_sizes = token_budget // boundaries
    sequence_counts = np.bincount(np.searchsorted(boundaries, lengths), counts)
    lane_counts = np.maximum(
        np.ceil(sequence_counts / (batch_sizes * batches_per_lane)), 1
    ).astype(np.int64)
    padded_length, batch_size, lane_count = (
        lit(values)[col("bucket")] for values in (boundaries, batch_sizes, lane_counts)
    )

    bucket = size(F.filter(lit(boundaries), lambda boundary: boundary < col("length")))
    bucketed = sequences.withColumns(
        {"bucket": bucket, "draw": xxhash64("doc_id", "start", "ids")}
    )
    salted = bucketed.withColumn("lane", pmod("draw", lane_count))
    ranked = salted.withColumn(
        "place",
        row_number().over(Window.partitionBy("bucket", "lane").orderBy("draw")) - 1,
    )
    batches = ranked.groupBy(
        "bucket", "lane", floor(col("place") / batch_size).alias("batch")
    ).agg(
        F.sum("length").alias("n_tokens"),
        sort_array(
            collect_list(struct("place", "doc_id", "start", "length", "ids"))
        ).alias("rows"),
    )
    id_bytes = get_encoder().id_bytes(end_id)
    padded_bytes = (padded_length * id_bytes).cast("int")
    padding = lit(end_id.to_bytes(id_bytes, "little"))
    return batches.select(
        *["bucket", "lane", "batch"],
        padded_length.alias("padded_length"),
        "n_tokens",
        (size("rows") * padded_length - col("n_tokens")).alias("n_padding"),
        *[
            col("rows")[name].alias(f"{name}s")
            for name in ("doc_id", "start", "length")
        ],
        lit(id_bytes).alias("id_bytes"),
        transform("rows.ids", lambda ids: rpad(ids, padded_bytes, padding)).alias(
            "token_ids"
        ),
    )
