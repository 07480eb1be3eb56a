"""Exact token counting over batches balanced by byte size. Python workers return only the counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length
from sentencepiece import SentencePieceProcessor

from stockcast.llm.columns import map_texts, to_text
from stockcast.llm.texts import TextBatch, balanced_slices, segment_sums
from stockcast.llm.tokenization import (
    SEGMENT_BYTES,
    WordEncoder,
    broadcast_tokenizer,
    split_long,
)


class _LibraryCounter:
    """Token counter that matches the Hugging Face ``tokenizers`` library."""

    def __init__(self, definition: bytes) -> None:
        self._encoder = WordEncoder(definition)

    def count(self, segments: TextBatch, is_continuation: np.ndarray) -> np.ndarray:
        return self._encoder.count(segments)


class _SentencePieceCounter:
    """Token counter that matches SentencePiece.

    SentencePiece adds a dummy prefix at the start of each input, so continuation segments are encoded after a
    placeholder word whose token count is then subtracted.
    """

    def __init__(self, definition: bytes) -> None:
        self._library = SentencePieceProcessor(model_proto=definition)

    def count(self, segments: TextBatch, is_continuation: np.ndarray) -> np.ndarray:
        texts = [
            "a" + text if needs_prefix else text
            for text, needs_prefix in zip(
                segments.strings().to_pylist(), is_continuation
            )
        ]
        prefix_count, *counts = map(
            len, self._library.encode(["a", *texts], num_threads=1)
        )
        return np.array(counts, np.int64) - prefix_count * is_continuation


def token_count(
    spark: SparkSession,
    text: Column,
    tokenizer_path: str,
    segment_bytes: int = SEGMENT_BYTES,
) -> Column:
    """Count the tokens in ``text`` using a tokenizers ``.json`` or SentencePiece ``.model`` file."""
    counter_cls = (
        _SentencePieceCounter if tokenizer_path.endswith(".model") else _LibraryCounter
    )
    get_counter = broadcast_tokenizer(spark, tokenizer_path, counter_cls)

    def count_batch(texts: TextBatch) -> pa.Array:
        segments, offsets = split_long(texts, segment_bytes)
        is_continuation = np.isin(np.arange(len(segments)), offsets, invert=True)
        counts = np.zeros(len(segments), np.int64)
        for rows in balanced_slices(segments.sizes):
            counts[rows] = get_counter().count(segments[rows], is_continuation[rows])
        return pa.array(segment_sums(counts, offsets))

    return map_texts(to_text(text), count_batch, "long")


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    limit: int = 512,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each row, without a shuffle.

    BOS and EOS tokens are not added, and special tokens within a text are handled as in the tokenizer's library.
    Null and empty texts have 0 tokens. Texts longer than ``segment_bytes`` are counted in full, in segments split
    at guaranteed token boundaries. Duplicate rows and null ids are preserved, other columns are ignored,
    and empty input returns an empty result.
    """
    token_counts = documents.select(
        "doc_id",
        octet_length(to_text()).cast("long").alias("n_bytes"),
        token_count(
            documents.sparkSession, col("text"), tokenizer_path, segment_bytes
        ).alias("n_tokens"),
    )
    return token_counts.withColumn("over_limit", col("n_tokens") > limit)
