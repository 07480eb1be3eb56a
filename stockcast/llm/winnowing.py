"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each k-gram of ``gram_size`` code points is hashed, and the minimum of each sliding window of ``window_size`` hashes
is selected, taking the rightmost on ties. Two texts that share ``gram_size + window_size - 1`` consecutive code
points therefore share a selected hash, while matches shorter than ``gram_size`` are ignored. About
``2 / (window_size + 1)`` of the hashes are selected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    lit,
    size,
    try_divide,
)

from stockcast.llm.columns import map_texts, to_text
from stockcast.llm.hashing import span_hashes
from stockcast.llm.texts import TextBatch, lengths_to_offsets

# These defaults guarantee that shared passages of at least 50 code points are detected.
GRAM = 20
WINDOW = 31
# Number of windows processed per chunk of a long text.
STRETCH = 1 << 16


def rightmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of each window's rightmost minimum, in order.

    The window width doubles on each iteration until it reaches ``window_size``.
    """
    minima = hashes
    indices = np.arange(len(hashes), dtype=np.int32)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        left, right = minima[:-step], minima[step:]
        indices = indices[:-step] + (right <= left) * (indices[step:] - indices[:-step])
        minima = np.minimum(left, right)
        width = width + step
    return indices[np.append(True, indices[1:] != indices[:-1])]


def winnow(
    text: str, gram_size: int = GRAM, window_size: int = WINDOW
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's selected hashes and their positions. The k-gram and window sizes shrink to fit short texts."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    gram_size = min(gram_size, len(code_points))
    window_size = min(window_size, len(code_points) - gram_size + 1)
    overlap = gram_size + window_size - 2
    hashes = [np.empty(0, np.uint64)]
    positions = [np.empty(0, np.int32)]
    last_position = -1
    for start in range(0, len(code_points) - overlap if text else 0, STRETCH):
        gram_hashes = span_hashes(
            code_points[start : start + STRETCH + overlap],
            slice(None, -gram_size),
            slice(gram_size, None),
        )
        indices = rightmost_minima(gram_hashes, window_size)
        new_indices = indices[start + indices > last_position]
        last_position = start + indices[-1]
        hashes.append(gram_hashes[new_indices])
        positions.append(start + new_indices)
    return np.concatenate(hashes), np.concatenate(positions)


def fingerprint(
    text: Column | str, gram_size: int = GRAM, window_size: int = WINDOW
) -> Column:
    """Return a struct of the selected ``hashes`` of ``text`` and their zero-based code point ``positions``."""
    if min(gram_size, window_size) < 1:
        raise ValueError("gram and window must be at least 1")

    def fingerprint_batch(texts: TextBatch) -> pa.Array:
        hashes, positions = zip(
            *(
                winnow(text, gram_size, window_size)
                for text in texts.strings().to_pylist()
            )
        )
        offsets = lengths_to_offsets(
            [len(text_hashes) for text_hashes in hashes]
        ).astype(np.int32)
        fields = [np.concatenate(hashes).view(np.int64), np.concatenate(positions)]
        list_arrays = [pa.ListArray.from_arrays(offsets, values) for values in fields]
        return pa.StructArray.from_arrays(list_arrays, ["hashes", "positions"])

    return map_texts(
        to_text(text),
        fingerprint_batch,
        "struct<hashes: array<long>, positions: array<int>>",
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1.0 if both texts are empty."""
    shared_count = size(array_intersect(left["hashes"], right["hashes"]))
    return coalesce(
        try_divide(shared_count, size(array_union(left["hashes"], right["hashes"]))),
        lit(1.0),
    )


def fingerprint_documents(
    documents: DataFrame, gram_size: int = GRAM, window_size: int = WINDOW
) -> DataFrame:
    """Return ``doc_id``, ``hashes`` and ``positions`` for each row, without a shuffle.

    The positions of matching hashes locate the passage two documents share. Null or empty texts have no hashes,
    all others have at least one, and long texts are not truncated. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input produces an empty result.
    """
    return documents.select(
        "doc_id", fingerprint("text", gram_size, window_size).alias("kept")
    ).select("doc_id", "kept.*")
