"""Batches of texts stored as one contiguous byte array for vectorized processing with NumPy."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Target bytes of text that a task processes per batch. Intermediate arrays are tens of times larger.
BATCH_BYTES = 1 << 20

SPACE = 0x20


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` within each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def balanced_slices(sizes: np.ndarray, target: int = BATCH_BYTES) -> list[slice]:
    """Split a sequence into slices of roughly equal total size. No slice exceeds ``target`` by more than one item."""
    offsets = lengths_to_offsets(sizes)
    split_points = np.linspace(
        0, offsets[-1], max(math.ceil(offsets[-1] / target), 1), endpoint=False
    )
    bounds = np.union1d(np.searchsorted(offsets, split_points), [len(sizes)])
    return [slice(start, stop) for start, stop in pairwise(bounds.tolist())]


@dataclass(frozen=True)
class TextBatch:
    """A batch of UTF-8 texts or arbitrary byte strings, where item ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | list[str]) -> TextBatch:
        """Create a view over string or binary values, treating nulls as empty."""
        array = (
            values
            if isinstance(values, pa.Array)
            else pa.array(values, pa.large_string())
        )
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> TextBatch:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return TextBatch(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def batches(self, target: int = BATCH_BYTES) -> Iterator[TextBatch]:
        """Split into sub-batches of roughly equal byte size, preserving order."""
        return (self[rows] for rows in balanced_slices(self.sizes, target))

    def binaries(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def strings(self) -> pa.LargeStringArray:
        return self.binaries().view(pa.large_string())

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def cut(self, positions: np.ndarray) -> tuple[TextBatch, np.ndarray]:
        """Split at ``positions`` and text boundaries. Return the non-empty segments and per-text offsets into them."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[positions] = is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return TextBatch(self.data, bounds), np.searchsorted(bounds, self.offsets)

    def runs(self, byte_classes: np.ndarray) -> tuple[TextBatch, np.ndarray]:
        """Return the maximal runs of same-class bytes, excluding class 0, and per-text offsets into them."""
        segments, offsets = self.cut(
            np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        )
        keep_mask = byte_classes[segments.offsets[:-1]] != 0
        return (
            TextBatch(
                self.data[byte_classes != 0],
                lengths_to_offsets(segments.sizes[keep_mask]),
            ),
            lengths_to_offsets(keep_mask)[offsets],
        )

    def words(self) -> tuple[TextBatch, np.ndarray]:
        """Split on whitespace. Return the words and per-text offsets into them."""
        return self.runs(~is_white_space(self.data))

    def lower(self) -> TextBatch:
        """Return the texts with ASCII letters lowercased."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )
