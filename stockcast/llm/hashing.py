"""Vectorised hashing of values and substrings. All arithmetic wraps around at 64 bits."""

from __future__ import annotations

import numpy as np

from stockcast.llm.texts import TextBatch, is_white_space

# 2**64 divided by the golden ratio. It is odd, and therefore invertible modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)

# Classifies each byte as whitespace (0), part of a word (1) or punctuation (2). Non-ASCII bytes count as letters.
_BYTE_KINDS = np.array(
    [1 if byte > 0x7F or chr(byte).isalnum() else 2 for byte in range(256)], np.uint8
)
_BYTE_KINDS[is_white_space(np.arange(256))] = 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute the Karp-Rabin hash of each span of ``symbols`` from a single prefix sum. Spans may overlap."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(
        (symbols + np.uint64(1)) * _powers(BASE, len(symbols)), out=prefix_sums[1:]
    )
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * _powers(_INVERSE, len(prefix_sums))[starts]
    )


def term_hashes(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word and punctuation run, ignoring ASCII case, and return the hashes with each text's offset."""
    terms, offsets = texts.lower().runs(_BYTE_KINDS[texts.data])
    hashes = [
        span_hashes(batch.data, batch.offsets[:-1], batch.offsets[1:])
        for batch in terms.batches()
    ]
    return np.concatenate([np.empty(0, np.uint64), *hashes]), offsets
