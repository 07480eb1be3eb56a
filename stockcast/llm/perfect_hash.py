"""Minimal perfect hashing using hash-and-displace: maps ``n`` keys to distinct slots from 0 to ``n - 1``.

Each key is a pair of independent 64-bit hashes and maps to one of ``n`` buckets, whose *pilot* determines the slot.
A non-negative pilot is a hash seed, while a negative pilot directly encodes the slot for a singleton bucket.
"""

from __future__ import annotations

import numpy as np

from stockcast.llm.hashing import BASE, mix64

# Over a third of the slots stay free during the pilot search, so distinct keys need at most a few hundred attempts.
MAX_PILOT = 1 << 14


def compute_buckets(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return each key's bucket, which is its index into the pilot table."""
    return (mix64(hashes) % np.uint64(size)).astype(np.int64)


def compute_slots(
    hashes: np.ndarray, fingerprints: np.ndarray, pilots: np.ndarray, size: int
) -> np.ndarray:
    """Return each key's slot, given its pilot. A key that was not indexed maps to another key's slot."""
    hashed_slots = mix64(
        hashes + mix64(fingerprints + pilots.astype(np.uint64) * np.uint64(BASE))
    ) % np.uint64(size)
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Find one pilot per bucket such that no two keys collide. The result is independent of key order.

    The largest buckets are placed first, and each candidate pilot is tested on all buckets of the same size at once.
    """
    size = len(hashes)
    buckets = compute_buckets(hashes, size)
    sorted_indices = np.lexsort((fingerprints, buckets))
    bucket_sizes = np.bincount(buckets)[buckets[sorted_indices]]
    pilots = np.zeros(size, np.int32)
    occupied = np.zeros(size, bool)
    slot_owners = np.zeros(size, np.int64)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = sorted_indices[bucket_sizes == bucket_size].reshape(-1, bucket_size)
        for pilot in range(MAX_PILOT):
            slots = compute_slots(
                hashes[pending], fingerprints[pending], np.array([pilot]), size
            )
            slot_owners[slots] = pending
            collision_free = (~occupied[slots] & (slot_owners[slots] == pending)).all(
                axis=1
            )
            occupied[slots[collision_free]] = True
            pilots[buckets[pending[collision_free, 0]]] = pilot
            pending = pending[~collision_free]
            if not len(pending):
                break
        else:
            raise ValueError("the keys are not distinct")
    pilots[buckets[sorted_indices[bucket_sizes == 1]]] = ~np.flatnonzero(~occupied)
    return pilots
