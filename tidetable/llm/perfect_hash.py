"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidetable.llm.words import mix64

KEYS_PER_BUCKET = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct 64-bit keys to slots 0 to n - 1 without collisions.

    Unknown keys map to an arbitrary slot. Each bucket stores a pilot value: a positive pilot is the
    seed that hashes the bucket's keys to free slots, and a negative pilot is the bitwise complement
    of the slot assigned to a single-key bucket.
    """

    pilots: np.ndarray
    size: int

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash, largest buckets first, trying each seed on all pending buckets of that size."""
        size = len(keys)
        if size == 0 or len(np.unique(keys)) < size:
            raise ValueError("A perfect hash needs distinct keys, and at least one")
        pilots = np.zeros(-(-size // KEYS_PER_BUCKET), np.int64)
        buckets = (keys % len(pilots)).astype(np.int64)
        bucket_sizes = np.bincount(buckets)[buckets]
        occupied = np.zeros(size, bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == bucket_size)
            seed = 0
            while len(pending):
                seed += 1
                pilots[buckets[pending]] = seed
                slots = _hash_to_slots(keys[pending], pilots[buckets[pending]], size)
                collisions = occupied[slots] | (np.bincount(slots)[slots] > 1)
                failed = np.isin(buckets[pending], buckets[pending[collisions]])
                occupied[slots[~failed]] = True
                pending = pending[failed]
        pilots[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
        return cls(pilots, size)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot index for each key."""
        pilots = self.pilots[keys % len(self.pilots)]
        return np.where(pilots < 0, ~pilots, _hash_to_slots(keys, pilots, self.size))


def _hash_to_slots(keys: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return (mix64(keys ^ mix64(seeds)) % size).astype(np.int64)
