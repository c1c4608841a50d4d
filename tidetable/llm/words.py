"""Vectorized word splitting and hashing for chunks of texts, avoiding a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidetable.llm.arrays import counts_to_bounds, from_binary, concat_ranges

SPACE, NEWLINE = b" \n"

# Translation tables map each byte to its normalized form, and word separators to a space.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = WHITESPACE_TABLE.lower()
STRIP_PUNCTUATION_TABLE = bytes(
    SPACE if chr(byte) in string.punctuation else byte for byte in LOWERCASE_TABLE
)

LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    values += 0x9E3779B97F4A7C15
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def read_leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to the first eight bytes of each span as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return sliding_view[starts] & LEADING_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's full contents."""
    hashes = mix64(read_leading_bytes(data, starts, lengths))
    long_spans = np.flatnonzero(lengths > 8)
    n_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_blocks)
    block_offsets = 8 * concat_ranges(1, n_blocks)
    blocks = read_leading_bytes(
        data, starts[span_idx] + block_offsets, lengths[span_idx] - block_offsets
    )
    np.add.at(hashes, span_idx, mix64(blocks ^ mix64(block_offsets)))
    return mix64(hashes + lengths.astype(np.uint64))


def hash_values(column: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    data, bounds = from_binary(column)
    return hash_spans(data, bounds[:-1], np.diff(bounds))


@dataclass(frozen=True)
class Words:
    """The words of several texts, stored as spans of one buffer of newline-terminated texts.

    Text ``i`` starts at byte ``offsets[i]`` and word ``bounds[i]``. ``raw`` holds the original
    bytes, and ``data`` holds the bytes normalized by the translation table.
    """

    raw: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Normalize texts with a translation table and split them into words. A null text has no words."""
        raw, offsets = from_binary(texts)
        raw = np.insert(raw, offsets[1:], NEWLINE)
        offsets = offsets + np.arange(len(offsets))
        data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        edges = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = edges[::2].copy()
        return cls(
            raw,
            data,
            offsets,
            starts,
            edges[1::2] - starts,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, in order, and their per-text bounds.

        A text with fewer than ``width`` words yields one shingle of all its words, or none if it has no words.
        """
        n_shingles = np.where(
            self.counts > 0, np.maximum(self.counts - width + 1, 1), 0
        )
        padded_bounds = counts_to_bounds(n_shingles + width - 1)
        padded_hashes = np.zeros(padded_bounds[-1] + width, np.uint64)
        padded_hashes[concat_ranges(padded_bounds[:-1], self.counts)] = self.hashes()
        combined = np.zeros(padded_bounds[-1], np.uint64)
        for shift, factor in enumerate(mix64(np.arange(width)) | 1):
            combined += padded_hashes[shift : shift + len(combined)] * factor
        return mix64(
            combined[concat_ranges(padded_bounds[:-1], n_shingles)]
        ), counts_to_bounds(n_shingles)
