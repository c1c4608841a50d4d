"""Feature extraction for the content and metadata views of a document, quantized to uint8."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tidetable.llm.arrays import distinct_per_run, run_indices
from tidetable.llm.words import WHITESPACE_TABLE, Words, hash_values, mix64

FEATURE_SCALE = 255

WORD_BUCKETS, ENDING_BUCKETS = 160, 62
SOURCE_BUCKETS, LANGUAGE_BUCKETS = 32, 8

BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
    " ",
    "\n",
]
BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, chars in enumerate(BYTE_CLASSES) if chr(byte) in chars),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)

# Knots for piecewise-linear encoding, which lets a linear model learn a separate slope per interval.
RATIO_KNOTS = np.array([0, 0.01, 0.03, 0.06, 0.12, 0.25, 0.5])
DIVERSITY_KNOTS = np.array([0, 0.1, 0.2, 0.3, 0.45, 0.7, 1])
SIZE_KNOTS = np.array([0, 64, 256, 1024, 4096, 16_384, 65_536])

N_CONTENT_FEATURES = 2 + WORD_BUCKETS + ENDING_BUCKETS
N_METADATA_FEATURES = (
    1
    + SOURCE_BUCKETS
    + LANGUAGE_BUCKETS
    + (len(BYTE_CLASSES) + 2) * (len(RATIO_KNOTS) - 1)
)
N_FEATURES = N_CONTENT_FEATURES + N_METADATA_FEATURES
VIEWS = (slice(0, N_CONTENT_FEATURES), slice(N_CONTENT_FEATURES, N_FEATURES))


def extract_features(
    texts: pa.Array, sources: pa.Array, languages: pa.Array
) -> np.ndarray:
    """Return one feature vector per document, with values from 0 to ``FEATURE_SCALE``.

    Each view in ``VIEWS`` starts with a constant intercept feature.
    """
    words = Words.of(texts, WHITESPACE_TABLE)
    hashes = words.hashes()
    intercept = np.ones((len(texts), 1))
    columns = [
        intercept,
        *_extract_content_features(words, hashes),
        intercept,
        *_metadata(words, hashes, sources, languages),
    ]
    return np.rint(FEATURE_SCALE * np.hstack(columns)).astype(np.uint8)


def _extract_content_features(words: Words, hashes: np.ndarray) -> list[np.ndarray]:
    """Return square-root frequencies of hashed words and their final bytes.

    Consecutive repeats of a word are counted in a dedicated bucket.
    """
    doc_indices = run_indices(words.counts)
    n_words = np.maximum(words.counts, 1)[:, None]

    def compute_sqrt_frequencies(buckets: np.ndarray, n_buckets: int) -> np.ndarray:
        counts = np.bincount(
            doc_indices * n_buckets + buckets, minlength=len(n_words) * n_buckets
        )
        return np.sqrt(counts.reshape(-1, n_buckets) / n_words)

    buckets = (hashes % WORD_BUCKETS).astype(np.int64)
    buckets[1:][
        (hashes[1:] == hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    ] = WORD_BUCKETS
    byte_to_bucket = (mix64(np.arange(256)) % ENDING_BUCKETS).astype(np.int64)
    endings = byte_to_bucket[words.data[words.starts + words.lengths - 1]]
    return [
        compute_sqrt_frequencies(buckets, WORD_BUCKETS + 1),
        compute_sqrt_frequencies(endings, ENDING_BUCKETS),
    ]


def _metadata(
    words: Words, hashes: np.ndarray, sources: pa.Array, languages: pa.Array
) -> list[np.ndarray]:
    """Encode source, language, size, lexical diversity and byte class ratios, but not the words themselves."""
    sizes = np.diff(words.offsets)
    byte_classes = np.frombuffer(words.raw.tobytes().translate(BYTE_TO_CLASS), np.uint8)
    lexical_diversity = (np.diff(distinct_per_run(hashes, words.bounds)[1]) + 1) / (
        words.counts + 1
    )
    return [
        np.eye(SOURCE_BUCKETS)[hash_values(sources) % SOURCE_BUCKETS],
        np.eye(LANGUAGE_BUCKETS)[hash_values(languages) % LANGUAGE_BUCKETS],
        _encode_piecewise_linear(sizes, SIZE_KNOTS),
        _encode_piecewise_linear(lexical_diversity, DIVERSITY_KNOTS),
        *[
            _encode_piecewise_linear(
                words.count_bytes(byte_classes == class_id) / sizes, RATIO_KNOTS
            )
            for class_id in range(len(BYTE_CLASSES))
        ],
    ]


def _encode_piecewise_linear(values: np.ndarray, knots: np.ndarray) -> np.ndarray:
    return np.clip((values[:, None] - knots[:-1]) / np.diff(knots), 0, 1)
