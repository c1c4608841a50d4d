"""Adaptive prefix filtering for shingle sets (Wang, Li and Feng, 2012).

Shingles are sorted by ascending document frequency. If two sets share ``overlap`` shingles, their
prefixes of length ``size - overlap + matches`` share at least ``matches``. Longer prefixes cost more
to compare but produce fewer false positives, so the prefix length is optimized per document.

Computing document frequencies requires shuffling the shingles of the whole corpus. They are packed
into about five bytes each, and only those that occur in multiple documents are shuffled back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from tidetable.llm.arrays import (
    counts_to_bounds,
    distinct_per_run,
    map_chunks,
    concat_ranges,
    run_bounds,
    slice_by_bytes,
)
from tidetable.llm.words import LOWERCASE_TABLE, Words, mix64
from tidetable.session import get_shuffle_partitions

PREFIX_SCHEMA = "doc_id long, size long, unshared long, matches long, tokens array<long>, frequencies array<long>"
PACKED_SCHEMA = "bucket long, records binary"

SHINGLES_PER_BUCKET = 1_000_000
SHINGLING_CHUNK_BYTES = 4 << 20

# Shingles that are frequent in a document sample skip exact counting to avoid bucket skew.
SAMPLE_ONE_IN = 256
HOT_TOKEN_SAMPLE_THRESHOLD = 4
MAX_HOT_TOKENS = 1_000_000

# Fetching and comparing one prefix token costs about as much as verifying this many shingles.
TOKEN_COST = 4

OCCURRENCE_DTYPE = np.dtype([("rest", "<u4"), ("doc_id", "<i8")])
SHARED_SHINGLE_DTYPE = np.dtype(
    [("token", "<i8"), ("frequency", "<i8"), ("doc_id", "<i8")]
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for Jaccard similarity over shingles of ``shingle_words`` words.

    Texts are similar if their Jaccard similarity is at least ``percent`` percent. Words are split on
    ASCII whitespace, and ASCII letters are lowercased. A prefix may require up to ``max_matches``
    shared shingles, which affects performance but not the result.
    """

    shingle_words: int = 5
    percent: int = 75
    max_matches: int = 6

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0 and 0 < self.percent <= 100 and self.max_matches > 0
        ):
            raise ValueError(
                "Words and matches must be positive, and percent from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text bounds."""
        parts = [
            distinct_per_run(
                *Words.of(texts[text_slice], LOWERCASE_TABLE).shingles(
                    self.shingle_words
                )
            )
            for text_slice in slice_by_bytes(texts)
        ]
        sizes = np.concatenate([np.diff(bounds) for _, bounds in parts])
        return np.concatenate([hashes for hashes, _ in parts]), counts_to_bounds(sizes)


def fingerprint_shingle_sets(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the ``size`` and cryptographic ``fingerprint`` of each document's shingle set."""

    def fingerprint_chunk(chunk: pa.RecordBatch) -> list:
        hashes, bounds = similarity.sets(chunk["text"])
        fingerprints = [
            blake2b(shingles, digest_size=16).digest()
            for shingles in np.split(hashes, bounds[1:-1])
        ]
        return [chunk["doc_id"], np.diff(bounds), fingerprints]

    return map_chunks(
        texts, fingerprint_chunk, "doc_id long, size long, fingerprint binary"
    )


def build_adaptive_prefixes(
    texts: DataFrame, sizes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build a prefix for each document with enough shared shingles to reach the similarity threshold.

    Shingles unique to a document sort first and are stored only as the ``unshared`` count. The rest
    are returned as ``tokens`` (truncated hashes) with their document ``frequencies``. Collisions from
    truncation can add false positives but never false negatives. ``sizes`` provides the shingle set
    ``size`` for each ``doc_id`` in ``texts``.
    """
    n_shingles = sizes.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(
        2 * get_shuffle_partitions(texts.sparkSession),
        -(-n_shingles // SHINGLES_PER_BUCKET),
    )
    counter = _ShingleCounter(similarity, n_buckets, texts)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "bucket", pa.array(counter.document_buckets(batch["doc_id"].to_numpy()))
            )

    def build_prefixes(shared: pa.Table, documents: pa.Table) -> pa.Table:
        return _prefixes(
            _unpack_records(shared, SHARED_SHINGLE_DTYPE),
            documents.sort_by("doc_id"),
            similarity,
        )

    occurrences = map_chunks(
        texts, counter.sightings, PACKED_SCHEMA, max_bytes=SHINGLING_CHUNK_BYTES
    )
    shared = occurrences.groupBy("bucket").applyInArrow(
        lambda bucket: counter.shared(bucket), PACKED_SCHEMA
    )
    documents = sizes.select("doc_id", "size").mapInArrow(
        assign_buckets, "doc_id long, size long, bucket long"
    )
    return (
        shared.groupBy("bucket")
        .cogroup(documents.groupBy("bucket"))
        .applyInArrow(build_prefixes, PREFIX_SCHEMA)
    )


class _ShingleCounter:
    """Buckets shingles by hash, counts document frequencies, and regroups shared shingles by document."""

    def __init__(
        self, similarity: SimilaritySettings, n_buckets: int, texts: DataFrame
    ) -> None:
        self._similarity = similarity
        self._n_buckets = n_buckets
        sample = texts.filter(pmod(xxhash64("doc_id"), lit(SAMPLE_ONE_IN)) == 0)
        counts = (
            map_chunks(sample, lambda chunk: self._tokens(chunk)[:1], "token long")
            .groupBy("token")
            .count()
        )
        hot_tokens = counts.filter(col("count") >= HOT_TOKEN_SAMPLE_THRESHOLD).orderBy(
            desc("count"), "token"
        )
        hot_tokens = hot_tokens.limit(MAX_HOT_TOKENS).toArrow().sort_by("token")
        self._hot_tokens = np.append(-1, hot_tokens["token"].to_numpy())
        self._hot_frequencies = np.append(
            0, hot_tokens["count"].to_numpy() * SAMPLE_ONE_IN
        )

    def document_buckets(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the bucket in which each document's prefix is computed."""
        return (mix64(doc_ids) % self._n_buckets).view(np.int64)

    def sightings(self, chunk: pa.RecordBatch) -> list:
        """Pack shingle occurrences by bucket. Hot shingles use negative buckets keyed by document."""
        tokens, doc_ids = self._tokens(chunk)
        frequencies = self._estimated_frequencies(tokens)
        hot = np.flatnonzero(frequencies)
        cold = np.flatnonzero(frequencies == 0)
        cold_records = _pack_records(
            tokens[cold] >> 32, OCCURRENCE_DTYPE, tokens[cold], doc_ids[cold]
        )
        hot_records = self._replies(tokens[hot], frequencies[hot], doc_ids[hot])
        return [
            np.concatenate([cold_records[0], ~hot_records[0]]),
            cold_records[1] + hot_records[1],
        ]

    def shared(self, occurrences: pa.Table) -> pa.Table:
        """Return a bucket's shingles that occur in multiple documents, regrouped by document bucket."""
        bucket = occurrences["bucket"][0].as_py()
        if bucket < 0:
            return pa.table(
                {
                    "bucket": np.full(len(occurrences), ~bucket),
                    "records": occurrences["records"],
                }
            )
        records = _unpack_records(occurrences, OCCURRENCE_DTYPE)
        sorted_keys = np.sort(
            records["rest"].astype(np.uint64) << 32
            | np.arange(len(records), dtype=np.uint64)
        )
        bounds = run_bounds(sorted_keys >> 32)
        shared_runs = np.flatnonzero(np.diff(bounds) > 1)
        frequencies = bounds[shared_runs + 1] - bounds[shared_runs]
        records = records[
            sorted_keys[concat_ranges(bounds[shared_runs], frequencies)].astype(
                np.uint32
            )
        ]
        tokens = records["rest"].astype(np.int64) | bucket << 32
        buckets, packed = self._replies(
            tokens, np.repeat(frequencies, frequencies), records["doc_id"]
        )
        return pa.table({"bucket": buckets, "records": pa.array(packed, pa.binary())})

    def _tokens(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's token (its bucket followed by the low 32 hash bits) and document ID."""
        hashes, bounds = self._similarity.sets(chunk["text"])
        tokens = ((hashes >> 32) * self._n_buckets >> 32 << 32) | hashes.astype(
            np.uint32
        )
        return tokens.view(np.int64), np.repeat(
            chunk["doc_id"].to_numpy(), np.diff(bounds)
        )

    def _estimated_frequencies(self, tokens: np.ndarray) -> np.ndarray:
        """Return the estimated document frequency for hot tokens and 0 for all others."""
        hot_filter = np.zeros(1 << 22, bool)
        hot_filter[self._hot_tokens & len(hot_filter) - 1] = True
        candidates = np.flatnonzero(hot_filter[tokens & len(hot_filter) - 1])
        indices = (
            np.searchsorted(self._hot_tokens, tokens[candidates], side="right") - 1
        )
        frequencies = np.zeros(len(tokens), np.int64)
        frequencies[candidates] = self._hot_frequencies[indices] * (
            self._hot_tokens[indices] == tokens[candidates]
        )
        return frequencies

    def _replies(
        self, tokens: np.ndarray, frequencies: np.ndarray, doc_ids: np.ndarray
    ) -> tuple:
        return _pack_records(
            self.document_buckets(doc_ids),
            SHARED_SHINGLE_DTYPE,
            tokens,
            frequencies,
            doc_ids,
        )


def _pack_records(
    buckets: np.ndarray, layout: np.dtype, *fields: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Serialize records by bucket, transposing them into byte planes for better compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    records = np.empty(len(order), layout)
    for name, values in zip(layout.names, fields):
        records[name] = values[order]
    bounds = run_bounds(buckets[order])
    bucket_blocks = np.split(
        records.view(np.uint8).reshape(-1, layout.itemsize), bounds[1:]
    )[:-1]
    return buckets[order[bounds[:-1]]], [block.T.tobytes() for block in bucket_blocks]


def _unpack_records(table: pa.Table, layout: np.dtype) -> np.ndarray:
    buffers = [b"", *table["records"].to_pylist()]
    byte_planes = [
        np.frombuffer(buffer, np.uint8).reshape(layout.itemsize, -1)
        for buffer in buffers
    ]
    return np.hstack(byte_planes).T.copy().reshape(-1).view(layout)


def _prefixes(
    shared: np.ndarray, documents: pa.Table, similarity: SimilaritySettings
) -> pa.Table:
    """Build prefixes for a group of documents, given all of their shared shingles."""
    doc_ids, n_shared = np.unique(shared["doc_id"], return_counts=True)
    sizes = documents["size"].to_numpy()[
        np.searchsorted(documents["doc_id"].to_numpy(), doc_ids)
    ]
    min_overlap = -(-similarity.percent * sizes // 100)
    is_candidate = n_shared >= min_overlap
    shared = shared[is_candidate[np.searchsorted(doc_ids, shared["doc_id"])]]
    shared = shared[
        np.lexsort((shared["token"], shared["frequency"], shared["doc_id"]))
    ]
    sizes = sizes[is_candidate]
    n_shared = n_shared[is_candidate]
    min_overlap = min_overlap[is_candidate]

    starts = counts_to_bounds(n_shared)[:-1]
    min_lengths = n_shared - min_overlap + 1
    max_matches = np.minimum(min_overlap, similarity.max_matches)
    matches = choose_required_matches(
        shared["frequency"], starts, starts + min_lengths, sizes, max_matches
    )
    lengths = min_lengths + matches - 1
    prefix_indices = concat_ranges(starts, lengths)
    return pa.table(
        {
            "doc_id": doc_ids[is_candidate],
            "size": sizes,
            "unshared": sizes - n_shared,
            "matches": matches,
            "tokens": pa.ListArray.from_arrays(
                counts_to_bounds(lengths), shared["token"][prefix_indices]
            ),
            "frequencies": pa.ListArray.from_arrays(
                counts_to_bounds(lengths), shared["frequency"][prefix_indices]
            ),
        }
    )


def choose_required_matches(
    frequencies: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    sizes: np.ndarray,
    max_matches: np.ndarray,
) -> np.ndarray:
    """Choose the required match count that minimizes each document's estimated cost.

    ``starts`` and ``ends`` delimit each document's shortest prefix. The candidate count is estimated
    from the other documents that contain a token in that prefix. Each additional token costs one
    comparison per candidate, but avoids verifying candidates that lack it. More frequent tokens
    prune fewer candidates.
    """
    cumulative_candidates = counts_to_bounds(frequencies - 1)
    n_candidates = (cumulative_candidates[ends] - cumulative_candidates[starts])[
        :, None
    ]
    n_extra = np.arange(max_matches.max(initial=1))
    extra_freqs = frequencies[
        np.minimum(ends[:, None] + n_extra - 1, len(frequencies) - 1)
    ]
    selectivity = np.cumprod(
        np.where(n_extra > 0, extra_freqs / (extra_freqs + n_candidates), 1), axis=1
    )
    costs = n_candidates * (TOKEN_COST * n_extra + selectivity * sizes[:, None])
    return (
        np.argmin(np.where(n_extra < max_matches[:, None], costs, np.inf), axis=1) + 1
    )
