"""Byte-level BPE encoding and decoding with a two-tier lookup.

Most pre-tokens match a vocabulary entry exactly and are resolved by one vectorized minimal perfect
hash lookup per chunk. The rest fall back to byte-pair merging, lowest rank first. Merging uses a
heap over a linked list, so it stays O(n log n) even for multi-megabyte pre-tokens.
"""

from __future__ import annotations

import struct
from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidetable.llm.arrays import from_binary, map_chunks, to_binary
from tidetable.llm.corpus import text_or_empty
from tidetable.llm.perfect_hash import PerfectHash
from tidetable.llm.vocabulary import ID_TYPE, SPLIT_PATTERN
from tidetable.llm.words import hash_values

# Limits for the per-task cache of merge results for short pre-tokens.
MAX_CACHE_ENTRIES = 400_000
MAX_CACHED_PIECE_BYTES = 48


class BytePairCodec:
    """Batch BPE encoder and decoder whose merge ranks also serve as token IDs."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._remembered: dict[bytes, bytes] = {}

        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        keys = hash_values(pa.array(ranks.keys(), pa.binary()))
        self._hash = PerfectHash.of(keys)
        self._id_in_slot = np.empty(len(ranks), ID_TYPE)
        self._id_in_slot[self._hash.slots(keys)] = list(ranks.values())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs, resolving each distinct pre-token once per chunk."""
        pretokenized = pa.array(
            map(self._pattern.findall, texts.to_pylist()), pa.list_(pa.string())
        )
        pieces = pretokenized.flatten().dictionary_encode()
        ids = self._ids_of(pieces.dictionary.cast(pa.binary()))
        return _concat_runs(ids.take(pieces.indices), pretokenized.offsets.to_numpy())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """The bytes that each row's ids stand for. An id outside the vocabulary is an error."""
        ids, bounds = from_binary(packed_ids, ID_TYPE)
        tokens = self._tokens.take(pa.array(ids, mask=ids >= len(self._tokens)))
        if tokens.null_count:
            raise ValueError("There are ids outside the vocabulary")
        return _concat_runs(tokens, bounds)

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        candidate_ids = self._id_in_slot[self._hash.slots(hash_values(pieces))]
        is_miss = pc.not_equal(self._tokens.take(candidate_ids), pieces)
        get_cached = self._remembered.get
        merged_ids = [
            get_cached(piece) or self._merged(piece)
            for piece in pieces.filter(is_miss).to_pylist()
        ]
        packed_candidates = to_binary(candidate_ids, np.arange(len(candidate_ids) + 1))
        return pc.replace_with_mask(
            packed_candidates, is_miss, pa.array(merged_ids, pa.binary())
        )

    def _merged(self, piece: bytes) -> bytes:
        ids = merge_bytes(piece, self._ranks)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= MAX_CACHED_PIECE_BYTES:
            if len(self._remembered) >= MAX_CACHE_ENTRIES:
                self._remembered.clear()
            self._remembered[piece] = packed
        return packed


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges until none remain, lowest rank first and leftmost on ties, and return token IDs.

    Tokens form a doubly linked list indexed by start offset.
    A heap entry is stale once either token in its pair has changed.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if next_start[start] != middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, 0, start
        if start > 0 and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], start, end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, end, next_start[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(next_start) if end]


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full text into ``doc_id``, ``n_tokens`` and packed ``ids``, without a shuffle.

    With ``round_trip``, the same pass also decodes the IDs into a binary ``decoded`` column. Special
    token strings are encoded as ordinary text, and null or empty text produces no IDs. The output has
    one row per input row, including duplicates and rows with a null ``doc_id``, so empty input
    produces an empty result.
    """

    def encode_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
        ids = codec.encode(chunk["text"])
        columns = [chunk["doc_id"], pc.divide(pc.binary_length(ids), 4), ids]
        return [*columns, codec.decode(ids)] if round_trip else columns

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    return map_chunks(
        docs.select(col("doc_id").cast("long"), text_or_empty()), encode_chunk, schema
    )


def decode_documents(encoded_docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode packed ``ids``, returning ``doc_id`` and ``decoded``. Null ``ids`` decode to empty bytes."""
    return map_chunks(
        encoded_docs.select(col("doc_id").cast("long"), "ids"),
        lambda chunk: [chunk["doc_id"], codec.decode(chunk["ids"])],
        "doc_id long, decoded binary",
        column="ids",
    )


def _concat_runs(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate each run of binary values into a single value."""
    data, offsets = from_binary(values)
    return to_binary(data, offsets[bounds])
