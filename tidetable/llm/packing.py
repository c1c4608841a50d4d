"""Order-preserving sequence packing using dynamic programming.

Documents are concatenated in ID order, and the token stream is split into windows that minimize
padding plus the penalties for splitting documents. For parallelism, documents are range-partitioned
into runs of a few thousand that are packed independently. Each run wastes half a window on average.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from tidetable.llm.arrays import counts_to_bounds, iter_chunks, concat_ranges, to_binary
from tidetable.llm.corpus import select_unique_documents
from tidetable.llm.vocabulary import ID_TYPE, SPLIT_PATTERN, read_tokenizer_json

SEGMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

SENTENCE_ENDS = (b".", b"!", b"?", b'."', b'!"', b'?"', b".)")
SAMPLES_PER_RUN = 16
MAX_SAMPLED_IDS = 2_000_000
MAX_SOLVED_TOKENS = 4_000_000
SEQUENCES_PER_RUN = 1 << 32


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting a document, measured in padding tokens.

    Sentences longer than ``forced_step`` tokens may also be split every ``forced_step`` tokens,
    which guarantees a solution for any sentence length.
    """

    sentence: int = 8
    forced: int = 40
    forced_step: int = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: Path | str,
    *,
    window: int = 1024,
    eos_id: int = 0,
    penalties: SplitPenalties = SplitPenalties(),
    docs_per_run: int = 2048,
    parse_special: bool = False,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack into sequences of at most ``window`` tokens.

    Returns one row per segment: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and the binary token
    ``ids``. Sequence IDs increase with document IDs, have gaps between runs, and are independent of
    the input partitioning. With ``parse_special``, special-token strings are encoded as special tokens.

    Null or empty text produces only ``eos_id``, and long text spans as many sequences as needed.
    Rows are deduplicated by ID, keeping the maximum text, and null IDs are dropped. Ties are broken
    in favor of the later split. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    ranks, special_tokens = read_tokenizer_json(tokenizer_path)
    texts = select_unique_documents(docs)
    run_starts = _sample_run_boundaries(texts, docs_per_run)
    packer = _Packer(
        ranks, max(eos_id, *ranks.values(), *special_tokens.values()), window, penalties
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "packing",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        encode_options = {
            "allowed_special": set(special_tokens) if parse_special else set(),
            "disallowed_special": (),
        }
        eos_bytes = np.array([eos_id], packer.id_type).tobytes()
        for chunk in iter_chunks(batches):
            token_ids = [
                encoding.encode_to_numpy(text, **encode_options)
                .astype(packer.id_type)
                .tobytes()
                + eos_bytes
                for text in chunk["text"].to_pylist()
            ]
            runs = np.searchsorted(run_starts, chunk["doc_id"].to_numpy(), side="right")
            yield pa.record_batch(
                {"run": runs, "doc_id": chunk["doc_id"], "ids": token_ids}
            )

    encoded = texts.mapInArrow(tokenize_batches, "run long, doc_id long, ids binary")
    return (
        encoded.repartition("run")
        .sortWithinPartitions("run", "doc_id")
        .mapInArrow(packer.pack, SEGMENT_SCHEMA)
    )


def build_padded_sequences(
    segments: DataFrame, *, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` padded to ``window`` and its unpadded ``length``."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(ordered_ids, lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    return segments.groupBy("sequence_id").agg(
        rpad(concatenated_ids, 4 * window, padding).alias("ids"),
        F.sum("length").alias("length"),
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the split positions that minimize padding plus penalties, including both endpoints.

    Total padding is ``window`` per sequence minus a constant, so the cost of a position is its
    penalty plus ``window`` plus the minimum cost in the preceding window. A monotonic queue provides
    that sliding-window minimum in amortized constant time.
    """
    costs = [0] * len(positions)
    predecessors = [0] * len(positions)
    candidates = deque([0])
    for i in range(1, len(positions)):
        window_start = positions[i] - window
        while positions[candidates[0]] < window_start:
            candidates.popleft()
        predecessors[i] = predecessor = candidates[0]
        costs[i] = cost = costs[predecessor] + window + penalties[i]
        while candidates and costs[candidates[-1]] >= cost:
            candidates.pop()
        candidates.append(i)
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _sample_run_boundaries(texts: DataFrame, docs_per_run: int) -> np.ndarray:
    """Return boundary IDs about ``docs_per_run`` documents apart, using a bounded deterministic sample."""
    sample_modulus = max(
        1, docs_per_run // SAMPLES_PER_RUN, -(-texts.count() // MAX_SAMPLED_IDS)
    )
    sample = texts.select("doc_id").filter(
        pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0
    )
    step = max(1, docs_per_run // sample_modulus)
    return np.sort(sample.toArrow()["doc_id"].to_numpy())[step::step]


class _Packer:
    """Splits runs of tokenized documents into segments. Input token IDs use the smallest dtype that fits."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        max_id: int,
        window: int,
        penalties: SplitPenalties,
    ) -> None:
        self.id_type = np.min_scalar_type(max_id)
        self._window, self._costs = window, penalties
        self._ends_line, self._ends_sentence, self._starts_word = np.zeros(
            (3, max_id + 1), bool
        )
        token_ids = list(ranks.values())
        self._ends_line[token_ids] = [token.endswith(b"\n") for token in ranks]
        self._ends_sentence[token_ids] = [
            token.endswith(SENTENCE_ENDS) for token in ranks
        ]
        self._starts_word[token_ids] = [token.startswith(b" ") for token in ranks]

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches of packed segments. The input must be sorted by run and document ID."""
        next_sequence_id = 0
        for run, doc_ids, encoded_docs in self._stretches(batches):
            next_sequence_id = max(next_sequence_id, run * SEQUENCES_PER_RUN)
            segments = self._pieces(np.array(doc_ids), encoded_docs, next_sequence_id)
            next_sequence_id = segments["sequence_id"][-1].as_py() + 1
            yield from iter_chunks([segments], "ids")

    def _stretches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, list[int], list[bytes]]]:
        """Group documents by run, starting a new group once ``MAX_SOLVED_TOKENS`` is reached."""
        current_run = 0
        doc_ids = []
        encoded_docs = []
        n_tokens = 0
        for chunk in iter_chunks(batches, "ids"):
            for run, doc_id, token_ids in zip(*chunk.to_pydict().values()):
                if doc_ids and (run != current_run or n_tokens >= MAX_SOLVED_TOKENS):
                    yield current_run, doc_ids, encoded_docs
                    doc_ids, encoded_docs, n_tokens = [], [], 0
                current_run = run
                n_tokens = n_tokens + len(token_ids) // self.id_type.itemsize
                doc_ids.append(doc_id)
                encoded_docs.append(token_ids)
        if doc_ids:
            yield current_run, doc_ids, encoded_docs

    def _pieces(
        self, doc_ids: np.ndarray, encoded_docs: list[bytes], first_sequence_id: int
    ) -> pa.RecordBatch:
        token_ids = np.frombuffer(b"".join(encoded_docs), self.id_type)
        doc_bounds = (
            counts_to_bounds(list(map(len, encoded_docs))) // self.id_type.itemsize
        )
        splits = np.array(
            find_optimal_splits(*self._places(token_ids, doc_bounds), self._window)
        )
        bounds = np.union1d(doc_bounds, splits)
        starts = bounds[:-1]
        doc_indices = np.searchsorted(doc_bounds, starts, side="right") - 1
        sequence_indices = np.searchsorted(splits, starts, side="right") - 1
        return pa.record_batch(
            {
                "doc_id": doc_ids[doc_indices],
                "start": starts - doc_bounds[doc_indices],
                "length": np.diff(bounds),
                "doc_tokens": np.diff(doc_bounds)[doc_indices],
                "sequence_id": first_sequence_id + sequence_indices,
                "offset": starts - splits[sequence_indices],
                "ids": to_binary(token_ids.astype(ID_TYPE), bounds),
            }
        )

    def _places(
        self, token_ids: np.ndarray, doc_bounds: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Return the candidate split positions in the token stream and their penalties."""
        penalties = np.full(len(token_ids) + 1, -1, np.int32)
        prev_ids, next_ids = token_ids[:-1], token_ids[1:]
        is_sentence_end = (
            self._ends_line[prev_ids]
            | self._ends_sentence[prev_ids] & self._starts_word[next_ids]
        )
        penalties[1:-1][is_sentence_end] = self._costs.sentence
        penalties[doc_bounds] = 0

        boundaries = np.flatnonzero(penalties >= 0)
        step = min(self._costs.forced_step, self._window)
        n_forced = (np.diff(boundaries) - 1) // step
        penalties[
            np.repeat(boundaries[:-1], n_forced) + step * concat_ranges(1, n_forced)
        ] = self._costs.forced
        positions = np.flatnonzero(penalties >= 0)
        return positions.tolist(), penalties[positions].tolist()
