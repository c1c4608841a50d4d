"""Document scoring with a GRU language model trained on the corpus.

Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended per text. The
network predicts a unit: the end token, one of the most frequent words, or a group of rare words
bucketed by prefix hash. Within a group, a word's probability is based on its count in the full
training set, so the vocabulary is unbounded; the count table stays distributed. The network also trains
on the full training set, using truncated backpropagation in each task and periodic weight averaging.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tidetable.llm.arrays import (
    counts_to_bounds,
    iter_chunks,
    from_binary,
    map_chunks,
    run_sums,
    slice_by_bytes,
    to_binary,
)
from tidetable.llm.corpus import select_unique_documents
from tidetable.llm.gru import END_TOKEN_ID, Gru, GruShape
from tidetable.llm.plans import TempTables, sum_partition_vectors
from tidetable.llm.words import LOWERCASE_TABLE, SPACE, Words, read_leading_bytes, mix64
from tidetable.plans.materialize import materialize

END_TOKEN = b""
GROUP_BYTES = 3
SMOOTHING = 0.5
UNIT_TYPE = np.uint16

# Large chunks fill the network's batches and allow more pre-aggregation of counts before the shuffle.
MODEL_CHUNK_BYTES = 12 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Model dimensions and training hyperparameters.

    ``n_groups`` of the network's units represent groups of rare words. Backpropagation is truncated to
    ``window`` tokens. The training data is divided into ``n_shares`` splits, each twice the size of the
    previous one, and task weights are averaged after each split. Counts for the ``max_cached_words`` most
    frequent words are sent to all tasks and the rest are joined; this limit does not affect results.
    """

    shape: GruShape = GruShape()
    n_groups: int = 800
    window: int = 16
    n_shares: int = 4
    learning_rate: float = 0.1
    max_cached_words: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.n_groups < self.shape.n_units <= np.iinfo(UNIT_TYPE).max:
            raise ValueError(
                "There must be at least one group, more units than groups, and at most 65,535"
            )


@dataclass(frozen=True)
class FrequentWords:
    """The end token and the most frequent words, with their counts. The first ``n_own`` have dedicated units."""

    words: pa.Array
    counts: np.ndarray
    n_own: int
    n_groups: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unit id and its index in ``words`` (-1 if absent)."""
        indices = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        units = indices.astype(UNIT_TYPE)
        is_grouped = (indices < 0) | (indices >= self.n_own)
        units[is_grouped] = self.n_own + _assign_token_groups(
            tokens, self.n_groups, is_grouped
        )
        return units, indices


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, and the ``count`` of every ``word`` among the ``n_tokens`` training tokens."""

    settings: ModelSettings
    word_counts: DataFrame
    n_tokens: int
    n_distinct: int
    shortlist: FrequentWords
    unit_counts: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> LanguageModel:
        """Train on all the given documents, preprocessing them as in :meth:`score`.

        Counts are exact. The weights vary slightly with the partitioning, as with any parallel
        gradient descent. Empty input gives a uniform distribution over units.
        """
        texts = select_unique_documents(docs)
        word_counts = materialize(_count_words(texts, settings.n_groups))
        group_stats = (
            word_counts.groupBy("group").agg(F.sum("count"), count("*")).collect()
        )
        shortlist = _select_frequent_words(word_counts, settings)
        unit_counts = _compute_unit_counts(shortlist, group_stats)
        weights = _train_weights(
            texts, shortlist, settings.shape.initial_weights(unit_counts), settings
        )
        n_tokens, n_distinct = (
            sum(row[column] for row in group_stats) for column in (1, 2)
        )
        return cls(
            settings, word_counts, n_tokens, n_distinct, shortlist, unit_counts, weights
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute the log10 probability of each document's full text.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), the model's ``score``,
        and a smoothed unigram baseline, ``base_score``. A null or empty text consists of only the end
        token. The hidden state is carried through a text of any length. Rows are deduplicated by id,
        keeping the maximum text, and rows with a null id are dropped.
        """
        scored = materialize(self._scored_by_shortlist(select_unique_documents(docs)))
        rare_words = scored.select("doc_id", explode("other_words").alias("word")).join(
            self.word_counts, "word"
        )
        log_count_ratio = F.log10(col("count") / SMOOTHING + 1)
        corrections = rare_words.select(
            "doc_id", lit(1).alias("n_known"), log_count_ratio.alias("counts")
        )
        partial_scores = scored.drop("other_words").unionByName(
            corrections, allowMissingColumns=True
        )
        log_total = log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        return partial_scores.groupBy("doc_id").agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            (F.sum("counts") - F.sum("n_tokens") * log_total).alias("base_score"),
            (F.sum("counts") + F.sum("units")).alias("score"),
        )

    def _scored_by_shortlist(self, texts: DataFrame) -> DataFrame:
        """Score each text, treating words outside the shortlist as unseen and returning them in ``other_words``.

        A token's probability is its smoothed count times the ratio of its unit's probability to that
        unit's count. ``counts`` and ``units`` are the sums of the log10 of these two factors.
        """
        shortlist = self.shortlist
        shape = self.settings.shape
        weights = self.weights
        log_unit_counts = np.log10(self.unit_counts)
        is_known = np.append(shortlist.counts > 0, False)
        log_counts = np.append(np.log10(shortlist.counts / SMOOTHING + 1), 0)

        def score_chunk(chunk: pa.RecordBatch) -> list:
            tokens, bounds = _tokens(chunk["text"])
            units, indices = shortlist.look_up(tokens)
            log_likelihoods = Gru(shape, weights).log_likelihoods(
                units, bounds
            ) / np.log(10)
            uncached_positions = np.flatnonzero(indices < 0)
            return [
                chunk["doc_id"],
                np.diff(bounds),
                run_sums(is_known[indices], bounds),
                run_sums(log_counts[indices], bounds)
                + np.diff(bounds) * log10(SMOOTHING),
                log_likelihoods - run_sums(log_unit_counts[units], bounds),
                pa.ListArray.from_arrays(
                    np.searchsorted(uncached_positions, bounds),
                    tokens.take(uncached_positions),
                ),
            ]

        schema = "doc_id long, n_tokens long, n_known long, counts double, units double, other_words array<binary>"
        return map_chunks(texts, score_chunk, schema, max_bytes=MODEL_CHUNK_BYTES)


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts into a flat token array and per-text offsets. The end token is the empty byte string."""
    tokens, counts = [], []
    for text_slice in slice_by_bytes(texts):
        words = Words.of(texts[text_slice], LOWERCASE_TABLE)
        lengths = np.insert(words.lengths, words.bounds[1:], len(END_TOKEN))
        tokens.append(
            to_binary(words.data[words.data != SPACE], counts_to_bounds(lengths))
        )
        counts.append(words.counts + 1)
    return pa.concat_arrays(tokens), counts_to_bounds(np.concatenate(counts))


def _assign_token_groups(
    tokens: pa.Array, n_groups: int, selection: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Assign each selected token to a group by hashing its leading bytes."""
    data, bounds = from_binary(tokens)
    prefixes = read_leading_bytes(
        data,
        bounds[:-1][selection],
        np.minimum(np.diff(bounds)[selection], GROUP_BYTES),
    )
    return (mix64(prefixes) % n_groups).astype(np.int32)


def _count_words(texts: DataFrame, n_groups: int) -> DataFrame:
    def count_chunk(chunk: pa.RecordBatch) -> list:
        words, counts = pc.value_counts(_tokens(chunk["text"])[0]).flatten()
        return [words, _assign_token_groups(words, n_groups), counts]

    schema = "word binary, group int, count long"
    partial_counts = map_chunks(
        texts.select("text"), count_chunk, schema, max_bytes=MODEL_CHUNK_BYTES
    )
    return partial_counts.groupBy("word", "group").agg(F.sum("count").alias("count"))


def _select_frequent_words(
    word_counts: DataFrame, settings: ModelSettings
) -> FrequentWords:
    n_dedicated = settings.shape.n_units - settings.n_groups
    ranked = word_counts.orderBy(col("word") != END_TOKEN, desc("count"), "word")
    top = ranked.limit(max(n_dedicated, settings.max_cached_words)).toArrow()
    if not top.num_rows:
        top = pa.table({"word": [END_TOKEN], "count": [0]})
    return FrequentWords(
        top["word"].combine_chunks(),
        top["count"].to_numpy(),
        n_dedicated,
        settings.n_groups,
    )


def _compute_unit_counts(
    shortlist: FrequentWords, group_stats: list[tuple[int, int, int]]
) -> np.ndarray:
    """Return the smoothed count of each unit. Every group reserves probability mass for unseen words."""
    counts = np.full(shortlist.n_own + shortlist.n_groups, SMOOTHING)
    for group, n_tokens, n_distinct in group_stats:
        counts[shortlist.n_own + group] += n_tokens + SMOOTHING * n_distinct
    n_seen = np.count_nonzero(shortlist.counts[: shortlist.n_own])
    counts[END_TOKEN_ID:n_seen] = top_counts = shortlist.counts[:n_seen] + SMOOTHING
    np.subtract.at(
        counts,
        shortlist.n_own
        + _assign_token_groups(shortlist.words[:n_seen], shortlist.n_groups),
        top_counts,
    )
    return counts


def _train_weights(
    texts: DataFrame,
    shortlist: FrequentWords,
    weights: np.ndarray,
    settings: ModelSettings,
) -> np.ndarray:
    def encode_chunk(chunk: pa.RecordBatch) -> list:
        tokens, bounds = _tokens(chunk["text"])
        return [chunk["doc_id"], to_binary(vocabulary.look_up(tokens)[0], bounds)]

    vocabulary = FrequentWords(
        shortlist.words[: shortlist.n_own],
        np.empty(0),
        shortlist.n_own,
        shortlist.n_groups,
    )
    bucket = pmod(xxhash64("doc_id"), lit(2**settings.n_shares - 1)) + 1
    state = np.concatenate([weights, np.ones_like(weights)])
    with TempTables(texts.sparkSession) as temp_tables:
        encoded = temp_tables.store(
            map_chunks(texts, encode_chunk, "doc_id long, units binary")
        )
        for split_index in range(settings.n_shares):
            state = _train_and_average(
                encoded.filter(shiftright(bucket, split_index) == 1), state, settings
            )
    return state[: len(weights)]


def _train_and_average(
    encoded: DataFrame, initial_state: np.ndarray, settings: ModelSettings
) -> np.ndarray:
    """Train on each partition from ``initial_state`` and average the results, weighted by token count.

    The state is the network weights followed by their Adagrad accumulator.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        state, n_tokens = initial_state.copy(), 0
        weights, accumulator = np.split(state, 2)
        for chunk in iter_chunks(batches, "units", MODEL_CHUNK_BYTES):
            units = from_binary(chunk["units"], UNIT_TYPE)[0]
            Gru(settings.shape, weights).train(
                units, accumulator, settings.window, settings.learning_rate
            )
            n_tokens += len(units)
        return n_tokens * np.append(state - initial_state, 1.0)

    sums = sum_partition_vectors(
        encoded.select("units"), train_partition, len(initial_state) + 1
    )
    return (initial_state + sums[:-1] / max(sums[-1], 1)).astype(initial_state.dtype)
