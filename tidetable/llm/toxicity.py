"""Toxic passage detection using maximal scoring segments.

Each word is scored by its log-odds of appearing in a toxic rather than a clean document, shrunk by an
informative Dirichlet prior (Monroe, Colaresi and Quinn, 2008) and weighted by the probability that the
association is not due to chance. A linear scan finds all maximal segments, an extreme-value distribution
fitted to clean documents determines which are significant, and their combined evidence is calibrated
into a probability. A short passage can be detected in a text of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, log, struct

from tidetable.llm.arrays import (
    counts_to_bounds,
    chunked_udf,
    count_per_run,
    distinct_per_run,
    map_chunks,
    run_indices,
    run_sums,
)
from tidetable.llm.calibration import Calibration, sigmoid
from tidetable.llm.corpus import sample_labels, text_or_empty
from tidetable.llm.plans import TempTables
from tidetable.llm.segments import SegmentNullDistribution, maximal_segments
from tidetable.llm.words import (
    LEADING_BYTE_MASKS,
    STRIP_PUNCTUATION_TABLE,
    Words,
    read_leading_bytes,
    mix64,
)

# Word prefixes of these lengths are also terms, so that unseen inflections of a toxic stem match.
STEM_BYTES = (4, 5, 6, 7)
NO_TERM = 0

# Cap counts so one text can't dominate a term's odds. A repeat is weaker evidence than a new form of the stem.
MAX_COUNTED_OCCURRENCES = 6
REPEAT_WEIGHT = 0.3

# Evidence is roughly linear in a text's total surprisal up to this value, and logarithmic beyond it.
SURPRISAL_SCALE = 5.0

# Clean pseudo-examples added to the calibration, so that a lack of labels doesn't make texts score as toxic.
PRIOR_CLEAN_TEXTS = 20

COUNTING_CHUNK_BYTES = 4 << 20
FILTER_BITS = 20

ASSESSMENT_SCHEMA = "score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training limits, priors and detection thresholds.

    Training uses a deterministic sample of at most ``max_labels`` labelled documents and keeps the
    ``max_terms`` terms most associated with toxic ones. The Dirichlet prior adds a neutral pseudo-count
    of ``prior_sightings``. A priori, a fraction ``toxic_terms`` of all terms is assumed to be
    ``toxic_rate_ratio`` times as frequent in toxic texts, and the rest to be neutral. Expected
    log-odds below ``min_log_odds`` are treated as zero. ``drift`` is a per-word penalty that ends a
    passage after a run of clean words. A passage is reported if its p-value, the probability that a
    clean text has one scoring at least as high, is below ``max_p_value``.
    """

    max_labels: int = 200_000
    max_terms: int = 200_000
    prior_sightings: float = 1.0
    toxic_terms: float = 0.003
    toxic_rate_ratio: float = 20.0
    min_log_odds: float = 1.0
    drift: float = 0.01
    max_p_value: float = 0.5


class Lexicon:
    """Lookup table from term hashes to log-odds. Unknown terms are neutral."""

    def __init__(self, terms: np.ndarray, log_odds: np.ndarray) -> None:
        order = np.argsort(terms)
        self._terms = terms[order]
        self._log_odds = log_odds[order]
        self._may_hold = np.zeros(1 << FILTER_BITS, bool)
        self._may_hold[terms >> (64 - FILTER_BITS)] = True

    def segments(
        self, words: Words, drift: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-text bounds, first and last word indices, and scores of the maximal segments."""
        log_odds = np.zeros(len(words.starts))
        for terms in _terms(words):
            candidates = np.flatnonzero(
                self._may_hold[(terms >> (64 - FILTER_BITS)).view(np.int64)]
            )
            entries = np.searchsorted(self._terms, terms[candidates], side="right") - 1
            term_log_odds = np.where(
                self._terms[entries] == terms[candidates], self._log_odds[entries], 0
            )
            log_odds[candidates] = np.maximum(log_odds[candidates], term_log_odds)
        positions = np.flatnonzero(log_odds > drift)
        positive_scores = list(
            zip(positions.tolist(), (log_odds[positions] - drift).tolist())
        )
        text_ranges = pairwise(
            np.unique(np.searchsorted(positions, words.bounds)).tolist()
        )
        segments = [
            segment
            for start, end in text_ranges
            for segment in maximal_segments(positive_scores[start:end], drift)
        ]
        first, last, scores = np.array(segments, np.float64).reshape(-1, 3).T
        return (
            np.searchsorted(first, words.bounds),
            first.astype(np.int64),
            last.astype(np.int64),
            scores,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining a lexicon, a segment null distribution and a probability calibration."""

    lexicon: Lexicon
    chance: SegmentNullDistribution
    calibration: Calibration
    settings: ToxicitySettings

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        label: str = "toxic",
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Fit the model on the full text of labelled documents. Text is the only feature.

        Null labels and labels of unknown documents are ignored. Exact and near duplicates are
        removed, since a heavily duplicated toxic text would make all its words look toxic.
        Calibration uses leave-one-out scores: each document is scored by a lexicon that excludes it.
        """
        texts_df = docs.select(col("doc_id").cast("long"), text_or_empty())
        with TempTables(docs.sparkSession) as temp_tables:
            sample_df = texts_df.join(
                broadcast(sample_labels(labels, label, settings.max_labels)), "doc_id"
            )
            deduped_df = temp_tables.store(_deduplicate_by_minhash(sample_df))
            n_words_by_label = dict(
                deduped_df.groupBy("label").agg(F.sum("n_distinct")).collect()
            )
            toxic_share = (n_words_by_label.get(True, 0) + 1) / (
                sum(n_words_by_label.values()) + 2
            )
            training_df = texts_df.join(
                broadcast(deduped_df.select("doc_id", "label")), "doc_id"
            )
            counts = _TermCounts.of(training_df, toxic_share, settings.max_terms)
            holdout_lexicons = {
                True: counts.lexicon(settings, less=(1, 0)),
                False: counts.lexicon(settings, less=(0, 1)),
            }
            return cls(
                counts.lexicon(settings),
                *_fit_calibration(training_df, holdout_lexicons, settings),
                settings,
            )

    def assess(self, text: Column) -> Column:
        """Return a struct of a text's ``score`` in [0, 1] and its significant ``passages`` as UTF-8 byte ranges."""

        def assess_chunk(texts: pa.Array) -> pa.Array:
            words = Words.of(texts, STRIP_PUNCTUATION_TABLE)
            bounds, first, last, scores = self.lexicon.segments(
                words, self.settings.drift
            )
            surprisal = _compute_significant_surprisal(
                self.chance, scores, bounds, words.counts, self.settings
            )
            text_offsets = words.offsets[run_indices(np.diff(bounds))]
            ends = words.starts[last] + words.lengths[last]
            fields = [
                words.starts[first] - text_offsets,
                ends - text_offsets,
                scores,
                np.exp(-surprisal),
            ]
            significant_idx = np.flatnonzero(surprisal)
            passages = pa.StructArray.from_arrays(
                fields, ["start", "end", "log_odds", "p_value"]
            ).take(significant_idx)
            passages_per_text = pa.ListArray.from_arrays(
                np.searchsorted(significant_idx, bounds), passages
            )
            score = self.calibration.probability(_compute_evidence(surprisal, bounds))
            return pa.StructArray.from_arrays(
                [score, passages_per_text], ["score", "passages"]
            )

        return chunked_udf(assess_chunk, ASSESSMENT_SCHEMA)(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's full text without a shuffle, returning ``doc_id``, ``score`` and ``passages``.

        A null or empty text has no passages and scores the same as any other text without passages.
        That score is low if the training set had no toxic documents or was empty. Each input row
        produces one output row, including duplicates and rows with a null id.
        """
        return docs.select(
            "doc_id", self.assess(text_or_empty()).alias("found")
        ).select("doc_id", "found.*")


def _terms(words: Words) -> Iterator[np.ndarray]:
    """Yield whole-word hashes, then prefix hashes per stem length, with ``NO_TERM`` for shorter words."""
    yield words.hashes()
    prefixes = read_leading_bytes(words.data, words.starts, words.lengths)
    for size in STEM_BYTES:
        yield np.where(
            words.lengths >= size, mix64(prefixes & LEADING_BYTE_MASKS[size]), NO_TERM
        )


def _count_term_occurrences(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct terms, their bounds, and their capped counts with repeats down-weighted."""
    term_matrix = np.column_stack(list(_terms(words)))
    is_first_occurrence = np.zeros((len(term_matrix), 1), bool)
    is_first_occurrence[
        np.unique(
            term_matrix[:, 0] + mix64(run_indices(words.counts)), return_index=True
        )[1]
    ] = True
    is_term = term_matrix != NO_TERM
    (terms, bounds, n_occurrences), (_, _, n_forms) = (
        count_per_run(
            term_matrix[mask], counts_to_bounds(mask.sum(axis=1))[words.bounds]
        )
        for mask in (is_term, is_term & is_first_occurrence)
    )
    n_occurrences = n_occurrences.clip(max=MAX_COUNTED_OCCURRENCES)
    n_forms = n_forms.clip(max=MAX_COUNTED_OCCURRENCES)
    return terms, bounds, n_forms + REPEAT_WEIGHT * (n_occurrences - n_forms)


def _deduplicate_by_minhash(sample_df: DataFrame) -> DataFrame:
    """Keep one document per MinHash and label, returning ``doc_id``, ``label`` and its ``n_distinct`` word count."""

    def compute_minhashes(chunk: pa.RecordBatch) -> list:
        words = Words.of(chunk["text"], STRIP_PUNCTUATION_TABLE)
        shingles, bounds = words.shingles(4)
        has_shingles = np.diff(bounds) > 0
        minhashes = np.zeros(len(has_shingles), np.int64)
        minhashes[has_shingles] = np.minimum.reduceat(
            shingles.view(np.int64), bounds[:-1][has_shingles]
        )
        _, distinct_bounds = distinct_per_run(words.hashes(), words.bounds)
        return [chunk["doc_id"], chunk["label"], minhashes, np.diff(distinct_bounds)]

    minhash_df = map_chunks(
        sample_df,
        compute_minhashes,
        "doc_id long, label boolean, family long, n_distinct long",
    )
    deduped_df = minhash_df.groupBy("family", "label").agg(
        F.min(struct("doc_id", "n_distinct")).alias("first")
    )
    return deduped_df.groupBy("first.doc_id", "label").agg(
        F.sum("first.n_distinct").alias("n_distinct")
    )


@dataclass(frozen=True)
class _TermCounts:
    """Per-term document frequencies and weighted occurrence counts in toxic and clean texts.

    ``toxic_share`` is the fraction of a neutral term's occurrences expected in toxic texts.
    """

    terms: np.ndarray
    documents: np.ndarray
    sightings: np.ndarray
    toxic_share: float

    @classmethod
    def of(
        cls, training_df: DataFrame, toxic_share: float, max_terms: int
    ) -> _TermCounts:
        """Count all terms and collect those most associated with toxic documents."""
        count_cols = ["toxic", "clean", "in_toxic", "in_clean"]

        def count_terms(chunk: pa.RecordBatch) -> list:
            terms, bounds, occurrences = _count_term_occurrences(
                Words.of(chunk["text"], STRIP_PUNCTUATION_TABLE)
            )
            is_toxic = np.repeat(
                chunk["label"].to_numpy(zero_copy_only=False), np.diff(bounds)
            )
            encoded = pa.array(terms.view(np.int64)).dictionary_encode()
            weights = (
                is_toxic,
                ~is_toxic,
                occurrences * is_toxic,
                occurrences * ~is_toxic,
            )
            return [
                encoded.dictionary,
                *[np.bincount(encoded.indices, weight) for weight in weights],
            ]

        schema = ", ".join(["term long", *[f"{name} double" for name in count_cols]])
        partial_counts_df = map_chunks(
            training_df, count_terms, schema, max_bytes=COUNTING_CHUNK_BYTES
        )
        counts_df = partial_counts_df.groupBy("term").agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )
        in_toxic = col("in_toxic")
        in_clean = col("in_clean")
        candidates_df = counts_df.filter(
            (col("toxic") > 1)
            & (in_toxic / toxic_share > 2 * in_clean / (1 - toxic_share))
        )
        expected = (in_toxic + in_clean) * toxic_share
        ranked_df = candidates_df.orderBy(
            desc(in_toxic * log(in_toxic / expected)), "term"
        )
        terms, *columns = (
            column.to_numpy() for column in ranked_df.limit(max_terms).toArrow().columns
        )
        return cls(terms.view(np.uint64), *np.split(np.array(columns), 2), toxic_share)

    def lexicon(
        self, settings: ToxicitySettings, less: tuple[int, int] = (0, 0)
    ) -> Lexicon:
        """Build a lexicon of expected log-odds, holding out ``less`` (toxic, clean) documents from each term's counts.

        A term that appears in only one toxic document is neutral.
        """
        doc_counts = np.maximum(self.documents - np.array(less)[:, None], 0)
        occurrences = self.sightings * doc_counts / np.maximum(self.documents, 1)
        neutral_shares = np.array([self.toxic_share, 1 - self.toxic_share])
        log_odds = np.subtract(
            *np.log(occurrences / neutral_shares[:, None] + settings.prior_sightings)
        )

        rates = np.array([settings.toxic_rate_ratio, 1])
        log_likelihood_ratio = np.log(rates / (rates @ neutral_shares)) @ occurrences
        expected = log_odds * sigmoid(
            log_likelihood_ratio
            + np.log(settings.toxic_terms / (1 - settings.toxic_terms))
        )
        is_selected = (expected >= settings.min_log_odds) & (doc_counts[0] > 1)
        return Lexicon(self.terms[is_selected], expected[is_selected])


def _fit_calibration(
    training_df: DataFrame,
    holdout_lexicons: dict[bool, Lexicon],
    settings: ToxicitySettings,
) -> tuple[SegmentNullDistribution, Calibration]:
    """Fit the null distribution on clean documents, then the calibration on all documents."""

    def score_segments(chunk: pa.RecordBatch) -> list:
        parts = []
        for label, lexicon in holdout_lexicons.items():
            texts = chunk["text"].filter(
                chunk["label"].to_numpy(zero_copy_only=False) == label
            )
            words = Words.of(texts, STRIP_PUNCTUATION_TABLE)
            bounds, _, _, scores = lexicon.segments(words, settings.drift)
            labels = pa.array(np.full(len(texts), label))
            parts.append(
                [
                    labels,
                    pa.array(words.counts),
                    pa.ListArray.from_arrays(bounds, scores),
                ]
            )
        return [pa.concat_arrays(columns) for columns in zip(*parts)]

    scored = map_chunks(
        training_df, score_segments, "label boolean, n_words long, scores array<double>"
    ).toArrow()
    is_toxic = scored["label"].to_numpy()
    n_words = scored["n_words"].to_numpy()
    scores_per_text = scored["scores"]
    scores_per_text = scores_per_text.combine_chunks()
    scores = scores_per_text.flatten().to_numpy()
    bounds = scores_per_text.offsets.to_numpy()
    clean_scores = scores[~np.repeat(is_toxic, np.diff(bounds))]
    null_dist = SegmentNullDistribution.fit(
        clean_scores, n_words[~is_toxic].sum(), settings.min_log_odds - settings.drift
    )
    evidence = _compute_evidence(
        _compute_significant_surprisal(null_dist, scores, bounds, n_words, settings),
        bounds,
    )
    return null_dist, Calibration.fit(
        *[np.pad(values, (0, PRIOR_CLEAN_TEXTS)) for values in (is_toxic, evidence)]
    )


def _compute_significant_surprisal(
    null_dist: SegmentNullDistribution,
    scores: np.ndarray,
    bounds: np.ndarray,
    n_words: np.ndarray,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Return each segment's surprisal given its text's length, or 0 if it is not significant."""
    surprisal = null_dist.surprise(scores, np.repeat(n_words, np.diff(bounds)))
    return np.where(surprisal > -np.log(settings.max_p_value), surprisal, 0)


def _compute_evidence(surprisal: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.log1p(run_sums(surprisal, bounds) / SURPRISAL_SCALE)
