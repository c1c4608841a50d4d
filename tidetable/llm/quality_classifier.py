"""Semi-supervised document quality classification using co-training (Blum and Mitchell, 1998).

One linear classifier uses content features and another uses page metadata. In each round, both
score the entire unlabelled corpus, and each is refitted on the ground-truth labels plus the other's
high-confidence pseudo-labels. Both are ridge classifiers, so a round needs only one pass to
accumulate Gram matrices. Their calibrated outputs are then combined into a single probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tidetable.llm.arrays import chunked_udf, iter_chunks, from_binary, to_binary
from tidetable.llm.calibration import Calibration, sigmoid
from tidetable.llm.corpus import sample_labels, text_or_empty
from tidetable.llm.plans import TempTables, sum_partition_vectors
from tidetable.llm.quality_views import (
    FEATURE_SCALE,
    N_FEATURES,
    VIEWS,
    extract_features,
)

INPUT_COLUMNS = ("text", "source", "lang")
SCORE_COLUMNS = ("score", "content_score", "metadata_score")
RIDGE_PENALTY = 0.3


@dataclass(frozen=True)
class ViewClassifier:
    """A calibrated linear classifier for a single feature view."""

    view: slice
    weights: np.ndarray
    calibration: Calibration

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds that each document is high quality."""
        return self.calibration.log_odds(features[:, self.view] @ self.weights)


@dataclass(frozen=True)
class QualityClassifier:
    """A co-trained model: per-view classifiers, their combiner, and final-round pseudo-label counts."""

    views: Sequence[ViewClassifier]
    combination: Calibration
    n_pseudo_labels: Sequence[int]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        label_col: str = "quality",
        exchanges: int = 3,
        confidence: float = 0.9,
        max_labels: int = 20_000,
    ) -> QualityClassifier:
        """Fit on documents with ``text``, ``source`` and ``lang`` columns and labels keyed by ``doc_id``.

        Runs ``exchanges`` co-training rounds on a deterministic sample of at most ``max_labels``
        labels, treating all other documents as unlabelled. Null labels and labels for unknown
        documents are ignored, and labelled rows are deduplicated by ID. If the labels contain only
        one class, every score is close to that label. With no labels, every score is 0.5.
        """
        sample = broadcast(sample_labels(labels, label_col, max_labels))
        packed = chunked_udf(_pack_features, "binary")(
            *map(text_or_empty, INPUT_COLUMNS)
        )
        with TempTables(docs.sparkSession) as temp_tables:
            features_df = temp_tables.store(
                docs.select("doc_id", packed.alias("features")).join(
                    sample, "doc_id", "left"
                )
            )
            labelled = features_df.dropna(subset="label").groupBy("doc_id", "label")
            train_set = (
                labelled.agg(F.max("features").alias("features"))
                .toArrow()
                .sort_by("doc_id")
            )
            features = _unpack_features(train_set["features"].combine_chunks())
            is_positive = train_set["label"].to_numpy()

            model = cls._fitted(
                features, is_positive, [_zero_gram_matrices(view) for view in VIEWS]
            )
            for _ in range(exchanges):
                grams = model._pseudo_labelled_grams(
                    features_df.filter("label IS NULL"), confidence
                )
                model = cls._fitted(features, is_positive, grams)
            return model

    def scores(self) -> Column:
        """Return a struct column with the combined and per-view probabilities that a row is high quality."""

        def score_batch(*columns: pa.Array) -> pa.Array:
            features = extract_features(*columns) / np.float32(FEATURE_SCALE)
            log_odds = [view.log_odds(features) for view in self.views]
            fields = [self.combination.probability(*log_odds), *map(sigmoid, log_odds)]
            return pa.StructArray.from_arrays(fields, SCORE_COLUMNS)

        return chunked_udf(
            score_batch, ", ".join(f"{name} double" for name in SCORE_COLUMNS)
        )(*map(text_or_empty, INPUT_COLUMNS))

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, the :meth:`scores` fields and a ``kept`` flag for each row, without a shuffle.

        Null text, source and language values are treated as empty, and long text is not truncated.
        The threshold is inclusive. Each input row produces one output row, including duplicates and
        rows with a null ID.
        """
        scored_df = docs.select("doc_id", self.scores().alias("scores")).select(
            "doc_id", "scores.*"
        )
        return scored_df.withColumn("kept", col("score") >= threshold)

    @classmethod
    def _fitted(
        cls, features: np.ndarray, is_positive: np.ndarray, grams: list[np.ndarray]
    ) -> QualityClassifier:
        views, log_odds = zip(
            *[
                _fit_view(view, features, is_positive, gram)
                for view, gram in zip(VIEWS, grams)
            ]
        )
        n_pseudo_labels = [round(gram[:, 0, 0].sum()) for gram in grams]
        return cls(views, Calibration.fit(is_positive, *log_odds), n_pseudo_labels)

    def _pseudo_labelled_grams(
        self, unlabelled: DataFrame, confidence: float
    ) -> list[np.ndarray]:
        """Compute each view's negative- and positive-class Gram matrices from the other view's pseudo-labels."""
        margin = np.log(confidence / (1 - confidence))

        def accumulate_grams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            grams = [_zero_gram_matrices(view) for view in VIEWS]
            for chunk in iter_chunks(batches, "features"):
                features = _unpack_features(chunk["features"])
                for view, teacher, (neg_gram, pos_gram) in zip(
                    VIEWS, reversed(self.views), grams
                ):
                    log_odds = teacher.log_odds(features)
                    for gram, is_confident in (
                        (neg_gram, log_odds <= -margin),
                        (pos_gram, log_odds >= margin),
                    ):
                        pseudo_labelled = features[is_confident, view].astype(
                            np.float64
                        )
                        gram += pseudo_labelled.T @ pseudo_labelled
            return np.concatenate([np.triu(gram).ravel() for gram in grams])

        shapes = [_zero_gram_matrices(view).shape for view in VIEWS]
        ends = np.cumsum(np.prod(shapes, axis=1))
        sums = np.split(
            sum_partition_vectors(
                unlabelled.select("features"), accumulate_grams, ends[-1]
            ),
            ends,
        )
        upper_triangles = [values.reshape(shape) for values, shape in zip(sums, shapes)]
        return [upper + np.triu(upper, 1).swapaxes(1, 2) for upper in upper_triangles]


def _fit_view(
    view: slice, features: np.ndarray, is_positive: np.ndarray, pseudo_grams: np.ndarray
) -> tuple[ViewClassifier, np.ndarray]:
    """Fit one view's classifier and return it with the leave-one-out log-odds of the labelled documents.

    Within each class, the total weight of the pseudo-labels is capped at that of the ground-truth
    labels. The first feature is the intercept, so the first column of a Gram matrix is the sum of
    its feature vectors.
    """
    x = features[:, view].astype(np.float64)
    targets = np.where(is_positive, 1.0, -1.0)
    gram = x.T @ x + RIDGE_PENALTY * np.eye(x.shape[1])
    moments = x.T @ targets
    for target, pseudo_gram in zip((-1, 1), pseudo_grams):
        pseudo_weight = min(
            1, np.count_nonzero(targets == target) / max(pseudo_gram[0, 0], 1)
        )
        gram += pseudo_weight * pseudo_gram
        moments += pseudo_weight * target * pseudo_gram[0]
    inverse = np.linalg.inv(gram)
    weights = inverse @ moments
    leverage = np.einsum("ij,ij->i", x @ inverse, x)
    loo_predictions = (x @ weights - leverage * targets) / (1 - leverage)
    calibration = Calibration.fit(is_positive, loo_predictions)
    return ViewClassifier(view, weights, calibration), calibration.log_odds(
        loo_predictions
    )


def _zero_gram_matrices(view: slice) -> np.ndarray:
    return np.zeros((2, view.stop - view.start, view.stop - view.start))


def _pack_features(*columns: pa.Array) -> pa.Array:
    features = extract_features(*columns)
    return to_binary(features.ravel(), N_FEATURES * np.arange(len(features) + 1))


def _unpack_features(column: pa.Array) -> np.ndarray:
    return from_binary(column)[0].reshape(-1, N_FEATURES) / np.float32(FEATURE_SCALE)
