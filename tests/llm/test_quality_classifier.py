"""Tests that co-training learns from few labels using both views. The low-quality texts are synthetic."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    generate_words,
    with_edge_case_ids,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.rows import frame
from tidetable.llm.quality_classifier import SCORE_COLUMNS, QualityClassifier

LABEL_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(rng):
    words = generate_words(rng, rng.randint(30, 200))
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * len(words))]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(11)
    texts = [
        (
            generate_prose(rng, rng.randint(3, 30))
            if n % 4
            else generate_low_quality_text(rng)
        )
        for n in range(600)
    ]
    return documents(spark, [(n, text, f"site{n % 7}") for n, text in enumerate(texts)])


@pytest.fixture(scope="module")
def classifier(spark, corpus):
    labels = [(n, int(n % 4 > 0)) for n in range(60)] + [
        (1, 1),
        (70, None),
        (None, 0),
        (9999, 0),
    ]
    return QualityClassifier.fit(
        corpus.union(corpus.filter("doc_id < 3")), frame(spark, LABEL_SCHEMA, labels)
    )


def test_each_view_classifies_held_out_documents(classifier, corpus):
    rows = classifier.classify(corpus.filter("doc_id >= 60")).collect()
    for score_col in SCORE_COLUMNS:
        assert (
            sum((row[score_col] >= 0.5) == (row.doc_id % 4 > 0) for row in rows)
            >= 0.98 * 540
        )
    assert all(row.kept == (row.score >= 0.5) for row in rows)
    assert all(300 < count <= 540 for count in classifier.n_pseudo_labels)


def test_handles_edge_cases(spark, classifier):
    rows = with_edge_case_ids(EDGE_CASE_TEXTS)
    result = collect_rows(classifier.classify(documents(spark, rows)))
    assert_rows([row[:1] for row in result], [row[:1] for row in rows])
    assert all(0 <= score <= 1 for row in result for score in row[1:4])
    null_text_scores, empty_text_scores = (
        row[1:4] for row in result if row[0] in (0, 1)
    )
    assert null_text_scores == pytest.approx(empty_text_scores)


def test_keeps_all_documents_when_all_labels_are_positive(spark, corpus):
    labels_df = frame(spark, LABEL_SCHEMA, [(n, 1) for n in range(30) if n % 4])
    assert (
        QualityClassifier.fit(corpus, labels_df, exchanges=1)
        .classify(corpus)
        .filter("NOT kept")
        .isEmpty()
    )


def test_empty_input(spark):
    classifier = QualityClassifier.fit(
        documents(spark, []), frame(spark, LABEL_SCHEMA, []), exchanges=1
    )
    assert_rows(classifier.classify(documents(spark, [])), [])
    assert_rows(
        classifier.classify(documents(spark, [(1, "text")])), [(1, 0.5, 0.5, 0.5, True)]
    )
