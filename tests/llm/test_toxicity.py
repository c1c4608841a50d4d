"""Tests that toxic passages are detected at any position in a document. The toxic words are synthetic."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_words,
    with_edge_case_ids,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.rows import frame
from tidetable.llm.toxicity import ToxicityModel

LABEL_SCHEMA = "doc_id long, toxic int"


def text(rng, is_toxic, n_words=80):
    words = generate_words(rng, n_words)
    for _ in range(3 * is_toxic):
        words[rng.randrange(n_words)] = rng.choice(
            ["Zyx!", "quux", "vrexx" + rng.choice(SYLLABLES)]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    rows = [(n, text(rng, n % 6 == 0), int(n % 6 == 0)) for n in range(600)]
    rows += [(1000 + n, f"{rows[0][1]} harmless", 1) for n in range(300)]
    labels = [(n, label) for n, _, label in rows] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs = documents(spark, [(n, doc_text) for n, doc_text, _ in [*rows, rows[5]]])
    return ToxicityModel.fit(docs, frame(spark, LABEL_SCHEMA, labels))


def test_classifies_held_out_documents(spark, model):
    rng = random.Random(13)
    scores = collect_rows(
        model.score(documents(spark, [(n, text(rng, n % 2)) for n in range(200)]))
    )
    assert sum((score >= 0.3) == n % 2 for n, score, _ in scores) >= 197


def test_learns_stem_from_inflected_forms_in_three_documents(spark):
    rng = random.Random(14)

    def generate_inflected_text(is_toxic):
        return " ".join(
            [
                text(rng, False),
                *["vrexx" + suffix for suffix in rng.sample(SYLLABLES, 3 * is_toxic)],
            ]
        )

    labels = [(n, int(n < 3)) for n in range(40)]
    docs = documents(
        spark, [(n, generate_inflected_text(label)) for n, label in labels]
    )
    model = ToxicityModel.fit(docs, frame(spark, LABEL_SCHEMA, labels))
    scored_df = model.score(
        documents(spark, [(n, generate_inflected_text(n % 2)) for n in range(40)])
    )
    assert_rows(
        scored_df.selectExpr("doc_id", "int(score >= 0.3)"),
        [(n, n % 2) for n in range(40)],
    )


@pytest.mark.parametrize("n_toxic", [0, 7, len(EDGE_CASE_TEXTS)])
def test_fit_handles_edge_cases_and_single_class_labels(spark, n_toxic):
    docs = documents(spark, with_edge_case_ids(EDGE_CASE_TEXTS))
    labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [(n, int(n < n_toxic)) for n in range(len(EDGE_CASE_TEXTS))],
    )
    assert all(
        0 <= score <= 1
        for _, score, _ in collect_rows(ToxicityModel.fit(docs, labels_df).score(docs))
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    filler = " é ba" * 5000
    long_text = f"{filler} Quux, ba ZYX quux.{filler} vrexxunseen zyx{filler}"
    [(_, score, passages)] = collect_rows(
        model.score(documents(spark, [(1, long_text)]))
    )
    assert [long_text.encode()[start:end] for start, end, *_ in passages] == [
        b"Quux, ba ZYX quux",
        b"vrexxunseen zyx",
    ]
    assert score > 0.9 and all(p_value < 0.5 for *_, p_value in passages)


def test_does_not_flag_edge_cases_or_benign_words_from_duplicated_training_text(
    spark, model
):
    rows = with_edge_case_ids(["harmless harmless harmless", *EDGE_CASE_TEXTS])
    result = model.score(documents(spark, rows)).selectExpr(
        "doc_id", "score BETWEEN 0 AND 0.1", "passages"
    )
    assert_rows(result, [(doc_id, True, []) for doc_id, _ in rows])


def test_empty_input(spark):
    model = ToxicityModel.fit(documents(spark, []), frame(spark, LABEL_SCHEMA, []))
    assert_rows(model.score(documents(spark, [])), [])
    [(_, score, passages)] = collect_rows(model.score(documents(spark, [(1, "quux")])))
    assert score < 0.1 and not passages
