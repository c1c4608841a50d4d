"""Tests for the GRU forward pass and gradients, and for language model scoring."""

import random
from collections import Counter
from dataclasses import replace
from math import log10

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_edge_case_ids,
    words_of,
)
from tests.support.compare import assert_rows, collect_rows
from tidetable.llm.gru import END_TOKEN_ID, Gru, GruShape, ForwardPass
from tidetable.llm.language_model import LanguageModel, ModelSettings

SHAPE = GruShape(n_classes=3, class_size=4, embedding=3, hidden=4)
SMALL_MODEL_SETTINGS = ModelSettings(
    GruShape(6, 6, 8, 12), n_groups=8, max_cached_words=40
)


@pytest.fixture
def network():
    n_weights = len(SHAPE.initial_weights(np.ones(SHAPE.n_units)))
    return Gru(SHAPE, np.random.default_rng(0).normal(0, 0.7, n_weights))


def reference_log_likelihood(network, token_ids):
    """Compute the log-likelihood of a token sequence using the standard GRU equations."""
    state = np.zeros(SHAPE.hidden)
    previous_id = END_TOKEN_ID
    total = 0.0
    for token_id in token_ids:
        input_proj = np.split(
            network.inputs @ np.append(network.embeddings[previous_id], 1), 3
        )
        hidden_proj = np.split(network.recurrent @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(token_id, SHAPE.class_size)
        for weights, target in (
            (network.classes, class_id),
            (network.members[class_id], member_id),
        ):
            logits = np.append(state, 1) @ weights
            total += logits[target] - np.log(np.exp(logits).sum())
        previous_id = token_id
    return total


def test_hidden_state_is_carried_across_full_sequences(network):
    rng = random.Random(8)
    texts = [
        [*rng.choices(range(1, 12), k=length), END_TOKEN_ID]
        for length in (0, 150, 31, 32, 5, 150)
    ]
    totals = network.log_likelihoods(
        np.array(sum(texts, []), np.uint16), np.cumsum([0, *map(len, texts)])
    )
    assert totals == pytest.approx(
        [reference_log_likelihood(network, text) for text in texts]
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    token_ids = rng.integers(0, 12, (7, 3), np.uint16)
    mask = rng.random((6, 3)) < 0.8
    token_ids[3, 1], state = END_TOKEN_ID, rng.normal(size=(SHAPE.hidden, 3))

    def loss(weights):
        return (
            -ForwardPass(Gru(SHAPE, weights), state, token_ids[:-1], token_ids[1:])
            .log_probabilities()[mask]
            .sum()
        )

    deltas = 1e-6 * np.eye(len(network.weights))
    expected = [
        (loss(network.weights + delta) - loss(network.weights - delta)) / 2e-6
        for delta in deltas
    ]
    assert ForwardPass(network, state, token_ids[:-1], token_ids[1:]).gradient(
        mask
    ) == pytest.approx(expected, abs=1e-6)


def test_counts_are_exact_on_edge_cases_regardless_of_cache_size(spark):
    rng = random.Random(9)
    train_texts = [
        *(" ".join(generate_words(rng, 30)) for _ in range(40)),
        *EDGE_CASE_TEXTS[:8],
    ]
    texts = [*train_texts[:5], " ".join(generate_words(rng, 200)), *EDGE_CASE_TEXTS]
    counts = Counter(token for text in train_texts for token in [*words_of(text), ""])
    total = counts.total() + 0.5 * (len(counts) + 1)

    def expected_scores(text):
        frequencies = [counts[token] for token in [*words_of(text), ""]]
        return (
            len(frequencies),
            sum(map(bool, frequencies)),
            sum(log10((count + 0.5) / total) for count in frequencies),
        )

    model = LanguageModel.fit(
        documents(spark, with_edge_case_ids(train_texts)), SMALL_MODEL_SETTINGS
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    docs = documents(spark, with_edge_case_ids(texts))
    scores = collect_rows(model.score(docs))
    assert_rows(
        [row[:-1] for row in scores],
        [(n, *expected_scores(text)) for n, text in enumerate(texts)],
    )
    assert all(-np.inf < row[-1] < 0 for row in scores)

    truncated_shortlist = replace(
        model.shortlist,
        words=model.shortlist.words[:28],
        counts=model.shortlist.counts[:28],
    )
    assert_rows(replace(model, shortlist=truncated_shortlist).score(docs), scores)


def test_learns_word_order(spark):
    rng = random.Random(10)
    cycle = [f"w{n}" for n in range(12)]
    texts = [(cycle * 6)[start : start + 50] for start in rng.choices(range(12), k=300)]
    model = LanguageModel.fit(
        documents(spark, enumerate(map(" ".join, texts))), SMALL_MODEL_SETTINGS
    )
    held_out = [cycle * 3, rng.sample(cycle * 3, 36)]
    ordered, shuffled = sorted(
        model.score(documents(spark, enumerate(map(" ".join, held_out)))).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 3 and shuffled.score < shuffled.base_score
    )


def test_empty_input(spark):
    model = LanguageModel.fit(
        documents(spark, []), replace(SMALL_MODEL_SETTINGS, n_shares=1)
    )
    assert_rows(model.score(documents(spark, [])), [])
    [scores] = collect_rows(model.score(documents(spark, [(1, "a b")])))
    assert scores == pytest.approx((1, 3, 0, 0, -3 * log10(36)), abs=1e-5)
