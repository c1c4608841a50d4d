"""Tests that the Jaccard join finds the same groups as a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_edge_case_ids,
    words_of,
)
from tests.support.compare import assert_rows
from tests.support.rows import frame
from tidetable.llm import jaccard_join, prefixes
from tidetable.llm.components import find_component_roots
from tidetable.llm.jaccard_join import find_similar_groups, find_similar_pairs
from tidetable.llm.plans import BROADCAST_ROWS_SETTING, TempTables
from tidetable.llm.prefixes import SimilaritySettings, choose_required_matches
from tidetable.session import overridden


def find_connected_components(n_nodes, edges):
    groups = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(groups[node] for node in edge)
        if low != high:
            groups = [low if group == high else group for group in groups]
    return groups


def shingle_sets(texts, width=5):
    return [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]


def all_links(sets, percent=75):
    sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in sizes
        if 100 * overlap >= percent * union > 0
    ]


def brute_force_groups(texts, settings=SimilaritySettings()):
    sets = shingle_sets(texts, settings.shingle_words)
    edges = [edge[:2] for edge in all_links(sets, settings.percent)]
    return list(
        zip(
            range(len(sets)),
            map(len, sets),
            find_connected_components(len(sets), edges),
        )
    )


def generate_near_duplicates(rng, n_texts, n_words):
    """Generate texts by lightly editing earlier ones, so many pairs fall near any similarity threshold."""
    texts = [generate_words(rng, n_words) for _ in range(8)]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randint(0, 2)] = generate_words(
                rng, rng.randint(0, 2)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_handles_edge_cases_and_similarity_equal_to_threshold(spark):
    texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "k l m n o p",
        "k l m n o p q",
        "two  WORDS\n",
        *EDGE_CASE_TEXTS,
    ]
    expected = brute_force_groups(texts)
    assert [group for *_, group in expected[:4]] == [0, 0, 2, 3]
    assert_rows(
        find_similar_groups(documents(spark, with_edge_case_ids(texts))), expected
    )


def test_near_duplicate_groups_match_brute_force(spark):
    texts = generate_near_duplicates(random.Random(5), 400, 70)
    assert_rows(
        find_similar_groups(documents(spark, enumerate(texts))),
        brute_force_groups(texts),
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(random.Random(8), 400, 70)
    sets, (members_df, pairs_df) = shingle_sets(texts), find_similar_pairs(
        documents(spark, enumerate(texts))
    )
    assert_rows(
        members_df,
        [
            (doc_id, len(shingles), sets.index(shingles))
            for doc_id, shingles in enumerate(sets)
        ],
    )
    deduplicated = [
        shingles if sets.index(shingles) == doc_id else set()
        for doc_id, shingles in enumerate(sets)
    ]
    assert_rows(pairs_df, all_links(deduplicated))


def test_handles_hot_shingles_and_long_posting_lists_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(prefixes, "SAMPLE_ONE_IN", 4)
    monkeypatch.setattr(jaccard_join, "CELL_POSTINGS", 5)
    texts = generate_near_duplicates(random.Random(6), 400, 12)
    settings = SimilaritySettings(2, 60, max_matches=3)
    with overridden(spark, {BROADCAST_ROWS_SETTING: "0"}):
        result = find_similar_groups(documents(spark, enumerate(texts)), settings)
    assert_rows(result, brute_force_groups(texts, settings))


def test_empty_input(spark):
    assert_rows(find_similar_groups(documents(spark, [])), [])


def test_prefix_extends_until_token_cost_exceeds_savings():
    frequencies = np.array([9, 9, 9, 9, 9, 9, 9, 5000, 5000, 5000])
    starts = np.array([0, 0, 5, 6, 0])
    sizes = np.array([900, 8, 900, 900, 900])
    max_matches = np.array([4, 4, 4, 4, 3])
    assert choose_required_matches(
        frequencies, starts, starts + 1, sizes, max_matches
    ).tolist() == [4, 1, 2, 1, 3]


@pytest.mark.parametrize("shuffled", [False, True])
def test_finds_component_roots_of_long_chains(spark, shuffled):
    nodes = random.Random(7).sample(range(60), 60) if shuffled else list(range(60))
    edges = [(a, b) for a, b in zip(nodes, nodes[1:]) if a != 40]
    expected = [
        (node, root)
        for node, root in enumerate(find_connected_components(60, edges))
        if node != root
    ]
    with TempTables(spark) as temp_tables:
        assert_rows(
            find_component_roots(frame(spark, "a long, b long", edges), temp_tables),
            expected,
        )
