"""Test that block-based exact deduplication groups texts if and only if they are equal."""

import random

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_edge_case_ids
from tests.support.compare import assert_rows
from tests.support.rows import group_by_key
from tidetable.llm.exact_dedup import find_exact_duplicates


def expected_groups(texts, normalize):
    groups = group_by_key(
        enumerate(texts), lambda row: normalize((row[1] or "").encode())
    ).values()
    return [
        (doc_id, group[-1][0], len(group), doc_id == group[-1][0])
        for group in groups
        for doc_id, _ in group
    ]


def test_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "X" * 70_000, "x" * 69_999 + "y"]
    result = find_exact_duplicates(
        documents(spark, with_edge_case_ids(texts)), block_bytes=20_000
    )
    assert_rows(result, expected_groups(texts, bytes.lower))


def test_shared_blocks_and_skewed_duplicates(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aA", k=rng.randint(0, 11))) for _ in range(2000)] + [
        "aAaaAAa"
    ] * 1000
    result = find_exact_duplicates(
        documents(spark, enumerate(texts)), fold_case=False, block_bytes=2
    )
    assert_rows(result, expected_groups(texts, bytes))


def test_empty_input(spark):
    assert_rows(find_exact_duplicates(documents(spark, [])), [])
