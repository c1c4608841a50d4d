"""Tests for text statistics against a pure-Python reference, and for boilerplate removal on synthetic hosts."""

import random
from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_edge_case_ids,
    words_of,
)
from tests.support.compare import assert_rows
from tidetable.llm.quality_rules import (
    STATISTIC_COLUMNS,
    QualityThresholds,
    apply_quality_rules,
    remove_boilerplate,
)


def statistics(text):
    words = words_of(text, fold_case=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_statistics_match_reference_on_edge_cases(spark):
    rng = random.Random(3)
    fragments = ["a", "b", "é", "B", "#", "<|", " ", " ", " ", "\n", "\r"]
    texts = [
        *("".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(200)),
        *EDGE_CASE_TEXTS,
    ]
    result = apply_quality_rules(documents(spark, with_edge_case_ids(texts)))
    expected = [(doc_id, *statistics(text)) for doc_id, text in enumerate(texts)]
    assert_rows(result.select("doc_id", *STATISTIC_COLUMNS, "base_failed"), expected)


def test_removes_frequent_lines_per_host_and_drops_mostly_boilerplate_documents(spark):
    rng = random.Random(4)
    boilerplate, duplicate_text, *bodies = (
        " ".join(generate_words(rng, 60)) for _ in range(8)
    )
    rows = [
        (0, f"{boilerplate} 2019\n{bodies[0]}", "a"),
        (1, f"{bodies[1]}\n\n{boilerplate.upper()}, 2024!", "a"),
        (2, f"{boilerplate} 1999\n{bodies[2]}\n {boilerplate}  2000", "a"),
        (3, f"{boilerplate} 2001\nlittle else", "a"),
        # A line may appear in up to three documents per host, and duplicate documents count once.
        *[(4 + n, f"{boilerplate} 2019\n{bodies[3 + n]}", None) for n in range(3)],
        *[(7 + n, duplicate_text, "a") for n in range(10)],
    ]
    docs = documents(spark, rows)
    result = apply_quality_rules(docs)
    expected = [
        (0, True, 60, [0]),
        (1, True, 60, [2]),
        (2, False, 60, [0, 2]),
        (3, False, 2, [0]),
    ]
    expected += [(doc_id, True, len(text.split()), []) for doc_id, text, _ in rows[4:]]
    assert_rows(
        result.select("doc_id", "kept", "words_left", "removed_lines"), expected
    )
    expected_cleaned = [
        (0, bodies[0]),
        (1, f"{bodies[1]}\n"),
        *[row[:2] for row in rows[4:]],
    ]
    assert_rows(remove_boilerplate(docs, result), expected_cleaned)

    count_limit_df = apply_quality_rules(
        docs, limits=QualityThresholds(max_line_documents=2, max_line_percent=100)
    )
    assert_rows(
        count_limit_df.filter("size(removed_lines) > 0").select("doc_id"),
        [(n,) for n in range(7)],
    )


def test_empty_input(spark):
    assert_rows(apply_quality_rules(documents(spark, [])), [])
