"""Test the NumPy helpers against pure Python reference implementations."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import words_of
from tidetable.llm.arrays import distinct_per_run, run_sums, slice_by_bytes
from tidetable.llm.perfect_hash import PerfectHash
from tidetable.llm.segments import maximal_segments
from tidetable.llm.words import LOWERCASE_TABLE, Words, mix64

TEXTS = st.lists(st.none() | st.text("aAbé\0 \n\t", max_size=40), max_size=6)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(texts, width):
    hashes, offsets = Words.of(
        pa.array(["skipped", *texts], pa.string())[1:], LOWERCASE_TABLE
    ).shingles(width)
    expected = [
        [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(words_of, texts)
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    shingles = sum(expected, [])
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 4), max_size=6), max_size=6))
def test_runs_are_summed_and_deduplicated(runs):
    values = np.array(sum(runs, []), np.int64)
    offsets = np.cumsum([0, *map(len, runs)])
    distinct, distinct_offsets = distinct_per_run(values, offsets)
    assert [distinct[a:b].tolist() for a, b in pairwise(distinct_offsets)] == [
        sorted(set(run)) for run in runs
    ]
    assert run_sums(values, offsets).tolist() == list(map(sum, runs))


def test_slice_by_bytes_covers_all_texts_without_splitting_them():
    texts = pa.array(["aaa", None, "b" * 20, "c", "", "dddd", "e"])
    assert slice_by_bytes(texts, 5) == [slice(0, 3), slice(3, 6), slice(6, 7)]
    assert slice_by_bytes(texts[:0]) == []


@hypothesis_settings
@given(st.integers(1, 300))
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = mix64(np.arange(size) * size)
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(size))


def find_maximal_segments(scores, start, end):
    """Find the shortest maximum-scoring segment by brute force, then recurse on both sides of it."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    score, _, a, b = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *find_maximal_segments(scores, start, a),
        (a, b - 1, score),
        *find_maximal_segments(scores, b, end),
    ]


@hypothesis_settings
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=24))
def test_maximal_segments_match_brute_force(scores):
    positive_scores = [
        (index, score) for index, score in enumerate(scores) if score > 0
    ]
    assert maximal_segments(positive_scores, 2) == find_maximal_segments(
        scores, 0, len(scores)
    )
