"""Rule-based quality filtering using text statistics and per-host line frequencies.

Boilerplate such as menus, footers and notices repeats across a host's pages. Lines are normalised
and hashed, and their document frequencies are computed per host. Lines above the thresholds are
removed, and documents with too little remaining text are rejected. Boilerplate detection shuffles
only hashes and counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from tidetable.llm.arrays import (
    distinct_per_run,
    map_chunks,
    run_indices,
    concat_ranges,
    run_sums,
)
from tidetable.llm.corpus import text_or_empty, select_unique_documents
from tidetable.llm.plans import salted_lookup_join, with_group_aggregates
from tidetable.llm.words import (
    WHITESPACE_TABLE,
    NEWLINE,
    STRIP_PUNCTUATION_TABLE,
    Words,
    hash_spans,
    mix64,
)
from tidetable.plans.materialize import materialize

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
LINE_NORMALIZATION_TABLE = STRIP_PUNCTUATION_TABLE.translate(
    bytes.maketrans(b"123456789", b"000000000")
)

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
PROFILE_SCHEMA = f"""
    doc_id long, host long, text_hash long, {", ".join(f"{name} long" for name in STATISTIC_COLUMNS)},
    lines array<struct<number: long, line_hash: long, line_words: long>>
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for per-document checks, boilerplate detection and minimum remaining content.

    A line is boilerplate if it occurs in more than ``max_line_documents`` of its host's documents,
    or if it exceeds both ``max_line_percent`` of them and ``tolerated_line_documents``. Exact
    duplicate texts count once, so that repeatedly fetched pages are not mistaken for boilerplate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 100
    max_line_percent: int = 1
    tolerated_line_documents: int = 3
    min_words_left: int = 20
    min_percent_left: int = 30


def apply_quality_rules(
    docs: DataFrame,
    *,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate the quality rules for each document.

    Words are split on ASCII whitespace and lines on newlines. Returns ``doc_id`` and:
    - ``n_words``, ``word_chars``: the number of words and of code points in those words;
    - ``n_symbols``: the number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line in the text;
    - ``n_repeat_words``: the number of words covered by a repeated word trigram;
    - ``base_failed``: whether the text is too short or too repetitive;
    - ``removed_lines``: the zero-based line numbers of boilerplate lines;
    - ``words_left``: the word count after boilerplate removal;
    - ``kept``: false if the base checks fail or boilerplate removal leaves too little text.

    Line comparison across documents ignores ASCII case, ASCII punctuation, spacing and digit values.
    Null or empty text has no words and fails, and long text is not truncated. Null hosts form their
    own group. Rows are deduplicated by ID, keeping the maximum text, and null IDs are dropped.
    Empty input produces empty output.
    """
    texts = select_unique_documents(docs, xxhash64(host_col).alias("host")).withColumn(
        "text_hash", xxhash64("text")
    )
    profiles = materialize(map_chunks(texts, _compute_profiles, PROFILE_SCHEMA))
    lines = profiles.select("doc_id", "host", "text_hash", inline("lines"))
    removed_lines = salted_lookup_join(
        lines,
        _find_boilerplate_lines(profiles, limits),
        ["host", "line_hash"],
        "doc_id",
    )
    removal_stats = removed_lines.groupBy("doc_id").agg(
        sort_array(collect_list("number")).alias("numbers"),
        F.sum("line_words").alias("words_lost"),
    )

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    words_left = n_words - coalesce("words_lost", lit(0))
    too_few_words_left = (words_left < limits.min_words_left) | (
        100 * words_left < limits.min_percent_left * n_words
    )
    return profiles.join(removal_stats, "doc_id", "left").select(
        "doc_id",
        *STATISTIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~(too_few_words_left & (words_left < n_words))).alias("kept"),
        words_left.alias("words_left"),
        coalesce("numbers", array()).alias("removed_lines"),
    )


def remove_boilerplate(docs: DataFrame, rule_results: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for documents that passed the rules, with boilerplate lines removed."""
    passed_df = select_unique_documents(docs).join(
        rule_results.filter("kept").select("doc_id", "removed_lines"), "doc_id"
    )
    split_df = passed_df.withColumn("lines", split(text_or_empty(), "\n"))
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    retained_lines = transform(retained_indices, lambda index: col("lines")[index])
    return split_df.select("doc_id", array_join(retained_lines, "\n").alias("text"))


def _find_boilerplate_lines(
    profiles: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the ``host`` and ``line_hash`` of lines that exceed the document frequency thresholds."""
    texts = profiles.select(
        "host", "text_hash", array_distinct("lines.line_hash").alias("hashes")
    )
    with_host_counts = with_group_aggregates(
        texts.distinct(), ["host"], "text_hash", host_documents=count("*")
    )
    lines = with_host_counts.select(
        "host", "host_documents", explode("hashes").alias("line_hash")
    )
    counts = lines.groupBy("host", "host_documents", "line_hash").count()
    n_documents = col("count")
    exceeds_max_percent = 100 * n_documents > limits.max_line_percent * col(
        "host_documents"
    )
    is_boilerplate = (n_documents > limits.max_line_documents) | (
        exceeds_max_percent & (n_documents > limits.tolerated_line_documents)
    )
    return counts.filter(is_boilerplate).select("host", "line_hash")


def _compute_profiles(chunk: pa.RecordBatch) -> list:
    words = Words.of(chunk["text"], WHITESPACE_TABLE)
    line_offsets = np.concatenate([[0], np.flatnonzero(words.raw == NEWLINE) + 1])
    words_per_line = np.diff(np.searchsorted(words.starts, line_offsets))
    is_continuation = (words.raw & 0xC0) == 0x80
    return [
        chunk["doc_id"],
        chunk["host"],
        chunk["text_hash"],
        words.counts,
        run_sums(words.lengths, words.bounds) - words.count_bytes(is_continuation),
        words.count_bytes(IS_SYMBOL[words.raw]),
        _count_duplicate_lines(words, line_offsets, words_per_line),
        _count_repeated_words(words),
        _hash_normalised_lines(
            Words.of(chunk["text"], LINE_NORMALIZATION_TABLE),
            line_offsets,
            words_per_line,
        ),
    ]


def _count_duplicate_lines(
    words: Words, line_offsets: np.ndarray, words_per_line: np.ndarray
) -> np.ndarray:
    starts = line_offsets[:-1][words_per_line > 0]
    lengths = np.diff(line_offsets)[words_per_line > 0]
    bounds = np.searchsorted(starts, words.offsets)
    _, distinct_bounds = distinct_per_run(
        hash_spans(words.raw, starts, lengths), bounds
    )
    return np.diff(bounds - distinct_bounds)


def _count_repeated_words(words: Words, shingle_size: int = 3) -> np.ndarray:
    shingles, bounds = words.shingles(shingle_size)
    n_shingles = np.diff(bounds)
    keys = shingles + np.repeat(mix64(np.arange(len(n_shingles))), n_shingles)
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = concat_ranges(words.bounds[:-1], n_shingles)[
        order[np.concatenate([duplicates, duplicates + 1])]
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[repeat_starts[:, None] + np.arange(shingle_size)] = True
    return run_sums(is_repeated, words.bounds)


def _hash_normalised_lines(
    normalised_words: Words, line_offsets: np.ndarray, words_per_line: np.ndarray
) -> pa.Array:
    """Return the line number, hash and word count of each non-blank line, grouped by text."""
    word_bounds = np.searchsorted(normalised_words.starts, line_offsets)
    word_positions = concat_ranges(0, np.diff(word_bounds)).astype(np.uint64)
    hashes = run_sums(
        mix64(normalised_words.hashes() + word_positions), word_bounds
    ).view(np.int64)
    first_lines = np.searchsorted(line_offsets, normalised_words.offsets)
    non_blank = np.flatnonzero(words_per_line)
    bounds = np.searchsorted(non_blank, first_lines)
    fields = [
        non_blank - first_lines[run_indices(np.diff(bounds))],
        hashes[non_blank],
        words_per_line[non_blank],
    ]
    lines = pa.StructArray.from_arrays(fields, ["number", "line_hash", "line_words"])
    return pa.ListArray.from_arrays(bounds, lines)
