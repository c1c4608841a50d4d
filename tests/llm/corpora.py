"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.rows import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, included to catch name collisions.
CONFLICTING_COLUMNS = [
    "count",
    "size",
    "name",
    "position",
    "content",
    "score",
    "label",
    "kept",
    "rank",
    "row",
    "_salt",
]

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Élan élan ÉLAN",
    "élan élan élan",
    "two words",
    "nul\x00byte and\x1cseparators\x85\xa0 here",
    "nul\x00\x00byte",
    "汉字 🙂🙂 é ١٢٣ it's they'll  \n\n  x",
    "<|endoftext|> <turn>",
    "x" * 70_000,
    "la " * 30_000,
]


def words_of(text: str | None, fold_case: bool = True) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters if ``fold_case`` is set."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if fold_case else text
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words, with short words occurring more often than long ones."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3])))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, n_sentences: int) -> str:
    """Generate random capitalized sentences, a few per line."""
    sentences = [
        " ".join(generate_words(rng, rng.randint(4, 14))).capitalize()
        for _ in range(n_sentences)
    ]
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, source])`` rows, adding ``CONFLICTING_COLUMNS``."""
    padded = [
        (doc_id, text, None, *(source or [None])) for doc_id, text, *source in rows
    ]
    return (
        frame(spark, DOCUMENT_SCHEMA, padded)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("x")))
        .repartition(3)
    )


def with_edge_case_ids(texts: Iterable[str | None]) -> list[tuple]:
    """Assign sequential IDs, then append a duplicate row, an empty text with the same ID, and a null-ID row."""
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (rows[-1][0], ""), (None, "no id")]
