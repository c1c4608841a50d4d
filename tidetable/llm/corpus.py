"""Helpers for preparing input documents and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    max_by,
    struct,
    xxhash64,
)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the greatest ``text`` and dropping null IDs.

    Uniqueness is checked on the IDs alone first, to avoid shuffling a corpus with no duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    id_counts = docs.groupBy("doc_id").agg(count("*").alias("n_rows"))
    if (id_counts.agg(F.max("n_rows")).first()[0] or 0) <= 1:
        return docs
    candidates = docs.select("doc_id", struct("*").alias("row"), text_or_empty())
    max_row = max_by("row", struct("text", col("row").cast("string")))
    return candidates.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_unique_documents(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_columns``, deduplicated by ID."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text_or_empty(), *extra_columns)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate selecting one of ``n_folds`` deterministic folds by the CRC32 of ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def sample_labels(labels: DataFrame, column: str, max_labels: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_labels`` rows with ``doc_id`` and a boolean ``label``.

    Null labels are ignored. A document with conflicting labels is treated as positive.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col(column).cast("boolean").alias("label")
    ).dropna()
    resolved_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return resolved_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labels)
