"""Exact deduplication using deterministic block IDs and only built-in Spark SQL functions.

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer
content ID (the ``name`` column). Adjacent IDs are paired and assigned new IDs, level by level, until
each text has a single ID (based on Karp, Miller and Rosenberg, 1972). IDs come from comparing
contents, and hashes are used only for partitioning, so different texts never share a signature.
"""

from __future__ import annotations

import string
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from tidetable.llm.corpus import select_unique_documents
from tidetable.llm.plans import TempTables, with_group_aggregates
from tidetable.plans.materialize import materialize

N_BUCKETS = 1 << 24

# To avoid skew, contents that are frequent in a 1% document sample get their IDs before the shuffle.
SAMPLE_ONE_IN = 100
HOT_SAMPLE_THRESHOLD = 3
MAX_HOT_CONTENTS = 4096


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def find_exact_duplicates(
    docs: DataFrame, *, fold_case: bool = True, block_bytes: int = 1024
) -> DataFrame:
    """Group documents with identical text and mark the largest ``doc_id`` in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document. With
    ``fold_case``, matching ignores ASCII case. Null text is treated as empty. Rows are first
    deduplicated by ID, keeping the greatest text and dropping null IDs. Texts of any length are
    distributed across tasks by block. Empty input produces an empty result.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    text = ascii_lower(col("text")) if fold_case else col("text")
    contents = select_unique_documents(docs).select(
        "doc_id", text.cast("binary").alias("content")
    )
    signatures = _compute_document_signatures(_split_into_blocks(contents, block_bytes))
    groups = with_group_aggregates(
        signatures,
        ["level", "name"],
        "doc_id",
        keep_id=F.max("doc_id"),
        group_size=F.count("*"),
    )
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def _split_into_blocks(contents: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, with its ``position`` and the ``last`` block position in its document."""
    last_position = floor(greatest(length("content") - 1, lit(0)) / block_bytes).cast(
        "int"
    )
    exploded = contents.withColumn("position", explode(sequence(lit(0), last_position)))
    block = substring("content", col("position") * block_bytes + 1, block_bytes)
    return exploded.select(
        "doc_id", "position", last_position.alias("last"), block.alias("content")
    )


def _compute_document_signatures(blocks: DataFrame) -> DataFrame:
    """Return the ``level`` at which each document reduces to one block, and that block's ID (``name``)."""
    signatures_by_level = []
    with TempTables(blocks.sparkSession) as temp_tables:
        for level in count():
            block_ids = temp_tables.store(_assign_content_ids(blocks))
            signatures_by_level.append(
                block_ids.filter("last = 0").select(
                    "doc_id", lit(level).alias("level"), "name"
                )
            )
            if not block_ids.agg(F.max("last")).first()[0]:
                break
            blocks = _pair_adjacent_ids(block_ids.filter("last > 0"))
        return materialize(reduce(DataFrame.union, signatures_by_level))


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs to form the next level's contents, padding an unpaired final ID with 0."""
    parent_positions = [
        shiftright(column, 1).alias(column) for column in ("position", "last")
    ]
    pair_fields = [
        F.sum(when(col("position") % 2 == parity, col("name")).otherwise(0)).alias(side)
        for parity, side in enumerate(("left", "right"))
    ]
    return block_ids.groupBy("doc_id", *parent_positions).agg(
        struct(*pair_fields).alias("content")
    )


def _assign_content_ids(blocks: DataFrame) -> DataFrame:
    """Replace contents with non-zero IDs that are equal if and only if the contents are equal.

    An ID encodes the content's hash bucket and its rank within that bucket. Hot contents already have
    IDs, so their rows are shuffled without the content and spread across all buckets to avoid skew.
    """
    joined = blocks.join(broadcast(_assign_hot_content_ids(blocks)), "content", "left")
    is_cold = col("hot_name").isNull()
    bucket_hash = when(is_cold, xxhash64("content")).otherwise(
        xxhash64("doc_id", "position")
    )
    bucketed = joined.withColumns(
        {
            "bucket": pmod(bucket_hash, lit(N_BUCKETS)),
            "content": when(is_cold, col("content")),
        }
    )
    rank = (
        dense_rank().over(Window.partitionBy("bucket").orderBy("content")).cast("long")
    )
    content_id = coalesce("hot_name", rank * N_BUCKETS + col("bucket"))
    return bucketed.select("doc_id", "position", "last", content_id.alias("name"))


def _assign_hot_content_ids(blocks: DataFrame) -> DataFrame:
    """Assign negative IDs to the most frequent contents. The selection affects only the plan, not the result."""
    sample = blocks.filter(pmod(xxhash64("doc_id"), lit(SAMPLE_ONE_IN)) == 0)
    frequent = (
        sample.groupBy("content").count().filter(col("count") >= HOT_SAMPLE_THRESHOLD)
    )
    hot_contents = frequent.orderBy(desc("count"), "content").limit(MAX_HOT_CONTENTS)
    return hot_contents.select(
        "content", (-row_number().over(Window.orderBy("content"))).alias("hot_name")
    )
