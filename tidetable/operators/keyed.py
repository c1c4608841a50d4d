"""Sorted collection, prefix aggregation and sampling by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    left,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tidetable.functions.measures import Measures
from tidetable.plans.pieces import RANGE_ID, RangePartitioner

HASH_RANGE = 2**32


def collect_sorted(
    df: DataFrame, keys: Sequence[str], value_col: str, order: str, output_col: str
) -> DataFrame:
    """Collect each key's values into an array, sorted by ``order`` (nulls last) and then by value.

    Hot keys are range-partitioned and sorted in parallel, then the sorted arrays are concatenated.
    """
    entry = struct(
        col(order).isNull().alias("is_last"), col(order).alias("order"), value_col
    )
    entries_df = df.select(*keys, entry.alias("_entry"))
    partitioner = RangePartitioner.find(entries_df, keys, "_entry")
    sorted_values = sort_array(collect_list("_entry"))[value_col]
    collected_df = (
        partitioner.label(entries_df)
        .groupBy(*partitioner.columns)
        .agg(sorted_values.alias(output_col))
    )
    if not partitioner.is_split:
        return collected_df
    concatenated = flatten(
        sort_array(collect_list(struct(RANGE_ID, output_col)))[output_col]
    )
    return collected_df.groupBy(*keys).agg(concatenated.alias(output_col))


def aggregate_by_prefix(df: DataFrame, text_col: str, measures: Measures) -> DataFrame:
    """Aggregate measures for every ``prefix`` of the non-empty strings in ``text_col``.

    Rows are pre-aggregated by text, so a frequent value is exploded only once.
    """
    partial_df = measures.start(df.filter(length(text_col) > 0), [text_col])
    exploded_df = partial_df.withColumn(
        "_length", explode(sequence(lit(1), length(text_col)))
    )
    return measures.combine(exploded_df, [left(text_col, "_length").alias("prefix")])


def sample_by_key(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Sample about ``fraction`` of the non-null keys, keeping all their rows. Supports streaming.

    Sampling depends only on the key's hash, so a smaller fraction yields a subset of a larger one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The fraction must lie from 0 to 1")
    is_sampled = pmod(xxhash64(key), lit(HASH_RANGE)) < round(fraction * HASH_RANGE)
    return df.filter(col(key).isNotNull() & is_sampled)
