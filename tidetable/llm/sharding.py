"""Sharding by proportional stratified interleaving, using only Spark SQL functions.

The rows of each stratum are ordered by a seeded hash and spaced evenly over the unit interval.
Sorting all rows by that fraction interleaves the strata, so every contiguous range has the same mix
as the full dataset. Shards are equal-sized ranges of that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tidetable.session import get_shuffle_partitions

BANDS_PER_PARTITION = 8


def assign_shards(
    docs: DataFrame, n_shards: int, *, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    Shard sizes differ by at most one row. If ids are unique, the result depends only on the ids,
    strata and seed. No rows are dropped: null is treated as its own stratum, and rows with duplicate
    or null ids get consecutive ranks in their stratum, ordered by a content hash so that task retries
    are deterministic. Existing ``shard`` and ``slot`` columns are replaced, and all other columns
    are preserved. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    hashed_df = docs.drop("shard", "slot").select(
        struct("*").alias("row"),
        struct(col(stratum).alias("name")).alias("stratum"),
        _uniform_hash(seed, col("doc_id")).alias("fraction"),
        xxhash64(struct("*").cast("string")).alias("contents"),
    )

    def space_evenly(ties: Sequence[str]) -> DataFrame:
        # Offset each stratum so that many small strata don't collide on the same fractions.
        fraction = (col("rank") + _uniform_hash(seed, col("stratum"))) / col("total")
        return _with_group_rank(hashed_df, hashed_df, ["stratum"], ties).select(
            "row", "stratum", fraction.alias("fraction")
        )

    # Tie-breaking doesn't change the set of fractions, so count them without reading row contents.
    ranked_df = _with_group_rank(
        space_evenly(["contents"]), space_evenly([]), [], ties=["stratum"]
    )

    sharded_df = ranked_df.withColumn("shard", expr(f"rank * {n_shards} DIV total"))
    slot = expr(f"rank - (shard * total + {n_shards - 1}) DIV {n_shards}")
    return sharded_df.select("row.*", col("shard").cast("int"), slot.alias("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard. Reading its files in name order yields rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _uniform_hash(seed: int, value: Column) -> Column:
    """Hash a value to a deterministic number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), value), 11) / float(1 << 53)


def _with_group_rank(
    df: DataFrame, fractions_df: DataFrame, keys: Sequence[str], ties: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``rank`` by ``fraction`` within its group, and the group size as ``total``.

    Rows are numbered within narrow bands of the fraction, so only a group's band counts, a few per
    shuffle partition, are gathered in a single task. The counts come from ``fractions_df``, which must
    have the same keys and fractions as ``df``.
    """
    band = floor(
        col("fraction")
        * (BANDS_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
    )
    group_window = Window.partitionBy(*keys)
    band_counts_df = fractions_df.groupBy(*keys, band.alias("band")).count()
    offsets_df = band_counts_df.select(
        *keys,
        "band",
        (F.sum("count").over(group_window.orderBy("band")) - col("count")).alias(
            "before"
        ),
        F.sum("count").over(group_window).alias("total"),
    )
    rank_in_band = row_number().over(
        Window.partitionBy(*keys, "band").orderBy("fraction", *ties)
    )
    numbered_df = (
        df.withColumn("band", band)
        .withColumn("in_band", rank_in_band)
        .join(offsets_df, [*keys, "band"])
    )
    return numbered_df.withColumn("rank", col("before") + col("in_band") - 1)
