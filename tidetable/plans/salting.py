"""Salt the hot keys of a skewed join to distribute them across tasks.

One side is salted and the other is replicated per salt, so every matching pair is still joined
exactly once. Only the listed keys incur the overhead, and both steps support streaming DataFrames.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

from tidetable.plans.sampling import (
    MAX_FETCHED_ROWS,
    bounded_sample,
    get_hot_key_threshold,
)
from tidetable.session import get_shuffle_partitions

SAMPLES_PER_HOT_KEY = 20


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the ``key`` column, each distributed across ``ways`` salt buckets."""

    key: str
    values: Sequence[object] = ()
    ways: int = 1

    @classmethod
    def find(
        cls,
        df: DataFrame,
        key: str,
        min_rows: int | None = None,
        extra_join_keys: Sequence[str] = (),
    ) -> HotKeys:
        """Sample ``df`` to detect keys with roughly ``min_rows`` rows or more.

        Returns at most one key per shuffle partition, most frequent first. A key excluded by
        this limit cannot be larger than the average partition.

        Args:
            extra_join_keys: additional join columns. A key is not hot if they already distribute it.
        """
        spark = df.sparkSession
        min_rows = min_rows or get_hot_key_threshold(spark)
        n_partitions = get_shuffle_partitions(spark)
        min_samples = min(min_rows, SAMPLES_PER_HOT_KEY)
        sample = bounded_sample(
            df.select(key, *extra_join_keys).dropna(),
            min_samples / min_rows,
            MAX_FETCHED_ROWS,
        )
        top_key_counts = Counter(zip(*sample.to_pydict().values())).most_common(
            n_partitions
        )
        hot_values = dict.fromkeys(
            join_key[0]
            for join_key, n_samples in top_key_counts
            if n_samples >= min_samples
        )
        return cls(key, list(hot_values), n_partitions)

    def scatter(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Add a salt column. It depends only on the row's values, so task retries are deterministic."""
        key = col(self.key)
        salt = pmod(F.hash(*df.columns), lit(self.ways))
        is_hot = key.isNull() | key.isin(list(self.values))
        return df.withColumn(salt_column, when(is_hot, salt).otherwise(0))

    def replicate(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row once for every possible salt of its key."""
        max_salt = when(col(self.key).isin(list(self.values)), self.ways - 1).otherwise(
            0
        )
        return df.withColumn(salt_column, explode(sequence(lit(0), max_salt)))
