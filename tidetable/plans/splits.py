"""Salt the hot keys of a skewed join in which both sides are large.

A key that is hot on one side is salted there and replicated per salt on the other side, so every
matching pair is still joined exactly once. A key that is hot on both sides uses every combination
of left and right salts.

In an outer join, every replica of a row could be emitted as unmatched, so only the replica with
salt 0 is allowed to be. That replica is also joined to *sentinel rows*: a small subset of the
salted rows that is sufficient to determine whether it has any match.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as arrow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, sequence, when

from tidetable.functions.time import START_OF_TIME_MS
from tidetable.plans.salting import SAMPLES_PER_HOT_KEY
from tidetable.plans.sampling import (
    MAX_FETCHED_ROWS,
    bounded_sample,
    get_hot_key_threshold,
)
from tidetable.session import get_shuffle_partitions

SALT_COLUMNS = ("_left_salt", "_right_salt")
SENTINEL_COLUMNS = ("_left_witness", "_right_witness")

# For each side, the join types that preserve unmatched rows from the other side.
JOINS_PRESERVING_OTHER_SIDE = (("right", "full"), ("left", "full"))


class SkewSplit(NamedTuple):
    """A hot key whose pairs with a match time after ``after_ms`` are distributed across ``ways`` tasks.

    A stream can be restarted with additional splits, provided that no row it has already read has
    a match time after their ``after_ms``.
    """

    value: object
    ways: int
    after_ms: int = START_OF_TIME_MS


@dataclass(frozen=True)
class SkewSplits:
    """The values of the ``key`` column to salt on the left and right sides of a join."""

    key: str
    left: Sequence[SkewSplit] = ()
    right: Sequence[SkewSplit] = ()

    @classmethod
    def find(
        cls,
        key: str,
        left: DataFrame,
        right: DataFrame,
        extra_join_keys: Sequence[str] = (),
    ) -> SkewSplits:
        """Sample both sides to detect hot keys.

        A key's salt count is proportional to its row count, up to the number of shuffle partitions.

        Args:
            extra_join_keys: additional join columns. A key is not hot if they already distribute it.
        """
        # Join output is quadratic in a key's row count, so the threshold is far lower than for a lookup.
        min_rows = 8 * get_hot_key_threshold(left.sparkSession) ** 0.5
        n_partitions = get_shuffle_partitions(left.sparkSession)
        sides = [
            df.select(lit(side).alias("_side"), key, *extra_join_keys)
            for side, df in enumerate((left, right))
        ]
        fraction = min(1.0, SAMPLES_PER_HOT_KEY / min_rows)
        sample = bounded_sample(
            sides[0].union(sides[1]).dropna(), fraction, MAX_FETCHED_ROWS
        )
        splits_by_side: tuple[dict, dict] = {}, {}
        for (side, value, *_), n_samples in Counter(
            zip(*sample.to_pydict().values())
        ).most_common(2 * n_partitions):
            if n_samples >= fraction * min_rows:
                salt_count = min(
                    n_partitions, round(2 * n_samples / (fraction * min_rows))
                )
                splits_by_side[side].setdefault(value, SkewSplit(value, salt_count))
        return cls(key, *[list(splits.values()) for splits in splits_by_side])

    def salted(
        self,
        sides: Sequence[DataFrame],
        how: str,
        match_time_ms: Column,
        group_exprs: Sequence[Column],
        time_column: str,
    ) -> list[DataFrame]:
        """Add the ``SALT_COLUMNS`` join keys to both sides. The schemas do not depend on the splits.

        Args:
            match_time_ms: a time that is the same for both rows of any matching pair.
            group_exprs: grouping expressions, chosen so that a row that matches any row of a group
                also matches the group's earliest or latest row by ``time_column``.
        """
        sides, salt_counts = list(sides), [
            self._ways(splits, match_time_ms) for splits in (self.left, self.right)
        ]
        for side, (splits, salt_column, sentinel_column) in enumerate(
            zip((self.left, self.right), SALT_COLUMNS, SENTINEL_COLUMNS)
        ):
            df = sides[side].withColumn(
                salt_column, pmod(F.hash(*sides[side].columns), salt_counts[side])
            )
            # This is always false, but unlike a literal it is not optimized out of the streaming state.
            df = df.withColumn(sentinel_column, col(salt_column) < 0)
            needs_sentinels = splits and how in JOINS_PRESERVING_OTHER_SIDE[side]
            sides[side] = (
                _with_sentinel_rows(
                    df, salt_column, sentinel_column, group_exprs, time_column
                )
                if needs_sentinels
                else df
            )
        replica_salts = [explode(sequence(lit(0), count - 1)) for count in salt_counts]
        return [
            df.withColumn(SALT_COLUMNS[1 - side], replica_salts[1 - side])
            for side, df in enumerate(sides)
        ]

    @staticmethod
    def unsalted(joined_df: DataFrame, how: str) -> DataFrame:
        """Drop sentinel matches, redundant unmatched replicas and helper columns after a salted join."""
        for salt_column, sentinel_column, outer_join_types in zip(
            SALT_COLUMNS, SENTINEL_COLUMNS, JOINS_PRESERVING_OTHER_SIDE
        ):
            if how in outer_join_types:
                joined_df = joined_df.filter(
                    coalesce(~col(sentinel_column), col(salt_column) == 0)
                )
        return joined_df.drop(*SALT_COLUMNS, *SENTINEL_COLUMNS)

    def _ways(self, splits: Sequence[SkewSplit], match_time_ms: Column) -> Column:
        if not splits:
            return lit(1)
        key = col(self.key)
        salt_count = when(~key.isin([split.value for split in splits]), 1)
        for split in splits:
            salt_count = salt_count.when(
                (key == split.value) & (match_time_ms > split.after_ms), split.ways
            )
        return salt_count.otherwise(1)


def _with_sentinel_rows(
    df: DataFrame,
    salt_column: str,
    sentinel_column: str,
    group_exprs: Sequence[Column],
    time_column: str,
) -> DataFrame:
    """Add sentinel rows with salt 0 to each Arrow batch.

    The sentinels are copies of each group's earliest and latest rows among those with a nonzero salt.
    """
    group_columns = [f"_cell_{index}" for index in range(len(group_exprs))]

    def add_sentinels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns(group_columns)
            salted_rows = batch.filter(arrow.greater(batch[salt_column], 0)).sort_by(
                time_column
            )
            row_indices = pa.table(salted_rows.select(group_columns)).append_column(
                "place", [np.arange(len(salted_rows))]
            )
            bounds = row_indices.group_by(group_columns).aggregate(
                [("place", "min"), ("place", "max")]
            )
            sentinels = salted_rows.drop_columns(group_columns).take(
                np.union1d(bounds["place_min"], bounds["place_max"])
            )
            overrides = {
                salt_column: np.zeros(len(sentinels), np.int32),
                sentinel_column: np.ones(len(sentinels), bool),
            }
            yield pa.record_batch(
                [
                    overrides.get(name, sentinels[name])
                    for name in sentinels.schema.names
                ],
                sentinels.schema,
            )

    return df.withColumns(dict(zip(group_columns, group_exprs))).mapInArrow(
        add_sentinels, df.schema
    )
