"""Skew-tolerant running aggregates over ordered groups.

A window function processes a whole group in one task. :class:`RangePartitioner` detects groups
that are too large for that and splits each into ranges of its order column. Each range is scanned
in its own task and then combined with the totals of the other ranges. Sampling only determines the
range boundaries; results are exact for any choice of boundaries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    get,
    greatest,
    least,
    when,
)

from tidetable.functions.measures import Aggregate
from tidetable.plans.sampling import bounded_sample, get_hot_key_threshold
from tidetable.session import get_shuffle_partitions

RANGE_ID = "_piece"

# A group is split once it exceeds both the hot key threshold and the average shuffle partition size.
RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 10


class WindowFrame(Enum):
    """The rows of a group that a running aggregate covers, relative to the current row."""

    BEFORE = auto()
    THROUGH = auto()
    ONWARD = auto()
    AFTER = auto()
    WHOLE = auto()

    def window(self, keys: Sequence[str], order: str) -> WindowSpec:
        """Build the window spec. ``THROUGH`` and ``ONWARD`` include the current row and its ties."""
        spec = Window.partitionBy(*keys)
        if self is WindowFrame.WHOLE:
            return spec
        # Spark evaluates unbounded-following frames in quadratic time, so reverse the sort instead.
        ordered_spec = spec.orderBy(
            desc(order) if self in (WindowFrame.ONWARD, WindowFrame.AFTER) else order
        )
        if self in (WindowFrame.BEFORE, WindowFrame.AFTER):
            return ordered_spec.rowsBetween(Window.unboundedPreceding, -1)
        return ordered_spec.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def other_pieces(self) -> WindowFrame:
        """Return the frame over a group's range totals that completes a result within one range."""
        return {
            WindowFrame.THROUGH: WindowFrame.BEFORE,
            WindowFrame.ONWARD: WindowFrame.AFTER,
        }.get(self, self)


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a value over a window frame."""

    aggregate: Aggregate
    value: Column | str
    frame: WindowFrame = WindowFrame.THROUGH

    def __post_init__(self) -> None:
        if self.aggregate not in (F.sum, F.min, F.max):
            raise ValueError(
                "A running aggregate must be a sum, a minimum or a maximum"
            )

    def combine(self, current_range: Column, other_ranges: Column) -> Column:
        """Merge the aggregates of the current range and the other ranges into the full-frame result."""
        if self.frame is WindowFrame.WHOLE:
            return coalesce(other_ranges, current_range)
        if self.aggregate is F.sum:
            return coalesce(current_range + other_ranges, current_range, other_ranges)
        return (least if self.aggregate is F.min else greatest)(
            current_range, other_ranges
        )


@dataclass(frozen=True)
class RangePartitioner:
    """Partitions rows by ``keys`` and splits hot groups into ranges of the ``order`` column.

    Use :meth:`find` for unaggregated rows. Construct it directly, without range boundaries
    (``cuts``), when group sizes are known to be bounded.
    """

    keys: Sequence[str]
    order: str
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str], order: str) -> RangePartitioner:
        """Sample the key and order columns of ``rows`` and choose range boundaries for hot groups.

        There are at most ``RANGES_PER_PARTITION`` boundaries per shuffle partition, regardless of
        input size. This bounds the size of everything this class broadcasts.
        """
        spark = rows.sparkSession
        min_samples = min(
            get_hot_key_threshold(spark), RANGES_PER_PARTITION * SAMPLES_PER_RANGE
        )
        stride = max(1, min_samples // RANGES_PER_PARTITION)
        non_null_df = rows.select(*keys, order).filter(col(order).isNotNull())
        max_sample_size = min_samples * get_shuffle_partitions(spark)
        sample = bounded_sample(
            non_null_df, min_samples / get_hot_key_threshold(spark), max_sample_size
        ).sort_by(order)

        indices_by_key = defaultdict(list)
        for index, key_values in enumerate(sample.select(keys).to_pylist()):
            indices_by_key[repr(key_values)].append(index)
        boundary_indices = [
            group[stride - 1 :: stride]
            for group in indices_by_key.values()
            if len(group) >= min_samples
        ]
        if not boundary_indices:
            return cls(keys, order)
        boundary_values = pa.ListArray.from_arrays(
            list(accumulate(map(len, boundary_indices), initial=0)),
            sample[order].take(list(chain(*boundary_indices))).combine_chunks(),
        )
        boundaries = (
            sample.take([group[0] for group in boundary_indices])
            .append_column("_cuts", boundary_values)
            .drop(order)
        )
        return cls(
            keys,
            order,
            spark.createDataFrame(boundaries),
            max(map(len, boundary_indices)),
        )

    @property
    def is_split(self) -> bool:
        """Whether any group is split into ranges."""
        return self.cuts is not None

    @property
    def columns(self) -> list[str]:
        """The partition columns of labelled rows: the keys, plus ``RANGE_ID`` if any group is split."""
        return [*self.keys, RANGE_ID] if self.is_split else list(self.keys)

    def label(self, rows: DataFrame) -> DataFrame:
        """Add a zero-based ``RANGE_ID`` to the rows of hot groups. It is null for other groups.

        Call this first when scanning the same rows more than once, so the scans share one shuffle.
        """
        if not self.is_split or RANGE_ID in rows.columns:
            return rows
        if self.keys:
            rows = _null_safe_left_join(rows, self.cuts, self.keys)
        else:
            rows = rows.withColumn("_cuts", self.cuts.scalar())
        rows = rows.withColumn(RANGE_ID, when(col("_cuts").isNotNull(), 0))
        # Bitwise binary search for the number of boundaries at or below the row's order value.
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate_id = col(RANGE_ID) + (1 << bit)
            reaches_boundary = get("_cuts", candidate_id - 1) <= col(self.order)
            rows = rows.withColumn(
                RANGE_ID, when(reaches_boundary, candidate_id).otherwise(col(RANGE_ID))
            )
        # Exploding a one-element array stops the optimizer from inlining all these steps into a filter.
        return rows.drop("_cuts").withColumn(RANGE_ID, explode(array(RANGE_ID)))

    def attach(self, labelled_df: DataFrame, per_range_df: DataFrame) -> DataFrame:
        """Left join labelled rows to a table that has one row per range of a hot group."""
        return _null_safe_left_join(labelled_df, per_range_df, self.columns)

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column for each running aggregate."""
        labelled_df = self.label(rows)
        scanned_df = labelled_df.withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    agg.frame.window(self.columns, self.order)
                )
                for name, agg in aggregates.items()
            }
        )
        if not self.is_split:
            return scanned_df
        combined_columns = {
            name: agg.combine(col(name), col(f"_others_{name}"))
            for name, agg in aggregates.items()
        }
        return (
            self.attach(
                scanned_df, self._totals_of_other_pieces(labelled_df, aggregates)
            )
            .withColumns(combined_columns)
            .select(*rows.columns, *aggregates)
        )

    def _totals_of_other_pieces(
        self, labelled_df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        range_totals_df = (
            labelled_df.filter(col(RANGE_ID).isNotNull())
            .groupBy(*self.columns)
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        other_range_totals = [
            agg.aggregate(name)
            .over(agg.frame.other_pieces().window(self.keys, RANGE_ID))
            .alias(f"_others_{name}")
            for name, agg in aggregates.items()
        ]
        return range_totals_df.select(*self.columns, *other_range_totals)


def _null_safe_left_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a broadcast table with at most one row per range; null keys match each other."""
    key_aliases = {key: f"_hot_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = rows.join(
        broadcast(lookup_df.withColumnsRenamed(key_aliases)), join_conditions, "left"
    )
    return joined_df.drop(*key_aliases.values())
