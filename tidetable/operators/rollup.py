"""Age-based downsampling of time series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from tidetable.functions.measures import Measures
from tidetable.functions.time import duration_ms, floor_to, to_epoch_ms
from tidetable.operators.windows import EVENT_MS

BUCKET_MS = "bucket_ms"
WIDTH_MS = "width_ms"


@dataclass(frozen=True)
class AgeRollup:
    """Aggregates each key's rows into epoch-aligned buckets that widen with age.

    Attributes:
        finest: the bucket width for the most recent rows.
        coarser: (age threshold, bucket width for older rows) pairs in ascending order of age. Each
            width must be a multiple of the previous one, so that buckets never need to be split.
        as_of: the reference time for computing ages.
    """

    keys: Sequence[str]
    measures: Measures
    finest: str
    coarser: Sequence[tuple[str, str]]
    as_of: str | datetime

    def __post_init__(self) -> None:
        ages = [duration_ms(age) for age, _ in self.coarser]
        widths = [
            duration_ms(self.finest),
            *[duration_ms(width) for _, width in self.coarser],
        ]
        if ages != sorted(ages) or any(
            coarse % fine for fine, coarse in pairwise(widths)
        ):
            raise ValueError(
                "Ages must rise, and each width must be a multiple of the one before"
            )

    def summarize(self, df: DataFrame) -> DataFrame:
        """Compute partial aggregates from raw rows per key, ``BUCKET_MS`` and ``WIDTH_MS``."""
        return self.measures.start(df, self._buckets(col(EVENT_MS)))

    def thin(self, rollup_df: DataFrame) -> DataFrame:
        """Downsample an earlier rollup. A bucket's age is measured from its start time."""
        return self.measures.merge(
            rollup_df, self._buckets(col(BUCKET_MS), col(WIDTH_MS))
        )

    def has_aged(self) -> Column:
        """Build a predicate for buckets due for downsampling that can be evaluated on file statistics."""
        needs_downsampling = lit(False)
        for age, width in self.coarser:
            is_older = col(BUCKET_MS) < to_epoch_ms(self.as_of) - duration_ms(age)
            needs_downsampling |= is_older & (col(WIDTH_MS) < duration_ms(width))
        return needs_downsampling

    def _buckets(
        self, time_ms: Column, min_width: Column | None = None
    ) -> list[Column | str]:
        width = greatest(self._width(time_ms), lit(min_width))
        return [
            *self.keys,
            floor_to(time_ms, width).alias(BUCKET_MS),
            width.alias(WIDTH_MS),
        ]

    def _width(self, time_ms: Column) -> Column:
        width = lit(duration_ms(self.finest)).cast("long")
        for age, tier_width in self.coarser:
            is_older = time_ms < to_epoch_ms(self.as_of) - duration_ms(age)
            width = when(is_older, duration_ms(tier_width)).otherwise(width)
        return width
