"""Aggregates whose partial results can be stored, merged in any order and finalized later.

Windows, panes, sessions, views and rollups are all built on :class:`Measures`, so each of
them supports every aggregate defined here.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sort_array,
    try_divide,
)

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Measure:
    """A mergeable aggregate.

    Attributes:
        parts: one pair per partial aggregate: the expression that computes it from input rows
            and the function that merges its partial results.
        finish: computes the final result from the merged partial aggregates.
    """

    parts: Sequence[tuple[Column, Aggregate]]
    finish: Callable[..., Column] = lambda value: value


def count(condition: Column | None = None) -> Measure:
    """Count all rows, or only those that match a condition."""
    return Measure(
        [(F.count(lit(1)) if condition is None else count_if(condition), F.sum)]
    )


def total(value: Column | str) -> Measure:
    """Sum the values, treating nulls as 0."""
    return Measure([(F.sum(value), F.sum)], lambda partial: coalesce(partial, lit(0)))


def sum_or_null(value: Column | str) -> Measure:
    """Sum the non-null values. The result is null if there are none."""
    return Measure([(F.sum(value), F.sum)])


def minimum(value: Column | str) -> Measure:
    """Compute the minimum non-null value."""
    return Measure([(F.min(value), F.min)])


def maximum(value: Column | str) -> Measure:
    """Compute the maximum non-null value."""
    return Measure([(F.max(value), F.max)])


def mean(value: Column | str) -> Measure:
    """Compute the unrounded mean of the non-null values from partial sums and counts."""
    return Measure(
        [(F.sum(value), F.sum), (F.count(value), F.sum)],
        lambda value_sum, value_count: try_divide(
            value_sum.cast("double"), value_count
        ),
    )


def distinct_values(value: Column | str) -> Measure:
    """Collect the distinct non-null values in ascending order."""
    return Measure(
        [
            (
                collect_set(value),
                lambda sets: array_distinct(flatten(collect_list(sets))),
            )
        ],
        sort_array,
    )


def approx_distinct(value: Column | str, precision: int = 14) -> Measure:
    """Estimate the distinct count using a HyperLogLog sketch of at most 2**precision bytes.

    The standard error is 1.04 / sqrt(2**precision), which is 0.8 percent by default.
    """
    return Measure(
        [(hll_sketch_agg(value, precision), hll_union_agg)], hll_sketch_estimate
    )


def approx_quantiles(
    value: Column | str, probabilities: Sequence[float], size: int = 2000
) -> Measure:
    """Estimate an array of quantiles for an integer column using a KLL sketch of about 3 * size values.

    The default size keeps the rank error below 0.2 percent.
    """
    ranks = array(*[lit(float(probability)) for probability in probabilities])
    return Measure(
        [
            (
                kll_sketch_agg_bigint(value, size),
                lambda sketch: kll_merge_agg_bigint(sketch, size),
            )
        ],
        lambda sketch: kll_sketch_get_quantile_bigint(sketch, ranks),
    )


class Measures:
    """A collection of named measures, with one top-level column per partial aggregate."""

    def __init__(self, **measures: Measure) -> None:
        self._measures = measures
        self._columns: dict[str, list[str]] = {}
        self._starts: dict[str, Column] = {}
        self.mergers: dict[str, Aggregate] = {}
        for name, measure in measures.items():
            n_parts = len(measure.parts)
            columns = (
                [name] if n_parts == 1 else [f"{name}_part{i}" for i in range(n_parts)]
            )
            self._columns[name] = columns
            for column, (partial_expr, merge_fn) in zip(columns, measure.parts):
                self._starts[column] = partial_expr
                self.mergers[column] = merge_fn

    @property
    def names(self) -> list[str]:
        """The names of the final result columns."""
        return list(self._measures)

    @property
    def columns(self) -> list[str]:
        """The names of the partial aggregate columns."""
        return list(self.mergers)

    def started(self) -> list[Column]:
        """Return expressions that compute partial aggregates from input rows."""
        return [
            partial_expr.alias(column) for column, partial_expr in self._starts.items()
        ]

    def merged(self) -> list[Column]:
        """Return expressions that merge partial aggregates without finalizing them."""
        return [
            merge_fn(col(column)).alias(column)
            for column, merge_fn in self.mergers.items()
        ]

    def finished(self, resolve_partial: Callable[[str], Column] = col) -> list[Column]:
        """Return final result expressions, looking up each partial aggregate with ``resolve_partial``."""
        return [
            measure.finish(*map(resolve_partial, self._columns[name])).alias(name)
            for name, measure in self._measures.items()
        ]

    def finished_over(self, window_spec: WindowSpec) -> list[Column]:
        """Return expressions that merge and finalize partial aggregates over a window frame."""
        return self.finished(
            lambda column: self.mergers[column](col(column)).over(window_spec)
        )

    def start(self, df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Aggregate input rows into one row of partial aggregates per key."""
        return df.groupBy(*keys).agg(*self.started())

    def merge(self, partials_df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Merge partial aggregates into one row per key. Can be used as a table's merge rule."""
        return partials_df.groupBy(*keys).agg(*self.merged())

    def finish(self, partials_df: DataFrame) -> DataFrame:
        """Replace already merged partial aggregates with their final results."""
        passthrough_columns = [
            column for column in partials_df.columns if column not in self.mergers
        ]
        return partials_df.select(*passthrough_columns, *self.finished())

    def aggregate(self, df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Aggregate input rows into one row of final results per key."""
        return self.finish(self.start(df, keys))

    def combine(
        self, partials_df: DataFrame, keys: Sequence[Column | str]
    ) -> DataFrame:
        """Merge and finalize partial aggregates into one row per key."""
        return self.finish(self.merge(partials_df, keys))
