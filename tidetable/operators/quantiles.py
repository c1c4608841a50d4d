"""Exact order statistics, computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tidetable.plans.pieces import WindowFrame, RangePartitioner, RunningAggregate

FREQUENCY = "frequency"


def value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute ``FREQUENCY`` and any ``extra_aggs`` per group and non-null value.

    The result includes the cumulative count and group size used by the aggregates below.
    """
    df = df.filter(col(value_col).isNotNull())
    counts_df = df.groupBy(*group_cols, value_col).agg(
        count(lit(1)).alias(FREQUENCY), *extra_aggs
    )
    return RangePartitioner.find(df, group_cols, value_col).scan(
        counts_df,
        _rank=RunningAggregate(F.sum, FREQUENCY),
        _size=RunningAggregate(F.sum, FREQUENCY, WindowFrame.WHOLE),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate value counts to the lowest value with at least ``percent``% of rows at or below it."""
    return F.min(when(col("_rank") * 100 >= col("_size") * percent, col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate value counts to the median, averaging the two middle values for an even row count."""
    upper_median = F.min(when(col("_rank") * 2 > col("_size"), col(value_col)))
    return percentile(value_col, 50) / 2 + upper_median / 2


def mode(value_col: str) -> Column:
    """Aggregate value counts to the most frequent value, choosing the lowest on ties."""
    return F.min(struct(-col(FREQUENCY), value_col))[value_col]
