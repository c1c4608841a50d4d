"""Evictors that exclude rows from a window before it is evaluated.

Rows are grouped by ``group``, usually a key and a window. Each evictor adds the ``IS_RETAINED`` flag
instead of dropping rows, so one aggregation can report on both the full window and the retained rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tidetable.functions.time import duration_ms
from tidetable.operators.windows import EVENT_MS
from tidetable.plans.pieces import WindowFrame, RangePartitioner, RunningAggregate

IS_RETAINED = "kept"


def keep_newest(
    rows: DataFrame, group: Sequence[str], order: str, n_rows: int
) -> DataFrame:
    """Flag the last ``n_rows`` rows of each group, sorted by ``order``, as retained."""
    rank = RunningAggregate(F.sum, lit(1), WindowFrame.ONWARD)
    return filter_by_statistic(
        rows, group, order, rank, lambda reverse_rank: reverse_rank <= n_rows
    )


def keep_trailing(
    rows: DataFrame, group: Sequence[str], order: str, span: str
) -> DataFrame:
    """Flag rows as retained if they are less than ``span`` older than the group's latest event time."""
    max_event_time = RunningAggregate(F.max, EVENT_MS, WindowFrame.WHOLE)
    return filter_by_statistic(
        rows,
        group,
        order,
        max_event_time,
        lambda latest_ms: latest_ms - col(EVENT_MS) < duration_ms(span),
    )


def filter_near_latest(
    rows: DataFrame,
    group: Sequence[str],
    order: str,
    value_col: str,
    threshold: float,
    delta: Callable[[Column, Column], Column] = lambda current, latest: F.abs(
        current - latest
    ),
) -> DataFrame:
    """Flag rows as retained if their ``value_col`` delta from the last row by ``order`` is below ``threshold``."""
    latest_record = RunningAggregate(F.max, struct(order, value_col), WindowFrame.WHOLE)
    return filter_by_statistic(
        rows,
        group,
        order,
        latest_record,
        lambda latest: delta(col(value_col), latest[value_col]) < threshold,
    )


def filter_by_statistic(
    rows: DataFrame,
    group: Sequence[str],
    order: str,
    statistic: RunningAggregate,
    predicate: Callable[[Column], Column],
) -> DataFrame:
    """Flag rows as retained if their group statistic satisfies ``predicate``. ``order`` must be unique per group."""
    with_statistic_df = RangePartitioner.find(rows, group, order).scan(
        rows, _statistic=statistic
    )
    return with_statistic_df.withColumn(IS_RETAINED, predicate(col("_statistic"))).drop(
        "_statistic"
    )
