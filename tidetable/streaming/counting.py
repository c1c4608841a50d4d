"""Count-based windows and triggers.

Rows are ordered by micro-batch, then by a unique ``order`` column. State holds partial aggregates
for runs of consecutive rows rather than the rows themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct, when

from tidetable.functions.measures import Measures
from tidetable.functions.time import floor_div, floor_to
from tidetable.operators.windows import WINDOW_MS
from tidetable.plans.pieces import WindowFrame, RangePartitioner, RunningAggregate
from tidetable.streaming.state import HistoryTable, State

POSITION = "_position"
"""The key's cumulative row count at the last row of a run."""

N_RECEIVED = "_n_received"
"""The total number of rows received for the key."""


def aggregate_count_windows(
    state: State,
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    measures: Measures,
    size: int,
    slide: int | None = None,
) -> DataFrame:
    """Aggregate each key's last ``size`` rows after every ``slide`` rows. ``keys`` may be empty.

    Each result includes a 1-based ``window_no`` and the ``order`` value of the window's last row.
    """
    slide = slide or size
    if size < 1 or slide < 1:
        raise ValueError("A window's size and slide must be positive")
    position = col(POSITION)

    def evict_expired_runs(runs_df: DataFrame) -> DataFrame:
        return runs_df.filter(position > col(N_RECEIVED) - size)

    runs_df = _aggregate_runs(
        state,
        rows,
        RangePartitioner.find(rows, keys, order),
        measures,
        gcd(size, slide),
        evict_expired_runs,
    )
    first_no = floor_div(position + slide - 1, slide)
    last_no = floor_div(position + size - 1, slide)
    window_no = (
        first_no
        if size == slide
        else explode(when(first_no <= last_no, sequence(first_no, last_no)))
    )
    windows_df = _merge_runs(
        runs_df.withColumn("window_no", window_no),
        [*keys, "window_no"],
        order,
        measures,
    )
    is_newly_closed = (position == col("window_no") * slide) & col(order).isNotNull()
    return measures.finish(windows_df.filter(is_newly_closed).drop(POSITION))


def emit_count_panes(
    state: State,
    rows: DataFrame,
    group_cols: Sequence[str],
    order: str,
    measures: Measures,
    every: int,
) -> DataFrame:
    """Emit a pane each time a group receives ``every`` rows. Measures must merge by sum, min or max.

    Each result includes a 1-based ``pane_no``, the ``order`` value of the triggering row, and two
    structs: ``pane`` aggregates the rows since the last firing and ``running`` all rows so far.
    """
    position = col(POSITION)
    partitioner = RangePartitioner.find(rows, group_cols, order)

    def compact_runs(runs_df: DataFrame) -> DataFrame:
        is_open = position > floor_to(col(N_RECEIVED), every)
        return _merge_runs(runs_df, [*group_cols, is_open], order, measures)

    runs_df = _aggregate_runs(state, rows, partitioner, measures, every, compact_runs)
    panes_df = _merge_runs(
        runs_df, [*group_cols, _run_no(every).alias("pane_no")], order, measures
    )
    if partitioner.is_split:
        panes_df = state.cache(panes_df)
    running_aggs = {
        f"_running_{name}": RunningAggregate(merge, name)
        for name, merge in measures.mergers.items()
    }
    is_newly_fired = (position % every == 0) & col(order).isNotNull()
    return (
        partitioner.scan(panes_df, **running_aggs)
        .filter(is_newly_fired)
        .select(
            *group_cols,
            "pane_no",
            order,
            struct(*measures.finished()).alias("pane"),
            struct(*measures.finished(lambda name: col(f"_running_{name}"))).alias(
                "running"
            ),
        )
    )


def emit_complete_blocks(
    state: State, rows: DataFrame, keys: Sequence[str], order: str, size: int
) -> DataFrame:
    """Split each key's rows into blocks of ``size`` rows, identified by a 1-based ``block_no``.

    Rows are buffered until their block is full or the input ends. Intended for low-cardinality
    keys, such as the partitions of a topic.
    """
    # A state row with a null order is a placeholder weighted by the row count of the key's completed blocks.
    weighted_df = state.with_held(
        "open_blocks", rows.withColumn("_weight", lit(1).cast("long"))
    )
    numbered_df = state.shared(
        _with_row_numbers(weighted_df, RangePartitioner.find(weighted_df, keys, order))
    )
    n_completed = floor_to(col(N_RECEIVED), size)
    is_complete = lit(state.input_ended) | (col(POSITION) <= n_completed)
    completed_counts_df = numbered_df.groupBy(*keys).agg(
        F.max(n_completed).alias("_weight")
    )
    pending_df = numbered_df.filter(~is_complete).select(*weighted_df.columns)
    state.hold(
        "open_blocks",
        pending_df.unionByName(completed_counts_df, allowMissingColumns=True),
    )
    complete_df = numbered_df.filter(is_complete & col(order).isNotNull())
    return complete_df.select(*rows.columns, _run_no(size).alias("block_no"))


def _aggregate_runs(
    state: State,
    rows: DataFrame,
    partitioner: RangePartitioner,
    measures: Measures,
    run_length: int,
    compact: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return partial aggregates for each key's runs of ``run_length`` rows, including those in state.

    ``compact`` reduces the runs to what later micro-batches need. Runs restored from state have a
    null order, which distinguishes them from new ones.
    """
    keys, order = partitioner.keys, partitioner.order

    def to_state_rows(runs_df: DataFrame) -> DataFrame:
        null_order = lit(None).cast(rows.schema[order].dataType).alias(order)
        return compact(runs_df).select(*keys, null_order, POSITION, *measures.columns)

    n_received = F.max(POSITION).over(Window.partitionBy(*keys))
    history = HistoryTable(
        "row_runs",
        keys,
        shrink=lambda runs_df: to_state_rows(
            runs_df.withColumn(N_RECEIVED, n_received)
        ),
        time_ms=col(WINDOW_MS) if WINDOW_MS in keys else None,
    )
    previous_df = state.recall(history, rows)
    weighted_df = rows.withColumn("_weight", lit(1))
    if previous_df is not None:
        previous_counts_df = previous_df.groupBy(*keys).agg(
            F.max(POSITION).alias("_weight")
        )
        weighted_df = weighted_df.unionByName(
            previous_counts_df, allowMissingColumns=True
        )
    runs_df = state.shared(
        _with_row_numbers(weighted_df, partitioner)
        .filter(col(order).isNotNull())
        .groupBy(*keys, _run_no(run_length))
        .agg(
            *[F.max(name).alias(name) for name in (order, POSITION, N_RECEIVED)],
            *measures.started(),
        )
    )
    state.remember(history, to_state_rows(runs_df))
    runs_df = runs_df.select(*keys, order, POSITION, *measures.columns)
    return runs_df if previous_df is None else runs_df.unionByName(previous_df)


def _with_row_numbers(
    weighted_df: DataFrame, partitioner: RangePartitioner
) -> DataFrame:
    count_aggs = {
        POSITION: RunningAggregate(F.sum, "_weight"),
        N_RECEIVED: RunningAggregate(F.sum, "_weight", WindowFrame.WHOLE),
    }
    return partitioner.scan(weighted_df, **count_aggs)


def _run_no(run_length: int) -> Column:
    return floor_div(col(POSITION) + run_length - 1, run_length)


def _merge_runs(
    runs_df: DataFrame,
    group_cols: Sequence[Column | str],
    order: str,
    measures: Measures,
) -> DataFrame:
    max_aggs = [F.max(name).alias(name) for name in (order, POSITION)]
    return runs_df.groupBy(*group_cols).agg(*max_aggs, *measures.merged())
