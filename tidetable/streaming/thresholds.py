"""Split each key's rows into panes using a trigger rule from :mod:`.conditions`.

Each firing of a key is found by binary search from the previous one. Hot keys are first split into
ranges, and each range depends on the last firing before it. Only the first few rows of a range can be
its first firing, so all ranges compute the outcome for each of those candidates in parallel.
A sequential pass over these short lists then gives the exact initial state of every range.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tidetable.functions.measures import Measures
from tidetable.operators.python_rows import map_groups
from tidetable.operators.reconcile import keep_latest
from tidetable.plans.pieces import (
    RANGE_ID,
    WindowFrame,
    RangePartitioner,
    RunningAggregate,
)
from tidetable.streaming.conditions import CARRY, MARK, ORIGIN, REACH, SINCE, PaneRule
from tidetable.streaming.state import HistoryTable, State

START = "_start"
"""The initial values of ``SINCE`` and ``pane_no``, set on the first row of a key or range."""

RESUME = "_resume"
"""Like ``START``, for a key's last row from an earlier micro-batch, which is replayed before the new rows."""

MIN_LONG = -(2**63)

Comparison = Callable[[Any, Any], bool]


def emit_threshold_panes(
    state: State,
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    rule: PaneRule,
    measures: Measures,
) -> DataFrame:
    """Emit one row per trigger firing, aggregating the rows since the previous firing.

    Each output row has a 1-based ``pane_no``, the ``reason``, and the firing ``row`` as a struct. Each
    micro-batch is sorted by the unique integer column ``order``. State is one row per key.
    """
    history = HistoryTable(
        "open_panes", keys, shrink=partial(keep_latest, keys=keys, order="_recency")
    )
    partitioner = RangePartitioner.find(df, keys, order)
    previous_df = state.recall(history, df)
    fires = col("_fires")
    summary = struct(
        struct(*[name for name in df.columns if name not in keys]).alias("row"),
        fires,
        rule.reason().alias("reason"),
        col(MARK).alias(CARRY),
        when(fires, col(MARK)).otherwise(col(SINCE)).alias(SINCE),
    )
    last_summary = max_by(summary, when(fires | col("_is_last"), col(order))).alias(
        "_last"
    )

    def aggregate_panes(input_df: DataFrame, is_new: Column) -> DataFrame:
        numbered_df = _number_panes(
            rule.annotate(partitioner.label(input_df), partitioner),
            partitioner,
            rule.comparison(),
        )
        return (
            numbered_df.filter(is_new)
            .groupBy(*keys, "pane_no")
            .agg(last_summary, *measures.started())
        )

    if previous_df is None:
        panes_df = aggregate_panes(df, lit(True))
    else:
        last_rows_df = previous_df.select(*keys, "row.*", CARRY, RESUME).withColumn(
            order, lit(MIN_LONG)
        )
        open_panes_df = previous_df.select(
            *keys, f"{RESUME}.pane_no", *measures.columns
        )
        panes_df = (
            aggregate_panes(
                df.unionByName(last_rows_df, allowMissingColumns=True),
                col(RESUME).isNull(),
            )
            .unionByName(open_panes_df, allowMissingColumns=True)
            .groupBy(*keys, "pane_no")
            .agg(
                any_value("_last", ignoreNulls=True).alias("_last"), *measures.merged()
            )
        )
    panes_df = state.shared(
        panes_df.select(*keys, "pane_no", "_last.*", *measures.columns)
    )

    next_state_df = panes_df.select(
        *keys,
        struct(lit(state.batch_id).cast("long").alias("batch_id"), "pane_no").alias(
            "_recency"
        ),
        "row",
        CARRY,
        struct(SINCE, (col("pane_no") + fires.cast("long")).alias("pane_no")).alias(
            RESUME
        ),
        *[when(~fires, col(name)).alias(name) for name in measures.columns],
    )
    state.remember(history, history.shrink(next_state_df))
    return measures.finish(panes_df.filter(fires).drop("_fires", CARRY, SINCE))


def _number_panes(
    annotated_df: DataFrame, partitioner: RangePartitioner, exceeds: Comparison
) -> DataFrame:
    """Add each row's ``pane_no``, the ``SINCE`` value it was compared against, and a ``_fires`` flag."""
    start = struct(col(ORIGIN).alias(SINCE), lit(1).cast("long").alias("pane_no"))
    if RESUME in annotated_df.columns:
        start = coalesce(RESUME, start)
    df = annotated_df.withColumn(START, start).drop(ORIGIN)
    if partitioner.is_split:
        df = partitioner.attach(df, _resolve_range_starts(df, partitioner, exceeds))
        df = df.withColumn(START, coalesce("_piece_start", START)).drop("_piece_start")
    window = Window.partitionBy(*partitioner.columns).orderBy(partitioner.order)
    is_first, is_last = (
        offset_fn(partitioner.order).over(window).isNull() for offset_fn in (lag, lead)
    )
    max_reach = F.max(REACH).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = df.withColumns(
        {START: when(is_first, col(START)), "_is_last": is_last, REACH: max_reach}
    )
    passthrough_fields = [
        field for field in df.schema if field.name not in (START, REACH)
    ]
    added_fields = [
        StructField(SINCE, df.schema[MARK].dataType),
        StructField("pane_no", LongType()),
        StructField("_fires", BooleanType()),
    ]
    sorted_df = df.sortWithinPartitions(*partitioner.columns, partitioner.order)
    return sorted_df.mapInArrow(
        partial(_scan_firings, exceeds=exceeds),
        StructType([*passthrough_fields, *added_fields]),
    )


def _scan_firings(
    batches: Iterable[pa.RecordBatch], exceeds: Comparison
) -> Iterator[pa.RecordBatch]:
    """Find successive firings by binary search. ``REACH`` is a running maximum per key or range, so it is sorted."""
    carried_start = None
    for batch in batches:
        starts = batch[START]
        marks = batch[MARK]
        row_indices = np.arange(len(batch))
        if not starts[0].is_valid:
            starts = pa.concat_arrays([carried_start, starts[1:]])
        group_offsets = np.flatnonzero(starts.is_valid().to_numpy(zero_copy_only=False))
        first_since, first_pane_no = starts.take(group_offsets).flatten()
        group_ends = np.append(group_offsets[1:], len(batch))
        group_ids = np.searchsorted(group_offsets, row_indices, side="right") - 1

        search = partial(_find_first_exceeding, _to_comparable(batch[REACH]), exceeds)
        next_firing = search(
            _to_comparable(marks), row_indices + 1, group_ends[group_ids]
        ).tolist()
        fires = np.zeros(len(batch), bool)
        for index in search(
            _to_comparable(first_since), group_offsets, group_ends
        ).tolist():
            while index >= 0:
                fires[index], index = True, next_firing[index]

        last_firing = np.maximum.accumulate(np.where(fires, row_indices, -1))
        previous_firing = np.append(-1, last_firing[:-1])
        n_prior_firings = np.cumsum(fires) - fires
        since_indices = np.where(
            previous_firing < group_offsets[group_ids],
            len(batch) + group_ids,
            previous_firing,
        )
        since = pa.concat_arrays([marks, first_since.cast(marks.type)]).take(
            since_indices
        )
        pane_no = (
            first_pane_no.to_numpy()[group_ids]
            + n_prior_firings
            - n_prior_firings[group_offsets[group_ids]]
        )
        next_start = {
            SINCE: (marks if fires[-1] else since)[-1].as_py(),
            "pane_no": pane_no[-1] + fires[-1],
        }
        carried_start = pa.array([next_start], starts.type)
        yield (
            batch.drop_columns([START, REACH])
            .append_column(SINCE, since)
            .append_column("pane_no", pa.array(pane_no))
            .append_column("_fires", pa.array(fires))
        )


def _to_comparable(marks: pa.Array) -> np.ndarray:
    """Convert marks to a NumPy array, encoding pairs as complex numbers, which NumPy orders lexicographically."""
    if not pa.types.is_struct(marks.type):
        return marks.to_numpy(zero_copy_only=False)
    first, second = (field.to_numpy() for field in marks.flatten())
    return first + 1j * second


def _find_first_exceeding(
    reach: np.ndarray,
    exceeds: Comparison,
    since: np.ndarray,
    lower: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    """For each ``since``, return the first index in ``[lower, end)`` whose ``reach`` exceeds it, or -1."""
    upper = end
    while (is_active := lower < upper).any():
        mid = np.minimum((lower + upper) // 2, len(reach) - 1)
        is_exceeded = exceeds(reach[mid], since)
        lower = np.where(is_active & ~is_exceeded, mid + 1, lower)
        upper = np.where(is_active & is_exceeded, mid, upper)
    return np.where(lower < end, lower, -1)


def _resolve_range_starts(
    df: DataFrame, partitioner: RangePartitioner, exceeds: Comparison
) -> DataFrame:
    """Compute the exact ``START`` of every hot-key range, as ``_piece_start``."""
    scanned_df = partitioner.scan(
        df.filter(col(RANGE_ID).isNotNull()),
        _best_reach=RunningAggregate(F.max, REACH, WindowFrame.BEFORE),
        _best_mark=RunningAggregate(F.max, greatest(MARK, f"{START}.{SINCE}")),
    )
    rank = row_number().over(
        Window.partitionBy(*partitioner.columns).orderBy(partitioner.order)
    )
    is_first = col("_rank") == 1
    first_row_cols = [when(is_first, col(name)) for name in ("_best_mark", START)]
    # A row can fire only if its REACH is greater than that of every preceding row.
    candidates_df = (
        scanned_df.withColumn("_rank", rank)
        .filter(is_first | (col(REACH) > col("_best_reach")))
        .select(*partitioner.columns, "_rank", REACH, MARK, *first_row_cols)
        .toDF(*partitioner.keys, "piece", "rank", "reach", "mark", "best_mark", "start")
    )
    mark_type, start_type = (
        df.schema[name].dataType.simpleString() for name in (MARK, START)
    )
    outcomes_df = map_groups(
        candidates_df,
        [*partitioner.keys, "piece"],
        ["rank"],
        partial(_compute_range_outcomes, exceeds=exceeds),
        f"rank int, start {start_type}, reach {mark_type}, last_mark {mark_type}, n_firings long",
    )
    propagate_starts = partial(_propagate_range_starts, exceeds=exceeds)
    starts_schema = f"{RANGE_ID} int, _piece_start {start_type}"
    return map_groups(
        outcomes_df,
        partitioner.keys,
        ["piece", "rank"],
        propagate_starts,
        starts_schema,
    )


@dataclass
class _FiringChain:
    """A firing sequence shared by candidate first rows, each paired with the firing count at which it joined."""

    since: Any
    n_firings: int
    firsts: list[tuple[Any, int]]


def _compute_range_outcomes(
    _: tuple, contenders: Iterator[Any], exceeds: Comparison
) -> Iterator[tuple]:
    """Yield the resulting last firing and firing count for each candidate first firing in a range.

    All chains are advanced in a single pass, lowest mark first. Chains that fire on the same row are
    identical from then on and are merged.
    """
    first_row = next(contenders)
    chains = deque([_FiringChain(first_row.mark, 1, [(first_row, 0)])])
    may_be_first = True
    for row in contenders:
        firing_chains = [_FiringChain(None, 0, [(row, 0)])] if may_be_first else []
        # No earlier range has a mark above best_mark, so a firing is guaranteed by the time a row exceeds it.
        may_be_first = may_be_first and not exceeds(row.reach, first_row.best_mark)
        while chains and exceeds(row.reach, chains[0].since):
            firing_chains.append(chains.popleft())
        if firing_chains:
            *smaller_chains, chain = sorted(firing_chains, key=lambda c: len(c.firsts))
            for other in smaller_chains:
                offset = chain.n_firings - other.n_firings
                chain.firsts += [
                    (candidate, joined_at + offset)
                    for candidate, joined_at in other.firsts
                ]
            chain.since, chain.n_firings = row.mark, chain.n_firings + 1
            chains.append(chain)
    for chain in chains:
        for candidate, joined_at in chain.firsts:
            yield candidate.rank, candidate.start, candidate.reach, chain.since, chain.n_firings - joined_at


def _propagate_range_starts(
    _: tuple, outcomes: Iterator[Any], exceeds: Comparison
) -> Iterator[tuple]:
    start = None
    for range_id, group in groupby(outcomes, attrgetter("piece")):
        candidates = list(group)
        since, pane_no = start = start or candidates[0].start
        yield range_id, start
        first_firing = next(
            (candidate for candidate in candidates if exceeds(candidate.reach, since)),
            None,
        )
        if first_firing:
            start = first_firing.last_mark, pane_no + first_firing.n_firings
