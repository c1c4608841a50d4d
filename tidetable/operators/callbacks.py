"""Operators that apply user-defined Python functions to rows, windows and co-groups.

Prefer column expressions where possible. Functions receive rows as named tuples and yield tuples
matching a declared schema. Select only the columns they need beforehand.
"""

from __future__ import annotations

from collections import deque, namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number, struct
from pyspark.sql.types import LongType, StructField, StructType

from tidetable.operators.joins import IS_LEFT, LEFT_MS, RIGHT_MS, union_tagged_sides
from tidetable.operators.python_rows import (
    KeyedRows,
    parse_schema,
    map_clustered_groups,
    map_groups,
    map_partitions,
)
from tidetable.operators.windows import WINDOW_MS, Windows

MAX_OPEN_ACCUMULATORS = 100_000


class WindowBounds(NamedTuple):
    """A window's start and exclusive end, in epoch milliseconds."""

    start_ms: int
    end_ms: int


@dataclass(frozen=True)
class Aggregator:
    """An incremental aggregate that maintains an accumulator instead of buffering rows.

    Attributes:
        create: returns an empty accumulator.
        add: adds a row and returns the updated accumulator. It may mutate the input accumulator.
        merge: combines two accumulators. The result must not depend on their order.
        result: converts an accumulator to a tuple matching ``schema``.
    """

    create: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], tuple]
    schema: StructType | str

    @classmethod
    def from_reduce(
        cls, combine: Callable[[tuple, tuple], tuple], schema: StructType | str
    ) -> Aggregator:
        """Build an aggregator from an associative, commutative reduce function that preserves the row schema."""

        def merge(first: tuple | None, second: tuple | None) -> tuple | None:
            if first is None or second is None:
                return first or second
            return tuple(combine(first, second))

        return cls(
            lambda: None, lambda acc, row: merge(acc, tuple(row)), merge, tuple, schema
        )


def flat_map(
    rows: DataFrame,
    function: Callable[[Any], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Map each row to zero or more rows. Also supports streaming DataFrames."""

    def process_partition(keyed_rows: KeyedRows) -> Iterator[tuple]:
        for _, row in keyed_rows:
            yield from function(row)

    return map_partitions(rows, [], process_partition, schema)


def map_rows(
    rows: DataFrame, function: Callable[[Any], tuple], schema: StructType | str
) -> DataFrame:
    """Map each row to exactly one row. Also supports streaming DataFrames."""
    return flat_map(rows, lambda row: [function(row)], schema)


def apply_to_pairs(
    pairs: DataFrame,
    left_columns: Sequence[str],
    right_columns: Sequence[str],
    function: Callable[[Any, Any, int, int], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Call ``function`` with both rows and their event times for each pair from a window or interval join."""
    side_structs = struct(*left_columns).alias("left"), struct(*right_columns).alias(
        "right"
    )

    def process_pairs(keyed_rows: KeyedRows) -> Iterator[tuple]:
        make_left_row, make_right_row = (
            namedtuple("Row", names, rename=True)
            for names in (left_columns, right_columns)
        )
        for _, (left, right, left_ms, right_ms) in keyed_rows:
            yield from function(
                make_left_row(*left), make_right_row(*right), left_ms, right_ms
            )

    return map_partitions(
        pairs.select(*side_structs, LEFT_MS, RIGHT_MS), [], process_pairs, schema
    )


def aggregate_with(
    rows: DataFrame, keys: Sequence[str], aggregator: Aggregator
) -> DataFrame:
    """Aggregate rows by key. Each task pre-aggregates its own rows, so only accumulators are shuffled."""
    return finalize_accumulators(accumulate(rows, keys, aggregator), keys, aggregator)


def accumulate(
    rows: DataFrame, keys: Sequence[str], aggregator: Aggregator
) -> DataFrame:
    """Pre-aggregate rows into serialized ``accumulator`` values, one or more per key and input partition."""

    def accumulate_partition(keyed_rows: KeyedRows) -> Iterator[tuple]:
        accumulators: dict[tuple, Any] = {}

        def flush() -> Iterator[tuple]:
            while accumulators:
                key, accumulator = accumulators.popitem()
                yield (*key, cloudpickle.dumps(accumulator))

        for key, row in keyed_rows:
            if key not in accumulators:
                if len(accumulators) >= MAX_OPEN_ACCUMULATORS:
                    yield from flush()
                accumulators[key] = aggregator.create()
            accumulators[key] = aggregator.add(accumulators[key], row)
        yield from flush()

    return map_partitions(rows, keys, accumulate_partition, "accumulator binary")


def finalize_accumulators(
    partials: DataFrame, keys: Sequence[str], aggregator: Aggregator
) -> DataFrame:
    """Merge each key's serialized accumulators and return the result."""

    def merge_partials(_: tuple, rows: Iterator[Any]) -> list[tuple]:
        accumulators = (cloudpickle.loads(row.accumulator) for row in rows)
        return [aggregator.result(reduce(aggregator.merge, accumulators))]

    return map_groups(partials, keys, [], merge_partials, aggregator.schema)


def apply_to_windows(
    rows: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    order_by: Sequence[Column | str],
    function: Callable[[tuple, WindowBounds, Iterator[Any]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Call ``function`` with the key, bounds and sorted rows of every non-empty window."""
    size_ms = windows.size_ms

    def process_window(group_key: tuple, window_rows: Iterator[Any]) -> Iterable[tuple]:
        return function(
            group_key[:-1],
            WindowBounds(group_key[-1], group_key[-1] + size_ms),
            window_rows,
        )

    return map_groups(
        windows.assign(rows), [*keys, WINDOW_MS], order_by, process_window, schema
    )


def apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    order_by: Sequence[Column | str],
    function: Callable[
        [tuple, WindowBounds, Iterator[Any], Iterator[Any]], Iterable[tuple]
    ],
    schema: StructType | str,
) -> DataFrame:
    """Call ``function`` with the key, bounds and both sides' sorted rows of every window.

    Either side may be empty. The sides are interleaved, so iterating over them in lockstep needs
    no buffering; reading ahead on one side buffers the same number of rows from the other.
    """
    group_cols = [*keys, WINDOW_MS]
    size_ms = windows.size_ms
    rank_in_side = row_number().over(
        Window.partitionBy(*group_cols, IS_LEFT).orderBy(*order_by)
    )
    tagged_df = (
        windows.assign(union_tagged_sides(left, right))
        .repartition(*group_cols)
        .withColumn("_turn", rank_in_side)
    )
    side_first_df = tagged_df.select(
        IS_LEFT, *[name for name in tagged_df.columns if name != IS_LEFT]
    )

    def process_window(group_key: tuple, window_rows: Iterator[Any]) -> Iterable[tuple]:
        return function(
            group_key[:-1],
            WindowBounds(group_key[-1], group_key[-1] + size_ms),
            *_split_sides(window_rows),
        )

    return map_clustered_groups(
        side_first_df, group_cols, ["_turn"], process_window, schema
    )


def evaluate_panes_with_eviction(
    rows: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    order: str,
    every: int,
    evaluate: Callable[[list], tuple],
    schema: StructType | str,
    evict_before: Callable[[list], list] = list,
    evict_after: Callable[[list], list] = list,
) -> DataFrame:
    """Evaluate each window once per ``every`` rows, numbering the results in ``pane_no``.

    ``evict_before`` and ``evict_after`` receive the buffered rows sorted by ``order`` and return
    those to retain. Evicted rows are excluded from all later panes.
    """

    def process_window(
        _: tuple, __: WindowBounds, window_rows: Iterator[Any]
    ) -> Iterator[tuple]:
        buffer: list = []
        for n_received, row in enumerate(window_rows, 1):
            buffer.append(row)
            if n_received % every == 0:
                buffer = evict_before(buffer)
                yield (n_received // every, *evaluate(buffer))
                buffer = evict_after(buffer)

    output_schema = StructType(
        [StructField("pane_no", LongType()), *parse_schema(schema)]
    )
    return apply_to_windows(rows, keys, windows, [order], process_window, output_schema)


def _split_sides(rows: Iterator[Any]) -> tuple[Iterator[Any], Iterator[Any]]:
    """Lazily split rows into left and right iterators using the ``IS_LEFT`` flag in the first field."""
    buffers = {True: deque(), False: deque()}

    def iter_side(is_left: bool) -> Iterator[Any]:
        buffer = buffers[is_left]
        while True:
            while not buffer:
                row = next(rows, None)
                if row is None:
                    return
                buffers[row[0]].append(row)
            yield buffer.popleft()

    return iter_side(True), iter_side(False)
