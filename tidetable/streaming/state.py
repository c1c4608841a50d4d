"""Operator state that persists between micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as arrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod
from pyspark.sql.types import StructType

from tidetable.functions.time import DAY_MS, END_OF_TIME_MS, START_OF_TIME_MS, floor_div
from tidetable.plans.materialize import collect_if_small, materialize
from tidetable.tables.folders import CommitFolder
from tidetable.tables.table import Layout, Load, Table

DAY_SLOT = "_day_slot"

# Days map onto a fixed number of partitions, so outlier timestamps cannot inflate the partition count.
DAY_SLOTS = 366

# The maximum number of keys pushed down to a scan as an IN filter. Larger sets use a range filter.
MAX_PUSHED_KEYS = 256


class Progress(NamedTuple):
    """A high-water mark before and after the current micro-batch."""

    before: int
    now: int


@dataclass(frozen=True)
class HistoryTable:
    """Keyed state that is retained indefinitely. Micro-batches append to it without a full rewrite.

    Attributes:
        shrink: compacts any subset of the stored rows into fewer, equivalent rows.
        time_ms: a timestamp derived from the keys. If set, reads are pruned to a micro-batch's days.
        span: the integer start and end columns of a row. If set, only stored rows that overlap
            the range of their key's new rows are read.
    """

    name: str
    keys: Sequence[str]
    shrink: Callable[[DataFrame], DataFrame] = lambda df: df
    time_ms: Column | None = None
    span: tuple[str, str] | None = None


class State:
    """State for a bounded input processed as a single batch, with no earlier or later batches.

    Pass an instance to run any stateful operator in batch mode.
    """

    input_ended = True
    batch_id = 0

    def with_held(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the rows that the previous micro-batch buffered under ``name``."""
        return df

    def hold(self, name: str, df: DataFrame) -> None:
        """Buffer rows for the next micro-batch. Intended for small, time-bounded state."""

    def recall(self, history: HistoryTable, df: DataFrame) -> DataFrame | None:
        """Return the rows that earlier micro-batches stored for the keys in ``df``, or None if nothing is stored."""
        return None

    def remember(self, history: HistoryTable, df: DataFrame) -> None:
        """Append rows to a history table."""

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` for the rest of the micro-batch."""
        return df

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize ``df`` to files that last for the micro-batch, truncating its lineage."""
        return materialize(df)

    def shared(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame used for both the output and the state, unless there is no state to maintain."""
        return df

    def advance(self, name: str, df: DataFrame, value: Column) -> Progress:
        """Track the high-water mark of ``value``. It advances to ``END_OF_TIME_MS`` when the input ends."""
        return Progress(START_OF_TIME_MS, END_OF_TIME_MS)

    def with_recalled(self, history: HistoryTable, df: DataFrame) -> DataFrame:
        """Union ``df`` with the stored history for its keys."""
        previous_df = self.recall(history, df)
        return (
            df
            if previous_df is None
            else df.unionByName(previous_df, allowMissingColumns=True)
        )


class StateFolder:
    """The persisted state of one stream."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.commits = CommitFolder(spark, path)
        self.histories: dict[str, Table] = {}

    def table(self, history: HistoryTable) -> Table:
        """Return the table that backs ``history``."""
        if history.name not in self.histories:
            layout = Layout(
                partition_by=None if history.time_ms is None else DAY_SLOT,
                sort_by=history.keys,
                merge=lambda df, _: _with_day_slot(
                    history.shrink(df.drop(DAY_SLOT)), history
                ),
            )
            path = self.commits.child(f"history/{history.name}")
            self.histories[history.name] = Table(self.spark, path, layout)
        return self.histories[history.name]


class StoredState(State):
    """One micro-batch's view of the persisted state.

    Changes take effect only on :meth:`commit`. A micro-batch that is replayed after a restart therefore
    starts from the same state and computes the same results.
    """

    def __init__(self, folder: StateFolder, batch_id: int, input_ended: bool) -> None:
        self.input_ended = input_ended
        self.batch_id = batch_id
        self._folder = folder
        self._version, last_commit = folder.commits.latest()
        self._before = last_commit or {
            "batch_id": -1,
            "input_ended": False,
            "held": {},
            "marks": {},
        }
        self._held: dict[str, dict] = {}
        self._marks: dict[str, int] = dict(self._before["marks"])
        self._cached: list[DataFrame] = []
        self._stored: list[str] = []

    @property
    def is_committed(self) -> bool:
        """Whether a previous run already committed this micro-batch."""
        return self.batch_id <= self._before["batch_id"]

    @property
    def had_ended(self) -> bool:
        """Whether the input ended before this micro-batch, so all state has been discarded."""
        return self._before["input_ended"]

    def with_held(self, name: str, df: DataFrame) -> DataFrame:
        buffer_info = self._before["held"].get(name)
        if buffer_info is None:
            return df
        reader = df.sparkSession.read.schema(StructType.fromJson(buffer_info["schema"]))
        buffered_df = reader.parquet(self._folder.commits.child(buffer_info["folder"]))
        return df.unionByName(buffered_df, allowMissingColumns=True)

    def hold(self, name: str, df: DataFrame) -> None:
        if name in self._held:
            raise ValueError(
                f"Two operators of one stream hold rows under the name {name!r}"
            )
        if not self.input_ended:
            folder = self._folder.commits.new_data_folder()
            df.write.parquet(self._folder.commits.child(folder))
            self._held[name] = {"folder": folder, "schema": df.schema.jsonValue()}

    def recall(self, history: HistoryTable, df: DataFrame) -> DataFrame | None:
        table, day_slots = self._folder.table(history), None
        if history.time_ms is not None and table.parts():
            day_slots = [
                row[0]
                for row in _with_day_slot(df, history)
                .select(DAY_SLOT)
                .distinct()
                .collect()
            ]
        parts = [part for part in table.parts(day_slots) if part.load != self.batch_id]
        if not parts:
            return None
        stored_df = table.read_parts(parts).drop(DAY_SLOT)
        return self.cache(
            history.shrink(
                _filter_by_keys(stored_df, df, history) if history.keys else stored_df
            )
        )

    def remember(self, history: HistoryTable, df: DataFrame) -> None:
        if not self.input_ended:
            load = Load("stream", self.batch_id)
            self._folder.table(history).append(_with_day_slot(df, history), load)

    def shared(self, df: DataFrame) -> DataFrame:
        return df if self.input_ended and self._version == 0 else self.cache(df)

    def cache(self, df: DataFrame) -> DataFrame:
        self._cached.append(df.persist())
        return df

    def store(self, df: DataFrame) -> DataFrame:
        self._stored.append(self._folder.commits.new_data_folder())
        path = self._folder.commits.child(self._stored[-1])
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def advance(self, name: str, df: DataFrame, value: Column) -> Progress:
        previous_max = self._before["marks"].get(name, START_OF_TIME_MS)
        batch_max = (
            END_OF_TIME_MS if self.input_ended else df.agg(F.max(value)).first()[0]
        )
        self._marks[name] = (
            previous_max if batch_max is None else max(previous_max, batch_max)
        )
        return Progress(previous_max, self._marks[name])

    def commit(self) -> None:
        """Commit this micro-batch's state as the starting state for the next one."""
        metadata = {
            "batch_id": self.batch_id,
            "input_ended": self.input_ended,
            "held": self._held,
            "marks": self._marks,
        }
        self._folder.commits.commit(self._version + 1, metadata)
        self._folder.commits.discard(
            buffer_info["folder"] for buffer_info in self._before["held"].values()
        )
        for table in self._folder.histories.values():
            table.compact_small_parts()

    def release(self) -> None:
        """Unpersist cached DataFrames and delete temporary materialized data."""
        while self._cached:
            self._cached.pop().unpersist()
        self._folder.commits.discard(self._stored)


def _filter_by_keys(
    stored_df: DataFrame, batch_df: DataFrame, history: HistoryTable
) -> DataFrame:
    """Return the stored rows for the keys in ``batch_df``. Files are sorted by key, so the scan skips other pages."""
    span_bounds = [
        agg_fn(name).alias(name)
        for agg_fn, name in zip((F.min, F.max), history.span or ())
    ]
    keys_df = (
        batch_df.groupBy(*history.keys).agg(*span_bounds)
        if span_bounds
        else batch_df.select(*history.keys).distinct()
    )
    if (collected_keys := collect_if_small(keys_df)) is not None:
        keys_df = broadcast(
            batch_df.sparkSession.createDataFrame(collected_keys, keys_df.schema)
        )
        stored_df = stored_df.filter(
            _build_pushdown_filter(history.keys[0], collected_keys[0])
        )
    keys_df = keys_df.toDF(*[f"_wanted_{name}" for name in keys_df.columns])
    join_conditions = [
        col(key).eqNullSafe(col(f"_wanted_{key}")) for key in history.keys
    ]
    if history.span:
        start, end = history.span
        join_conditions.append(
            expr(f"{start} <= _wanted_{end} AND _wanted_{start} <= {end}")
        )
    return stored_df.join(keys_df, join_conditions, "left_semi")


def _build_pushdown_filter(key: str, values: pa.ChunkedArray) -> Column:
    """Build a pushdown predicate matching a superset of ``values``. Only integer and string keys are filtered."""
    if not (pa.types.is_integer(values.type) or pa.types.is_string(values.type)):
        return lit(True)
    distinct_values = values.drop_null().unique()
    if len(distinct_values) <= MAX_PUSHED_KEYS:
        predicate = col(key).isin(distinct_values.to_pylist())
    else:
        predicate = col(key).between(
            arrow.min(distinct_values).as_py(), arrow.max(distinct_values).as_py()
        )
    return predicate | col(key).isNull() if values.null_count else predicate


def _with_day_slot(df: DataFrame, history: HistoryTable) -> DataFrame:
    if history.time_ms is None:
        return df
    return df.withColumn(
        DAY_SLOT, pmod(floor_div(history.time_ms, DAY_MS), lit(DAY_SLOTS))
    )
