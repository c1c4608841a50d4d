"""Configure the sources, time semantics and sinks of a streaming job, and run it."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    struct,
    unix_millis,
)
from pyspark.sql.datasource import DataSource
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidetable.functions.time import (
    END_OF_TIME_MS,
    START_OF_TIME_MS,
    duration_ms,
    is_valid_event_time,
)
from tidetable.operators.windows import EVENT_MS, EVENT_TIME, event_time
from tidetable.options import RunOptions, RunUntil
from tidetable.session import overridden
from tidetable.sources.datasets import Dataset
from tidetable.sources.files import is_file_id_in, path_id
from tidetable.streaming.settings import STEP_SETTINGS, get_stream_settings
from tidetable.streaming.signals import (
    InputEndedError,
    Signals,
    check_no_rows_after_end,
)
from tidetable.streaming.state import Progress, StateFolder, StoredState
from tidetable.tables.folders import CommitFolder, Folder
from tidetable.tables.table import Layout, Load, Table

STEPS = "steps"
LATE = "late"


class LateRowSpec(NamedTuple):
    """The watermarked input of a Spark operator, and the watermark at which each row becomes late."""

    rows: DataFrame
    closes_ms: Column


@dataclass(frozen=True)
class MicroBatch:
    """The rows and state of a single micro-batch, as passed to a step function."""

    rows: DataFrame
    state: StoredState
    load: Load
    checkpoint: Folder

    @property
    def watermark(self) -> Progress:
        """Spark's late-event watermark and eviction watermark, read from its offset log."""

        def read_watermark(batch_id: int) -> int:
            if batch_id < 0:
                return START_OF_TIME_MS
            metadata = self.checkpoint.read_text(
                f"sinks/{STEPS}/offsets/{batch_id}"
            ).splitlines()[1]
            return json.loads(metadata)["batchWatermarkMs"] or START_OF_TIME_MS

        batch_id = self.state.batch_id
        return Progress(
            read_watermark(batch_id - 1),
            END_OF_TIME_MS if self.state.input_ended else read_watermark(batch_id),
        )

    @property
    def revision(self) -> Column:
        """A version number that increases with every micro-batch, for upserting results."""
        return lit(self.load.number).cast("long")

    def emit(self, table: Table, rows: DataFrame, *, is_merged: bool = False) -> None:
        """Append rows to a table idempotently, so replaying the micro-batch adds no duplicates."""
        table.append(rows, self.load, is_merged=is_merged)
        table.compact_small_parts()


Step = Callable[[MicroBatch], None]


class StreamJob:
    """A streaming job. Declare its sources and sinks, then call :meth:`run`."""

    def __init__(self, spark: SparkSession, options: RunOptions = RunOptions()) -> None:
        self.spark, self.options = spark, options
        self.output = options.output_folder(spark)
        self._checkpoint = Folder(
            spark, options.checkpoint or f"{self.output}/checkpoint"
        )
        self._signals = Signals(spark, self._checkpoint)
        self._writers: dict[str, DataStreamWriter] = {}
        self._readers: dict[str, Callable[[], DataFrame]] = {}
        self._polls_sources = self._holds_watermark = self._follows_clock = False

    def stream(self, dataset: Dataset, data_dir: str) -> DataFrame:
        """Read a stored dataset as a stream."""
        return dataset.stream(self.spark, data_dir, self.options.max_files_per_batch)

    def stream_from(
        self, source: type[DataSource], schema: str, **options: str
    ) -> DataFrame:
        """Read a stream from a custom Python data source."""
        # These sources cannot report where a backlog ends in advance, so they are polled until idle.
        self._polls_sources = True
        self.spark.dataSource.register(source)
        return (
            self.spark.readStream.format(source.name())
            .schema(schema)
            .options(**options)
            .load()
        )

    def kept_running(self, rows: DataFrame) -> DataFrame:
        """Return the same rows in a stream that triggers a micro-batch at every interval, even when idle."""
        return rows.unionByName(
            self._signals.ticks().filter("false").select(), allowMissingColumns=True
        )

    def on_event_time(
        self,
        rows: DataFrame,
        delay: str = "0 seconds",
        *,
        in_order: bool = False,
        shift_ms: int = 0,
    ) -> DataFrame:
        """Add a watermark that lags the maximum ``EVENT_MS`` by ``delay`` on live input.

        Rows without a valid event time are dropped. The watermark is paused while a backlog is read,
        even across micro-batches and runs. At end of input it advances to the end of time, closing
        all windows.

        Args:
            in_order: the source delivers rows in event-time order, so the watermark can always advance.
            shift_ms: the offset added to ``EVENT_MS`` to get the watermarked time.
        """
        self._holds_watermark |= not in_order
        time_ms = col(EVENT_MS) + shift_ms
        timestamped_df = rows.filter(is_valid_event_time(EVENT_MS)).withColumn(
            EVENT_TIME, event_time(time_ms)
        )
        return self._signals.watermarked(timestamped_df, delay, holds=not in_order)

    def on_processing_time(
        self, rows: DataFrame, clock_col: str | None = None
    ) -> DataFrame:
        """Assign processing time from a recorded, non-decreasing ``clock_col``, or from the system clock.

        With the system clock, windows close even when no rows arrive.
        """
        # A 1 ms delay keeps the current timestamp open for the next micro-batch.
        if clock_col:
            return self.on_event_time(
                rows.withColumn(EVENT_MS, unix_millis(clock_col)), "1 ms"
            )
        now = current_timestamp()
        timestamped_df = rows.withColumns({EVENT_MS: unix_millis(now), EVENT_TIME: now})
        return self._signals.watermarked(
            timestamped_df, "1 ms", holds=False, ticks=True
        )

    def follow_clock(self) -> None:
        """Declare that an operator uses processing-time timers, so Spark never stops the query on its own."""
        self._follows_clock = True

    def revised(self, name: str, update_fn: Callable[[Any], Any]) -> Any:
        """Update and return a checkpointed JSON value. ``update_fn`` receives the last run's value, or None."""
        commit_log = CommitFolder(
            self.spark, self._checkpoint.child(f"decisions/{name}")
        )
        version, previous_value = commit_log.latest()
        value = json.loads(json.dumps(update_fn(previous_value)))
        if value != previous_value:
            commit_log.commit(version + 1, value)
        return value

    def was_read(self, sink: str) -> Column | None:
        """Return whether a stored row's file is in the sink's source log, or None if the sink has not run."""
        log_dir = f"sinks/{STEPS if self.options.keep_late else sink}/sources"
        if not self._checkpoint.exists(log_dir):
            return None
        log_df = self.spark.read.json(
            self._checkpoint.child(log_dir), "path string", recursiveFileLookup=True
        )
        return is_file_id_in(
            path_id(),
            log_df.dropna()
            .selectExpr(path_id("path"))
            .distinct()
            .toArrow()[0]
            .to_pylist(),
        )

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        late: LateRowSpec | None = None,
    ) -> StreamJob:
        """Write each row of a stream exactly once to the Parquet output directory ``name``.

        Args:
            late: the input from which ``rows`` are computed. If ``keep_late`` is set, the rows Spark
                drops from it are written to the ``late`` table, and ``name`` is an unpartitioned table.
        """
        if late and self._checkpoint.exists(
            f"sinks/{name if self.options.keep_late else STEPS}"
        ):
            raise ValueError("keep_late must be the same in all runs on one checkpoint")
        if late and self.options.keep_late:
            table = self.table(name)
            return self.for_each_batch(
                rows, lambda batch: batch.emit(table, batch.rows), ends=False, late=late
            )
        path = f"{self.output}/{name}"
        writer = rows.writeStream.format("parquet").option("path", path)
        self._readers[name] = (
            lambda: self.spark.read.schema(rows.schema)
            .parquet(path)
            .select(*rows.columns)
        )
        return self._add(
            name, writer.partitionBy(*partition_by) if partition_by else writer
        )

    def print(self, name: str, rows: DataFrame, mode: str = "append") -> StreamJob:
        """Print the first rows of each micro-batch to the console for debugging."""
        return self._add(name, rows.writeStream.format("console").outputMode(mode))

    def table(self, name: str, layout: Layout | None = None) -> Table:
        """Register and return the output table ``name`` for micro-batches to write to."""
        table = Table(self.spark, f"{self.output}/{name}", layout)
        self._readers[name] = table.read_merged
        return table

    def for_each_batch(
        self,
        rows: DataFrame,
        step: Step,
        *,
        mode: str = "append",
        ends: bool = True,
        late: LateRowSpec | None = None,
    ) -> StreamJob:
        """Call ``step`` for every micro-batch of a stream, then commit its state.

        Args:
            ends: notify the step at end of input. Otherwise its state is always retained.
            late: the input from which ``rows`` are computed. On live input, the rows Spark drops
                from it are written to the ``late`` table.
        """
        state_folder = StateFolder(self.spark, self._checkpoint.child("state"))
        if late:
            rows, step = self._setting_late_aside(rows, step, late)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            data_df, input_ended = (
                self._signals.separate(batch_df) if ends else (batch_df, False)
            )
            state = StoredState(state_folder, batch_id, input_ended)
            load = Load(self._checkpoint.path, batch_id)
            _run_step(step, MicroBatch(data_df, state, load, self._checkpoint))

        stream_df = self._signals.mixed_into(rows) if ends else rows
        return self._add(
            STEPS, stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def run(self) -> StreamJob:
        """Run the declared sinks until the configured stop condition is met."""
        options, signals = self.options, self._signals
        if options.keep_late and LATE not in self._readers:
            raise ValueError(
                "This job has no table for late rows, so keep_late does not apply"
            )
        should_go_live = options.is_live and self._holds_watermark
        signal = (
            signals.end
            if options.until is RunUntil.END_OF_INPUT
            else signals.go_live if should_go_live else None
        )
        if options.until is RunUntil.STOPPED:
            if should_go_live and options.max_files_per_batch:
                self._run_polling(signal)
            self._run_live(signal)
        elif (
            self._polls_sources
            or self._follows_clock
            or (options.max_files_per_batch and self._holds_watermark)
        ):
            self._run_polling(signal)
        else:
            if signal and options.max_files_per_batch:
                # The backlog spans several micro-batches, and the signal must come after the last one.
                self._run_available(None)
            self._run_available(signal)
        return self

    def read(self, name: str) -> DataFrame:
        """Read the rows written to the output ``name`` so far."""
        return self._readers[name]()

    def result(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        late: LateRowSpec | None = None,
    ) -> DataFrame:
        """Run a single-output job that writes the stream with :meth:`write`, and return the output."""
        return self.write(name, rows, partition_by, late=late).run().read(name)

    def stepwise_result(
        self,
        name: str,
        rows: DataFrame,
        step: Callable[[MicroBatch], DataFrame],
        *,
        ends: bool = True,
        late: LateRowSpec | None = None,
    ) -> DataFrame:
        """Run a single-output job that writes the result of ``step`` per micro-batch, and return the output."""
        table = self.table(name)
        self.for_each_batch(
            rows, lambda batch: batch.emit(table, step(batch)), ends=ends, late=late
        )
        return self.run().read(name)

    def result_with_late(
        self, name: str, rows: DataFrame, late: LateRowSpec
    ) -> DataFrame:
        """Like :meth:`result`, but write to a table and save rows dropped from live input to the ``late`` table."""
        return self.stepwise_result(
            name, rows, lambda batch: batch.rows, ends=False, late=late
        )

    def _setting_late_aside(
        self, rows: DataFrame, step: Step, late: LateRowSpec
    ) -> tuple[DataFrame, Step]:
        """Union the operator's live input with its output, and wrap ``step`` to save the dropped late rows.

        The two branches list new files sequentially. The bypass branch goes first, so it never sees
        a file before the operator does and cannot miss a dropped row.
        """
        late_table = self.table(LATE)
        is_live = self.options.is_live or self._signals.has_been_live()
        input_struct = struct(
            *[name for name in late.rows.columns if name != EVENT_TIME]
        ).alias("_input")
        bypass_df = late.rows.select(
            input_struct, greatest(late.closes_ms, lit(1)).alias("_closes_ms")
        )

        def run_step_with_late_output(batch: MicroBatch) -> None:
            combined_df = batch.state.cache(batch.rows) if is_live else batch.rows
            if is_live:
                watermark_ms = (
                    batch.watermark.now
                    if self._follows_clock
                    else batch.watermark.before
                )
                batch.emit(
                    late_table,
                    combined_df.filter(col("_closes_ms") <= watermark_ms).select(
                        "_input.*"
                    ),
                )
            step(
                replace(
                    batch,
                    rows=combined_df.filter("_closes_ms IS NULL").select(rows.columns),
                )
            )

        return (
            bypass_df.filter(lit(is_live)).unionByName(rows, allowMissingColumns=True),
            run_step_with_late_output,
        )

    def _add(self, name: str, writer: DataStreamWriter) -> StreamJob:
        if name in self._writers:
            raise ValueError(f"The job already has a sink named {name!r}")
        self._writers[name] = writer.option(
            "checkpointLocation", self._checkpoint.child(f"sinks/{name}")
        )
        return self

    @contextmanager
    def _started(
        self, signal: Callable[[], None] | None, **trigger_options: Any
    ) -> Iterator[list[StreamingQuery]]:
        """Send the signal and run all sinks within the context. Raise if rows follow an earlier end of input."""
        queries: list[StreamingQuery] = []
        had_ended = self._signals.has_ended()
        if signal:
            signal()
        try:
            with overridden(
                self.spark, get_stream_settings(self.spark, self._checkpoint)
            ):
                for writer in self._writers.values():
                    queries.append(writer.trigger(**trigger_options).start())
            yield queries
            for query in queries if had_ended else ():
                check_no_rows_after_end(query)
        finally:
            for query in queries:
                query.stop()

    def _run_available(self, signal: Callable[[], None] | None) -> None:
        with self._started(signal, availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()

    def _run_polling(self, signal: Callable[[], None] | None) -> None:
        """Drain the backlog, then signal the same running queries, since they track how far time has advanced."""
        await_idle = (
            _await_empty_batch
            if self._follows_clock
            else StreamingQuery.processAllAvailable
        )

        def drain_backlog() -> None:
            # Wait twice: the first wait may end on a poll that started before the latest input arrived.
            for query in [*queries, *queries]:
                await_idle(query)

        with self._started(None, processingTime="0 seconds") as queries:
            drain_backlog()
            if signal:
                signal()
                drain_backlog()

    def _run_live(self, signal: Callable[[], None] | None) -> None:
        """Run until ``stop_after`` elapses or any query terminates, raising its error if it failed."""
        stop_after = self.options.stop_after
        deadline = time.monotonic() + (
            duration_ms(stop_after) / 1000 if stop_after else math.inf
        )
        had_ended = self._signals.has_ended()
        with self._started(
            signal, processingTime=f"{duration_ms(self.options.interval)} milliseconds"
        ) as queries:
            while time.monotonic() < deadline:
                for query in queries:
                    if query.awaitTermination(1):
                        return
                    if had_ended:
                        check_no_rows_after_end(query)


def _await_empty_batch(query: StreamingQuery) -> None:
    """Wait for the next micro-batch that completes with no input rows."""
    initial_progress = query.lastProgress
    while not query.awaitTermination(0.1):
        progress = query.lastProgress
        if (
            progress
            and not progress.numInputRows
            and (not initial_progress or progress.batchId > initial_progress.batchId)
        ):
            return


def _run_step(step: Step, batch: MicroBatch) -> None:
    state = batch.state
    if state.is_committed:
        # Upstream Spark stateful operators only commit their state if their output is consumed.
        batch.rows.write.format("noop").mode("append").save()
    elif state.had_ended:
        if not batch.rows.isEmpty():
            raise InputEndedError
    else:
        try:
            with overridden(batch.rows.sparkSession, STEP_SETTINGS):
                step(batch)
            state.commit()
        finally:
            state.release()
