"""Control signals for streams: backlog caught up, end of input, and processing-time ticks.

Spark advances its watermark after every micro-batch, so it would drop rows from a backlog that is read
in several batches. It also acts only when rows arrive: it leaves the last windows of a bounded input
open, and does nothing while a source is idle. A stream therefore reads control signals alongside its
data. Signals are ordinary source rows, so they are checkpointed and replayed like any others.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    count_if,
    current_timestamp,
    lit,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tidetable.functions.time import END_OF_TIME_MS, duration_ms
from tidetable.operators.windows import EVENT_TIME
from tidetable.tables.folders import Folder

SIGNAL = "_signal"
END, LIVE, TICK = "end", "live", "tick"
SIGNAL_FOLDER = "signals"
END_FILE = f"{SIGNAL_FOLDER}/ended.json"

END_OF_TIME_YEAR = "+290337"
"""The prefix of the timestamp that query progress reports for a watermark at ``END_OF_TIME_MS``."""

TIMED_INPUT = "timed_input"
"""The prefix of the metrics that count each watermarked input's rows in a query's progress."""


class InputEndedError(RuntimeError):
    """Raised when a job receives rows after it has finalized all its windows."""

    def __init__(self) -> None:
        super().__init__(
            "Rows arrived after the end of the input; run until 'caught-up' to keep it open"
        )


class Signals:
    """Reads and writes the control signals in a job's checkpoint folder."""

    def __init__(self, spark: SparkSession, checkpoint: Folder) -> None:
        self._spark, self._checkpoint = spark, checkpoint
        self._input_numbers = itertools.count(1)

    def has_ended(self) -> bool:
        """Whether the end of the input has been signalled."""
        return self._checkpoint.exists(END_FILE)

    def has_been_live(self) -> bool:
        """Return whether a previous run let the watermark advance, so rows can be late in any later run."""
        return any(
            name.startswith(LIVE) for name in self._checkpoint.entries(SIGNAL_FOLDER)
        )

    def end(self) -> None:
        """Signal end of input. Repeat calls write a new signal, in case the stream stopped while reading the first."""
        self._checkpoint.create_json(
            _new_signal_path(END) if self.has_ended() else END_FILE, END
        )

    def go_live(self) -> None:
        """Let the watermark advance with event time until the stream that reads this signal stops."""
        if not self.has_ended():
            self._checkpoint.create_json(_new_signal_path(LIVE), LIVE)

    def ticks(self) -> DataFrame:
        """Return a stream that emits one tick per micro-batch."""
        reader = self._spark.readStream.format("rate-micro-batch").options(
            rowsPerBatch=1, numPartitions=1
        )
        return reader.load().select(lit(TICK).alias(SIGNAL))

    def watermarked(
        self, df: DataFrame, delay: str, *, holds: bool, ticks: bool = False
    ) -> DataFrame:
        """Watermark ``EVENT_TIME``. Ticks carry the current time, and the end signal ``END_OF_TIME_MS``.

        Spark uses the minimum of a query's watermarks. With ``holds``, a second watermark on the signals
        alone keeps the global watermark from advancing until a signal arrives.
        """
        signal = col(SIGNAL)
        delay_threshold = f"{duration_ms(delay)} milliseconds"
        signal_time = when(signal == TICK, current_timestamp()).otherwise(
            timestamp_millis(lit(END_OF_TIME_MS))
        )
        signals_df = (
            self._stream().union(self.ticks()) if ticks else self._stream()
        ).withColumn(EVENT_TIME, signal_time)
        combined_df = df.unionByName(
            signals_df.filter(signal != LIVE), allowMissingColumns=True
        )
        watermarked_df = combined_df.withWatermark(EVENT_TIME, delay_threshold)
        if holds:
            watermarked_df = watermarked_df.unionByName(
                signals_df.withWatermark(EVENT_TIME, delay_threshold),
                allowMissingColumns=True,
            )
        # observe() blocks predicate pushdown, so no filter can remove a signal before the watermark.
        n_rows = count_if(signal.isNull()).alias("n_rows")
        return (
            watermarked_df.observe(f"{TIMED_INPUT}_{next(self._input_numbers)}", n_rows)
            .filter(signal.isNull())
            .drop(SIGNAL)
        )

    def mixed_into(self, df: DataFrame) -> DataFrame:
        """Union the signal stream with ``df``. Use :meth:`separate` to split each micro-batch again."""
        # Put signals first so that a scan for one stops at the first partition.
        return self._stream().unionByName(df, allowMissingColumns=True)

    def separate(self, batch_df: DataFrame) -> tuple[DataFrame, bool]:
        """Return a micro-batch's data rows and whether it contains the end-of-input signal."""
        has_ended = (
            self.has_ended() and not batch_df.filter(col(SIGNAL) == END).isEmpty()
        )
        return batch_df.filter(col(SIGNAL).isNull()).drop(SIGNAL), has_ended

    def _stream(self) -> DataFrame:
        self._checkpoint.make(SIGNAL_FOLDER)
        raw_df = self._spark.readStream.text(self._checkpoint.child(SIGNAL_FOLDER))
        return raw_df.select(btrim("value", lit('"')).alias(SIGNAL))


def check_no_rows_after_end(query: StreamingQuery) -> None:
    """Raise if a watermarked input received rows after end of input, since Spark drops them silently."""
    for progress in query.recentProgress:
        if progress.eventTime.get("watermark", "").startswith(END_OF_TIME_YEAR):
            input_metrics = [
                row
                for name, row in progress.observedMetrics.items()
                if name.startswith(TIMED_INPUT)
            ]
            if any(row["n_rows"] for row in input_metrics):
                raise InputEndedError


def _new_signal_path(signal: str) -> str:
    return f"{SIGNAL_FOLDER}/{signal}-{uuid.uuid4().hex}.json"
