"""A streaming source that reads stored Parquet rows in micro-batches of ascending event time.

It also serves as an example of a custom source: any ``DataSource`` with a stream reader can be
passed to ``StreamJob.stream_from``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as arrow_compute
import pyarrow.dataset as arrow_dataset
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidetable.functions.time import START_OF_TIME_MS


class AscendingSource(DataSource):
    """A Parquet source whose micro-batches contain all rows of consecutive event-time ranges.

    The offset is the last millisecond read, so rows with the same event time are never split across
    batches. Rows with a null event time, and rows added at or before the current offset, are skipped.

    Options:
        path: a Parquet file or a folder of Parquet files.
        time_column: the event-time column, in epoch milliseconds.
    """

    @classmethod
    def name(cls) -> str:
        return "ascending_parquet"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _AscendingReader(
            self.options["path"], self.options["time_column"], schema
        )


@dataclass
class _RowGroupSlice(InputPartition):
    """The rows of one row group within a time range. Executors read slices in parallel."""

    row_group: arrow_dataset.Fragment
    span: arrow_dataset.Expression


@dataclass
class _AscendingReader(DataSourceStreamReader):
    path: str
    time_column: str
    schema: StructType
    latest_of_file: dict[str, int] = field(default_factory=dict)

    def initialOffset(self) -> dict:
        return {"through_ms": START_OF_TIME_MS}

    def latestOffset(self) -> dict:
        return {
            "through_ms": max(
                map(self._latest_in, self._files()), default=START_OF_TIME_MS
            )
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        time_ms = arrow_dataset.field(self.time_column)
        time_filter = (time_ms > start["through_ms"]) & (time_ms <= end["through_ms"])
        pending_files = [
            file
            for file in self._files()
            if self._latest_in(file) > start["through_ms"]
        ]
        return [
            _RowGroupSlice(row_group, time_filter)
            for file in pending_files
            for row_group in file.split_by_row_group(time_filter)
        ]

    def read(self, partition: _RowGroupSlice | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            schema = to_arrow_schema(self.schema)
            yield from partition.row_group.to_batches(schema, filter=partition.span)

    def _files(self) -> Iterator[arrow_dataset.Fragment]:
        return arrow_dataset.dataset(self.path, format="parquet").get_fragments()

    def _latest_in(self, file: arrow_dataset.Fragment) -> int:
        """Return a file's maximum event time, cached so that fully read files are never reopened."""
        if file.path not in self.latest_of_file:
            max_times = map(self._latest_time, file.split_by_row_group())
            self.latest_of_file[file.path] = max(max_times, default=START_OF_TIME_MS)
        return self.latest_of_file[file.path]

    def _latest_time(self, row_group: arrow_dataset.Fragment) -> int:
        """Return a row group's maximum event time from footer statistics, or else by scanning the column."""
        max_time_ms = (
            row_group.row_groups[0].statistics.get(self.time_column, {}).get("max")
        )
        if max_time_ms is None:
            max_time_ms = arrow_compute.max(
                row_group.to_table(columns=[self.time_column])[0]
            ).as_py()
        return START_OF_TIME_MS if max_time_ms is None else max_time_ms
