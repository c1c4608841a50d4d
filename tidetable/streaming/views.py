"""Materialized aggregate views, maintained incrementally by a stream."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tidetable.functions.measures import Measures
from tidetable.streaming.job import MicroBatch, StreamJob
from tidetable.tables.table import Layout


class AggregateView:
    """Partial aggregates per key, stored in the job's output table ``name``.

    Each micro-batch appends its partial aggregates without reading the view, so its cost does not grow
    with the view's size. Partial aggregates are merged on read and during compaction. If ``partition_by``
    is set, that column is also a grouping key, and a micro-batch writes only to partitions it has rows for.
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        keys: Sequence[str],
        measures: Measures,
        partition_by: str | None = None,
    ) -> None:
        layout = Layout(partition_by=partition_by, sort_by=keys, merge=measures.merge)
        self._keys = layout.keys
        self._measures = measures
        self._table = job.table(name, layout)

    def add(self, batch: MicroBatch, df: DataFrame) -> None:
        """Aggregate new detail rows into the view. Idempotent if the micro-batch is replayed."""
        batch.emit(self._table, self._measures.start(df, self._keys), is_merged=True)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Return the current aggregates, one row per key, scanning only ``partitions`` if given."""
        return self._measures.finish(self._table.read_merged(partitions))
