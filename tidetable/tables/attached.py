"""A materialized view over an already populated table, with backfill and incremental refresh."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidetable.functions.measures import Measures
from tidetable.tables.folders import ConcurrentWriteError
from tidetable.tables.table import Layout, Load, Part, Table

IS_BACKFILLED = "is_backfilled"
"""Flag column available to measures: true for rows already in the detail table when the view was attached."""

ATTACHMENT_FILE = "attachment.json"
FILL, LIVE = "fill", "live"


class AttachedView:
    """Partial aggregates per key of all rows ever appended to ``detail_table``, stored at ``path``.

    Attaching records the detail table's version. :meth:`fill` backfills rows up to that version, and
    :meth:`catch_up` adds later rows. Both can be interleaved with each other and with inserts, and are
    safe to retry after an interruption. Compact the detail table only after both have completed.
    """

    def __init__(
        self,
        detail_table: Table,
        path: str,
        keys: Sequence[str],
        measures: Measures,
        n_fill_steps: int = 2,
    ) -> None:
        self._details = detail_table
        self._keys = keys
        self._measures = measures
        self._view = Table(
            detail_table.spark, path, Layout(sort_by=keys, merge=measures.merge)
        )
        if not self._view.folder.exists(ATTACHMENT_FILE):
            snapshot = detail_table.snapshot()
            partitions = list(dict.fromkeys(part.partition for part in snapshot.parts))
            steps = [partitions[step::n_fill_steps] for step in range(n_fill_steps)]
            self._view.folder.create_json(ATTACHMENT_FILE, [snapshot.version, steps])
        self._attached_at, self._fill_steps = self._view.folder.read_json(
            ATTACHMENT_FILE
        )

    def fill(self, max_steps: int | None = None) -> None:
        """Backfill rows that predate the view, one group of partitions per step.

        Runs all remaining steps unless limited by ``max_steps``.
        """
        n_completed = self._view.snapshot().last_loads.get(FILL, 0)
        for step, partitions in enumerate(
            self._fill_steps[n_completed:][:max_steps], n_completed + 1
        ):
            parts = [
                part for part in self._details.parts() if part.partition in partitions
            ]
            self._add(
                _split_parts_by_version(parts, self._attached_at)[0], Load(FILL, step)
            )

    def catch_up(self) -> None:
        """Add the loads appended since the last refresh, reading only their files."""
        snapshot = self._details.snapshot()
        processed_version = self._view.snapshot().last_loads.get(
            LIVE, self._attached_at
        )
        if parts := _split_parts_by_version(snapshot.parts, processed_version)[1]:
            self._add(parts, Load(LIVE, snapshot.version))

    def read(self) -> DataFrame:
        """Return the current aggregates, one row per key."""
        return self._measures.finish(self._view.read_merged())

    def _add(self, parts: Sequence[Part], load: Load) -> None:
        df = self._details.read_parts(parts).withColumn(
            IS_BACKFILLED, lit(load.writer == FILL)
        )
        self._view.append(self._measures.start(df, self._keys), load, is_merged=True)
        self._view.compact_small_parts()


def _split_parts_by_version(
    parts: Sequence[Part], version: int
) -> tuple[list[Part], list[Part]]:
    """Split parts by whether their rows were appended at or before ``version``, or after it."""
    if any(part.first_version <= version < part.last_version for part in parts):
        raise ConcurrentWriteError(
            "The detail table was rewritten before its view had caught up"
        )
    return [p for p in parts if p.last_version <= version], [
        p for p in parts if p.last_version > version
    ]
