"""Deduplication of redelivered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_millis

from tidetable.streaming.state import HistoryTable, State


def deduplicate_deliveries(
    state: State, rows: DataFrame, id_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Drop exact duplicates, no matter how often or how late they are redelivered.

    ``id_cols`` and the timestamp ``time_col`` must never be null. Duplicates are collapsed before
    the shuffle, and only IDs from the same days are looked up in state.
    """
    keys = [*id_cols, time_col]
    history = HistoryTable(
        f"delivered_{'_'.join(id_cols)}", keys, time_ms=unix_millis(time_col)
    )
    new_df = rows.distinct()
    seen_df = state.recall(history, rows)
    if seen_df is not None:
        new_df = new_df.join(seen_df, keys, "left_anti")
    new_df = state.cache(new_df)
    state.remember(history, new_df.select(*keys))
    return new_df
