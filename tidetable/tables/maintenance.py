"""Bulk updates and deletes, retention and profiling for stored tables.

Each change rewrites only the files that contain a matching row and is applied in a single commit.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_extract,
    timestamp_millis,
    when,
)

from tidetable.functions.time import duration_ms, timestamp_literal, to_epoch_ms
from tidetable.functions.values import null_as_false
from tidetable.tables.folders import DATA_DIR
from tidetable.tables.table import Table


def delete_where(table: Table, condition: Column) -> None:
    """Delete rows that match ``condition``. Rows where it evaluates to null are kept."""
    rewrite_matching_files(
        table, condition, lambda df: df.where(~null_as_false(condition))
    )


def update_where(table: Table, condition: Column, values: Mapping[str, Column]) -> None:
    """Update columns in rows that match ``condition``. All expressions use the pre-update values."""
    updates = {
        name: when(condition, value).otherwise(col(name))
        for name, value in values.items()
    }
    rewrite_matching_files(table, condition, lambda df: df.withColumns(updates))


def is_expired(time_col: str, ttl: str, as_of: str | datetime) -> Column:
    """Return a predicate that is true where ``time_col`` plus ``ttl`` is at or before ``as_of``."""
    return col(time_col) <= timestamp_millis(lit(to_epoch_ms(as_of) - duration_ms(ttl)))


def reset_expired_values(table: Table, col_name: str, expired: Column) -> None:
    """Reset a column's expired values to its default, or to null, without deleting the rows."""
    update_where(table, expired & col(col_name).isNotNull(), {col_name: lit(None)})


def move_where(
    source: Table,
    target: Table,
    condition: Column,
    id_col: str,
    drop: Column | None = None,
) -> None:
    """Move rows that match ``condition`` to ``target``. Rows that match ``drop`` are deleted instead.

    Rows are copied before they are deleted, so an interruption between the two steps loses no data.
    A retry identifies already copied rows by the unique column ``id_col`` and completes the move.
    """
    source.require_changeable()
    should_drop = null_as_false(lit(drop))
    to_move_df = source.read().where(condition & ~should_drop)
    target.append(
        to_move_df.join(target.read(), id_col, "left_anti")
        if target.parts()
        else to_move_df
    )
    delete_where(source, condition | should_drop)


def read_time_range(
    table: Table, time_col: str, start: str | datetime, end: str | datetime
) -> DataFrame:
    """Read rows in ``[start, end)`` from a table partitioned by the UTC month (``yyyyMM``) of ``time_col``.

    Only partitions that overlap the range are scanned.
    """
    first, last = (
        pd.Timestamp(ms, unit="ms") for ms in (to_epoch_ms(start), to_epoch_ms(end) - 1)
    )
    months = [
        month.year * 100 + month.month
        for month in pd.period_range(first, last, freq="M")
    ]
    return table.read(months).where(
        (col(time_col) >= timestamp_literal(start))
        & (col(time_col) < timestamp_literal(end))
    )


def profile_partitions(table: Table, *columns: str) -> DataFrame:
    """Return per-partition statistics: ``n_rows``, ``min_`` and ``max_`` of each column, and ``n_files``."""
    partition_col = table.snapshot().layout.partition_by
    df = table.read()
    file_path = col("_metadata.file_path") if table.parts() else lit("")
    agg_specs = [
        (agg_fn, name, f"{agg_fn.__name__}_{name}")
        for name in columns
        for agg_fn in (F.min, F.max)
    ]
    file_stats_df = df.groupBy(partition_col, file_path).agg(
        count(lit(1)).alias("n_rows"),
        *[agg_fn(name).alias(alias) for agg_fn, name, alias in agg_specs],
    )
    return file_stats_df.groupBy(partition_col).agg(
        F.sum("n_rows").alias("n_rows"),
        *[agg_fn(alias).alias(alias) for agg_fn, _, alias in agg_specs],
        count(lit(1)).alias("n_files"),
    )


def rewrite_matching_files(
    table: Table, condition: Column, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite the files that contain a matching row, applying ``transform`` to all of their rows."""
    table.require_changeable()
    parts = table.parts()
    if not parts:
        return
    file_path = regexp_extract("_metadata.file_path", rf".*/({DATA_DIR}/.+)\z", 1)
    # Collects at most one row per file to the driver.
    matching_files = (
        table.read_parts(parts).where(condition).select(file_path).distinct().collect()
    )
    if matching_files:
        table.rewrite_files({row[0] for row in matching_files}, transform)
        table.purge()
