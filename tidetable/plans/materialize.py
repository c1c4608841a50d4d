"""Materialize intermediate results so that a plan can reuse them without recomputation."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tidetable.session import new_work_folder, get_shared_folder

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    The copy survives executor loss, truncates the lineage and gives the optimizer an accurate size.
    """
    path = new_work_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of a DataFrame to the shared folder."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def collect_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> pa.Table | None:
    """Collect a narrow DataFrame as an Arrow table, or return None if it is too large to broadcast."""
    table = df.limit(max_rows + 1).toArrow()
    return (
        table
        if table.num_rows <= max_rows and table.nbytes <= MAX_BROADCAST_BYTES
        else None
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Collect a narrow join input and add a broadcast hint if it is small enough.

    A larger input is returned unchanged, to fall back to a shuffle join.
    """
    table = collect_if_small(df, max_rows)
    return (
        df
        if table is None
        else broadcast(df.sparkSession.createDataFrame(table, df.schema))
    )
