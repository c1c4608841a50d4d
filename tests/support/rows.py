"""Helpers for building test rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidetable.functions.time import to_epoch_ms


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows. Naive timestamps are treated as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def at(time_of_day: str) -> datetime:
    """Return a naive UTC datetime for a time such as ``"12:04"`` on a fixed test date."""
    return datetime.fromisoformat(f"2020-12-15 {time_of_day}")


def ms(time_of_day: str) -> int:
    """Return the result of :func:`at` in epoch milliseconds."""
    return to_epoch_ms(at(time_of_day))


def group_by_key(
    rows: Iterable[tuple], key: Callable[[tuple], object] = lambda row: row[0]
) -> dict:
    """Group rows by key, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups
