"""Temporary views over DataFrame queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def named_view(
    name: str, query: DataFrame, *, in_memory: bool = False
) -> Iterator[DataFrame]:
    """Register ``query`` as a temporary SQL view for the duration of the ``with`` block.

    If ``in_memory`` is true, the view is cached on first use and uncached when the block exits.
    """
    spark = query.sparkSession
    query.createTempView(name)
    try:
        if in_memory:
            spark.catalog.cacheTable(name)
        yield spark.table(name)
    finally:
        spark.catalog.dropTempView(name)
