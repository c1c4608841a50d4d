"""Helpers for building query plans that tolerate data skew and executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, explode, lit, pmod, xxhash64

from tidetable.session import new_work_folder, get_shuffle_partitions
from tidetable.tables.folders import CommitFolder

BROADCAST_ROWS_SETTING = "spark.tidetable.llm.broadcastRows"
DEFAULT_BROADCAST_ROWS = 2_000_000

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

SALT = "_salt"


class TempTables:
    """Context manager that writes intermediate tables to shared storage and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = CommitFolder(spark, new_work_folder(spark))
        self._tables: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard(self._tables)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, so the result survives executor loss."""
        self._tables.append(self._folder.new_data_folder())
        path = self._folder.child(self._tables[-1])
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def get_small_batch_settings(spark: SparkSession) -> dict[str, str]:
    """Return the config that limits Arrow batches to 2 MB, unless the session already sets a limit.

    By default, a batch holds 10,000 texts, and both the JVM and the Python worker keep a copy.
    """
    return {BATCH_SETTING: spark.conf.get(BATCH_SETTING, "2m")}


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Check a materialized table against the broadcast row limit. Assumes only a few numeric columns."""
    limit = materialized_df.sparkSession.conf.get(
        BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
    )
    return materialized_df.count() <= int(limit)


def join_by_id(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join a narrow, materialized table on ``doc_id``, using a broadcast if it fits and a shuffle otherwise."""
    return docs.join(
        broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df, "doc_id", how
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group to one task.

    Groups are partially aggregated map-side. Each result is then replicated for every salt in its
    group and joined back to the rows.
    """
    salted_df = _with_salt(df, salt_by)
    aggregated_df = salted_df.groupBy(*keys).agg(
        collect_set(SALT).alias(SALT),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    return salted_df.join(
        aggregated_df.withColumn(SALT, explode(SALT)), [*keys, SALT]
    ).drop(SALT)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with unique keys, salting the join keys to handle skew in ``df``."""
    salted_df = _with_salt(df, salt_by)
    salted_lookup_df = (
        salted_df.select(*keys, SALT).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, SALT], how).drop(SALT)


def sum_partition_vectors(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Compute a vector of length ``size`` per partition, sum them in Spark, and collect only the total."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = aggregate_partition(batches).astype(np.float64)
        nonzero_indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"index": nonzero_indices, "value": vector[nonzero_indices]}
        )

    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    partial_sums = df.coalesce(n_partitions).mapInArrow(
        emit_nonzero_entries, "index long, value double"
    )
    sums = partial_sums.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["index"].to_numpy()] = sums["value"].to_numpy()
    return total


def _with_salt(df: DataFrame, salt_by: Column | str) -> DataFrame:
    n_salts = 2 * get_shuffle_partitions(df.sparkSession)
    return df.withColumn(SALT, pmod(xxhash64(salt_by), lit(n_salts)).cast("int"))
