"""Sharded tables with a common schema: writes are routed by key and reads union all shards."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, pmod

from tidetable.tables.loading import load_in_order
from tidetable.tables.table import Load, Table


def union_tables(tables: Sequence[Table], source_col: str) -> DataFrame:
    """Union tables with matching schemas, adding each row's source table index as ``source_col``."""
    dfs = [table.read() for table in tables]
    for table, df in zip(tables, dfs):
        if dict(df.dtypes) != dict(dfs[0].dtypes):
            raise ValueError(
                f"{table.folder.path} differs in schema from {tables[0].folder.path}"
            )
    tagged_dfs = [df.withColumn(source_col, lit(index)) for index, df in enumerate(dfs)]
    return reduce(DataFrame.unionByName, tagged_dfs)


@dataclass(frozen=True)
class ShardedTable:
    """A view over shards that holds no data of its own. Each shard remains an ordinary table."""

    shards: Sequence[Table]
    key: str

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        """Append rows to shards by ``pmod`` of their integer shard key. Null keys go to shard 0.

        If ``load`` is given, a retry writes only to the shards that have not yet committed it.
        """
        for shard, shard_df in self._routed(df):
            shard.append(shard_df, load)

    def load(self, df: DataFrame, id_col: str, *, whole_files: bool = False) -> None:
        """Load rows into their shards with ``load_in_order``, skipping those a shard has already loaded."""
        for shard, shard_df in self._routed(df):
            load_in_order(shard, shard_df, id_col, whole_files=whole_files)

    def read(self) -> DataFrame:
        """Return the union of all shards, with each row's shard index in the ``shard`` column."""
        return union_tables(self.shards, "shard")

    def _routed(self, df: DataFrame) -> list[tuple[Table, DataFrame]]:
        shard_index = pmod(coalesce(self.key, lit(0)), lit(len(self.shards)))
        return [
            (shard, df.filter(shard_index == index))
            for index, shard in enumerate(self.shards)
        ]
