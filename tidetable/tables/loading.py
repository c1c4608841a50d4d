"""Idempotent, resumable loads that append each row exactly once, regardless of arrival order."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from tidetable.sources.files import FILE_VERSION, is_file_id_in
from tidetable.tables.table import Load, Table

BATCHES_DIR = "deliveries"


class _BatchManifest(NamedTuple):
    """The id range and source files of one run. Its row ids are stored in the table's subfolder ``folder``.

    The table's commit records the batch's high-water mark, so ids and rows are committed atomically.
    """

    folder: str
    first: int
    last: int
    files: list[int]


def split_into_ordered_loads(
    df: DataFrame, order: str, n_loads: int
) -> Iterator[DataFrame]:
    """Split rows into at most ``n_loads`` consecutive ranges of the non-null integer column ``order``."""
    for lower, upper in _split_range(
        *df.agg(F.min(order), F.max(order)).first(), n_loads
    ):
        yield df.filter(col(order).between(lower, upper))


def load_in_order(
    table: Table,
    df: DataFrame,
    id_col: str,
    n_loads: int = 1,
    prepare: Callable[[DataFrame], DataFrame] = lambda load_df: load_df,
    *,
    is_merged: bool = False,
    whole_files: bool = False,
) -> None:
    """Append rows that have not been loaded yet, identified by the non-null integer column ``id_col``.

    Retrying after an interruption creates no duplicates, and late-arriving rows are loaded even if their
    ids are out of order. Ids are checked only against previous batches with an overlapping id range.

    Args:
        n_loads: the number of consecutive id ranges to load, each committed separately.
        prepare: a transformation applied to each load before it is written.
        is_merged: whether each prepared load is already merged, so the table's merge rule would not change it.
        whole_files: whether ``df`` contains every row the table will ever need from its source files,
            so that later runs can skip those files.
    """
    high_water_marks = table.snapshot().last_loads
    manifests = _read_batch_manifests(table)
    if whole_files:
        loaded_files = [
            file
            for prev in manifests
            if high_water_marks[prev.folder] == prev.last
            for file in prev.files
        ]
        df = df.filter(~is_file_id_in(FILE_VERSION, loaded_files))

    manifest = _record(table, df, id_col, whole_files)
    for lower, upper in _split_range(manifest.first, manifest.last, n_loads):
        load_df = df.filter(col(id_col).between(lower, upper))
        for prev in manifests:
            if prev.first <= upper and lower <= high_water_marks[prev.folder]:
                ids_df = table.spark.read.parquet(table.folder.child(prev.folder))
                loaded_ids_df = ids_df.filter(
                    col(id_col).between(
                        lower, min(upper, high_water_marks[prev.folder])
                    )
                )
                load_df = load_df.join(loaded_ids_df, id_col, "left_anti")
        table.append(
            prepare(load_df.select(df.columns)),
            Load(manifest.folder, upper),
            is_merged=is_merged,
        )
    if not table.snapshot().version:
        table.append(prepare(df.limit(0)))


def was_loaded_in_order(table: Table) -> bool:
    """Return whether each :func:`load_in_order` run contained only ids above all previously loaded ids."""
    high_water_marks = table.snapshot().last_loads
    return all(
        high_water_marks[prev.folder] < curr.first
        for prev, curr in pairwise(_read_batch_manifests(table))
    )


def _read_batch_manifests(table: Table) -> list[_BatchManifest]:
    names = [
        name for name in table.snapshot().last_loads if name.startswith(BATCHES_DIR)
    ]
    return [_BatchManifest(*table.folder.read_json(f"{name}.json")) for name in names]


def _record(
    table: Table, df: DataFrame, id_col: str, whole_files: bool
) -> _BatchManifest:
    folder = f"{BATCHES_DIR}/{uuid.uuid4().hex}"
    observation = Observation()
    ids_df = df.select(
        id_col, expr(FILE_VERSION if whole_files else "bigint(NULL)").alias("_file")
    )
    metrics = (
        F.min(id_col).alias("first"),
        F.max(id_col).alias("last"),
        collect_set("_file").alias("files"),
    )
    ids_df.observe(observation, *metrics).select(id_col).write.parquet(
        table.folder.child(folder), compression="zstd"
    )
    manifest = _BatchManifest(
        folder,
        observation.get["first"],
        observation.get["last"],
        list(observation.get["files"]),
    )
    table.folder.create_json(f"{folder}.json", manifest)
    return manifest


def _split_range(
    first: int | None, last: int | None, count: int
) -> Iterator[tuple[int, int]]:
    if count < 1:
        raise ValueError("There must be at least one load")
    lower = first
    for step in range(1, count + 1 if first is not None else 0):
        upper = first + (last - first) * step // count
        if lower <= upper:
            yield lower, upper
        lower = upper + 1
